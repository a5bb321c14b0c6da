"""Whole-flow jobs checked against brute-force answers or against each other."""

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feeds import cart, frame
from shopsnap.jobs import builds, landing
from shopsnap.plans import backfill


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_snapshot_refresh_equals_full_build(spark, sf001):
    late = builds.incremental_snapshot_refresh(spark, sf001)
    assert _same_rows(late, builds.gold_sales_by_category_month(spark, sf001))


def test_last_deliveries_are_split_off_without_shipping_records(spark):
    rows = [cart(1, 1, "2024-01-07", [(1, 1)], hour=6), cart(1, 1, "2024-01-07", [(1, 2)], hour=9),
            cart(2, 1, "2024-01-14", [(1, 1)], hour=6)]
    feed, setting = frame(spark, "carts", rows), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables too large to be sent around
    try:
        early, last = builds._split_last_delivery({"carts": feed}, builds.DEFAULT_NOW)
        assert "SortMergeJoin" not in early["carts"]._jdf.queryExecution().executedPlan().toString()
        assert (early["carts"].count(), last["carts"].count()) == (1, 2)
    finally:
        spark.conf.set(setting, before)


def test_health_counts_match_each_table_job(spark, sf001):
    report = {r.table_name: r for r in builds.table_health(spark, sf001).collect()}
    assert len(report) == 13 and all(r.ok and r.present for r in report.values())
    assert report["products"].n_rows == builds.silver_products(spark, sf001).count()
    assert report["carts_raw"].n_rows == builds.bronze_ingest_carts(spark, sf001).count()
    assert report["fact_cart_items"].n_rows == builds.gold_fact_cart_items(spark, sf001).count()


def test_branch_build_leaves_main_unchanged(spark, sf001):
    both = builds.full_build_on_branch(spark, sf001).collect()
    main = {r.table_name: r.n_rows for r in both if r.branch == "main"}
    branch = {r.table_name: r.n_rows for r in both if r.branch != "main"}
    full = {r.table_name: r.n_rows for r in builds.full_build_run(spark, sf001).collect()}
    assert branch == full
    assert main["carts_raw"] < branch["carts_raw"] and main["fact_cart_items"] < branch["fact_cart_items"]


def test_poll_without_new_objects_does_nothing(spark, sf001):
    newest = duckdb.sql(f"SELECT max(modificationTime) FROM read_parquet('{sf001}/raw_objects.parquet')"
                        ).fetchall()[0][0]
    row = builds.poll_and_refresh(spark, sf001, last_seen=newest).first()
    assert (row.n_new, row.triggered) == (0, False)
    assert row.new_mark == newest.astimezone(dt.timezone.utc).replace(tzinfo=None)
    fired = builds.poll_and_refresh(spark, sf001).first()
    assert fired.triggered and fired.n_new > 0


def test_landed_products_equal_the_deduplicated_payload_elements(spark, sf001):
    rows = duckdb.sql(f"SELECT snapshot_date, body, content_type, status FROM "
                      f"read_parquet('{sf001}/fetch_responses.parquet') WHERE domain = 'products'").fetchall()
    expected = set()
    for snapshot, body, ctype, status in rows:
        if status == 200 and ctype and "application/json" in ctype.lower() and body and len(body.encode()) > 2:
            for e in json.loads(body):
                expected.add((snapshot, e.get("id"), e.get("title"), e.get("price")))
    got = {(r.snapshot_date, r.id, r.title, r.price)
           for r in landing.landing_to_bronze_products(spark, sf001).collect()}
    assert got == expected


def test_backfill_build_is_healthy_and_grows_carts(spark, sf001):
    report = {r.table_name: r for r in landing.backfill_and_build(spark, sf001).collect()}
    assert all(r.ok for r in report.values())
    weekly = landing.backfill_cart_snapshots(spark, sf001)
    sizes = [r["count"] for r in weekly.groupBy("week_no").count().orderBy("week_no").collect()]
    assert sizes == sorted(sizes) and sizes[-1] == 7 and len(sizes) == 26
    assert weekly.filter(F.col("snapshot_date") > dt.date(2024, 6, 30)).count() == 0


def test_backfill_leaves_its_places_to_carts_that_silver_can_take(spark):
    day = "2024-06-30"
    unusable = [cart(2**40 + n, 1, day, [(1, 1)]) for n in range(7)] + [cart(99, 1, day, [(1, 0)]), cart(98, None, day, [(1, 1)])]
    carts = frame(spark, "carts", unusable + [cart(5, 1, day, [(1, 2)]), cart(4, 1, day, [(1, 3), (None, 1)])])
    current = backfill.current_state(carts, "carts", dt.date(2024, 6, 30))
    history = backfill.backfill_domain(current, "carts", dt.date(2024, 6, 30), 2, 7)
    assert {(r.week_no, r.id) for r in history.collect()} == {(1, 5), (1, 4), (2, 5), (2, 4)}


def test_silver_change_log_accounts_for_every_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    log = builds.silver_change_log(spark, folder).cache()
    assert log.filter((F.col("batch_id") == "initial") & (F.col("n_replaced") != 0)).count() == 0
    assert {r.batch_id for r in log.select("batch_id").distinct().collect()} == {"initial", "last-deliveries"}
    # Products and users hold one row per key and snapshot, and a key once stored is never deleted,
    # so the inserts of both runs add up to the rows a one-shot build gives each snapshot.
    for table, job in (("products", builds.silver_products), ("users", builds.silver_users)):
        inserted = log.filter(F.col("table_name") == table).groupBy("snapshot_date").agg(
            F.sum("n_inserted").alias("n"))
        full = job(spark, folder).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
        assert _same_rows(inserted, full), table
