"""Edge cases of each operator, on small rows built here (all values made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import cart, frame, key, product, user
from shopsnap.functions.paths import with_path_metadata
from shopsnap.functions.text import cart_date, email_is_valid, price_band, zip_region
from shopsnap.operators import silver
from shopsnap.operators.backfill import backfill_cart_snapshots
from shopsnap.operators.bronze import bronze_records
from shopsnap.sources.tables import DuplicateKeys, Warehouse
from shopsnap.sources.versions import VersionedTable, read_branch, reprice, version_history

NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="shopsnap-test-")


def test_path_fallbacks(spark):
    rows = [("s3a://z/products/manual_upload/upload-000/products_fix.json",),
            ("s3a://z/products/snapshot_date=2024-13-45/ingestion_ts=1704607200000/x.json",),
            (key("products", "2024-01-07"),)]
    got = with_path_metadata(spark.createDataFrame(rows, "p STRING"), "p", NOW, flag="fb").collect()
    assert [(r.snapshot_date, r.fb) for r in got] == [
        (dt.date(2024, 7, 1), True), (dt.date(2024, 7, 1), True), (dt.date(2024, 1, 7), False)]
    assert got[1].ingestion_ts == dt.datetime(2024, 1, 7, 6, 0)


def test_bronze_collapses_repeats_to_latest_copy(spark):
    early, late = key("products", "2024-01-07", 6), key("products", "2024-01-07", 7)
    base = product(1, 10.0, "books", "2024-01-07")
    rows = [base, base, base[:-1] + (late,), product(2, 5.0, "books", "2024-01-07")]
    out = bronze_records(frame(spark, "products", rows), "products", NOW).collect()
    assert len(out) == 2
    one = [r for r in out if r.id == 1][0]
    assert one._source_file == late and one.ingestion_ts == dt.datetime(2024, 1, 7, 7, 0)
    assert early != late


def test_invalid_correction_keeps_older_valid_row(spark):
    rows = [product(1, 10.0, "a", "2024-01-07", hour=6), product(1, -1.0, "a", "2024-01-07", hour=7),
            product(2, float("nan"), "a", "2024-01-07"), product(3, None, "a", "2024-01-07"),
            product(None, 5.0, "a", "2024-01-07"), product(2**40, 5.0, "a", "2024-01-07")]
    out = silver.silver_products(bronze_records(frame(spark, "products", rows), "products", NOW), NOW).collect()
    assert [(r.product_id, r.price) for r in out] == [(1, 10.0)]


def test_ties_on_ingestion_time_pick_the_same_row(spark):
    rows = [product(1, 10.0, "a", "2024-01-07", title="A"), product(1, 11.0, "a", "2024-01-07", title="B")]
    for order in (rows, rows[::-1]):
        out = silver.silver_products(bronze_records(frame(spark, "products", order), "products", NOW), NOW)
        assert [(r.title, r.price) for r in out.collect()] == [("B", 11.0)]


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(0.0, "01234", "a@b", "2024-01-05T10:00:00Z"), (19.99, "30000", None, "2024-01-05"),
         (20.0, "60000", "A.B@x.io", "05/01/2024"), (50.0, "80000", "a@@b.com", ""),
         (100.0, "", "ab.com", "2024-02-30"), (99.99, None, "x@y.z", None)],
        "price DOUBLE, zip STRING, email STRING, d STRING")
    got = df.select(price_band("price"), zip_region("zip"), email_is_valid("email"), cart_date("d")).collect()
    assert [tuple(r) for r in got] == [
        ("0-20", "East", False, dt.date(2024, 1, 5)), ("0-20", "South/Central", None, dt.date(2024, 1, 5)),
        ("20-50", "Central", True, None), ("50-100", "West", False, None),
        ("100+", "Unknown", False, None), ("50-100", "Unknown", False, None)]


def test_names_and_coordinates(spark):
    rows = [user(1, " 12345", "2024-01-07", first="  jean-luc ", last=None)]
    out = silver.silver_users(bronze_records(frame(spark, "users", rows), "users", NOW), NOW).collect()[0]
    assert (out.first_name, out.last_name, out.full_name, out.zipcode) == ("Jean-luc", None, "Jean-luc", "12345")
    assert (out.latitude, out.longitude, out.us_region) == (1.5, -2.5, "East")
    both_null = silver.silver_users(bronze_records(frame(spark, "users", [
        user(2, "n/a", "2024-01-07", first=None, last=None)]), "users", NOW), NOW).collect()[0]
    assert both_null.full_name == "" and both_null.us_region == "Unknown"


def test_cart_lines_merge_and_invalid_carts_vanish(spark):
    rows = [cart(1, 5, "2024-01-07", [(7, 1), (7, 2), (8, 0), (None, 3), (9, -1)]),
            cart(2, 5, "2024-01-07", None), cart(3, 5, "2024-01-07", []),
            cart(4, 5, "2024-01-07", [(7, 0)]), cart(5, None, "2024-01-07", [(7, 1)])]
    items = silver.silver_cart_items(bronze_records(frame(spark, "carts", rows), "carts", NOW), NOW)
    assert [(r.cart_id, r.product_id, r.quantity) for r in items.collect()] == [(1, 7, 3)]
    head = silver.cart_headers(items, NOW).collect()
    assert [(r.cart_id, r.n_distinct_products, r.total_quantity, r.cart_month) for r in head] == [
        (1, 1, 3, "2024-01")]


def test_insert_only_replay_adds_nothing(spark):
    wh = Warehouse(spark, scratch())
    batch = bronze_records(frame(spark, "products", [product(1, 1.0, "a", "2024-01-07")]), "products", NOW)
    wh.insert_only(batch, "bronze", "products_raw")
    wh.insert_only(batch, "bronze", "products_raw")
    assert wh.read("bronze", "products_raw").count() == 1


def test_upsert_replaces_matches_keeps_others_and_rejects_duplicates(spark):
    wh = Warehouse(spark, scratch())
    b1 = bronze_records(frame(spark, "products", [product(1, 1.0, "a", "2024-01-07"),
                                                  product(2, 2.0, "a", "2024-01-14")]), "products", NOW)
    wh.upsert(silver.silver_products(b1, NOW), "silver", "products")
    b2 = bronze_records(frame(spark, "products", [product(1, 9.0, "a", "2024-01-07", hour=7)]), "products", NOW)
    touched = wh.upsert(silver.silver_products(b2, NOW), "silver", "products")
    assert touched == [dt.date(2024, 1, 7)]
    assert sorted((r.product_id, r.price) for r in wh.read("silver", "products").collect()) == [(1, 9.0), (2, 2.0)]
    dup = silver.silver_products(b2, NOW).unionByName(silver.silver_products(b2, NOW))
    with pytest.raises(DuplicateKeys):
        wh.upsert(dup, "silver", "products")


def test_change_log_counts_replaced_and_inserted_keys(spark):
    wh = Warehouse(spark, scratch(), change_log=True)
    b1 = bronze_records(frame(spark, "products", [product(1, 1.0, "a", "2024-01-07"),
                                                  product(2, 2.0, "a", "2024-01-14")]), "products", NOW)
    wh.upsert(silver.silver_products(b1, NOW), "silver", "products", "first")
    b2 = bronze_records(frame(spark, "products", [product(1, 9.0, "a", "2024-01-07", hour=7),
                                                  product(3, 3.0, "a", "2024-01-07", hour=7),
                                                  product(4, 4.0, "a", "2024-01-21", hour=7)]), "products", NOW)
    wh.upsert(silver.silver_products(b2, NOW), "silver", "products", "second")
    got = sorted((r.batch_id, r.partition_value, r.n_replaced, r.n_inserted) for r in wh.changes().collect())
    assert got == [("first", "2024-01-07", 0, 1), ("first", "2024-01-14", 0, 1),
                   ("second", "2024-01-07", 1, 1), ("second", "2024-01-21", 0, 1)]
    stored = wh.read("silver", "products").groupBy("snapshot_date").count().collect()
    inserted = wh.changes().groupBy("partition_value").agg(F.sum("n_inserted").alias("n")).collect()
    assert sorted((str(r.snapshot_date), r["count"]) for r in stored) == sorted(tuple(r) for r in inserted)
    with pytest.raises(DuplicateKeys):
        dup = silver.silver_products(b2, NOW)
        wh.upsert(dup.unionByName(dup), "silver", "products", "rejected")
    assert wh.changes().filter(F.col("batch_id") == "rejected").count() == 0
    quiet = Warehouse(spark, scratch())
    quiet.upsert(silver.silver_products(b1, NOW), "silver", "products")
    assert quiet.changes().count() == 0


def test_overwrite_drops_months_no_longer_present(spark):
    wh = Warehouse(spark, scratch())
    mart = ("category STRING, snapshot_month STRING, n_carts BIGINT, n_customers BIGINT, units_sold BIGINT, "
            "revenue DOUBLE, avg_line_revenue DOUBLE, revenue_per_cart DOUBLE")
    wh.overwrite(spark.createDataFrame([("a", "2024-01", 1, 1, 1, 1.0, 1.0, 1.0),
                                        ("a", "2024-02", 1, 1, 1, 1.0, 1.0, 1.0)], mart),
                 "gold", "agg_sales_by_category_month")
    wh.overwrite(spark.createDataFrame([("a", "2024-02", 2, 1, 1, 1.0, 1.0, 1.0)], mart),
                 "gold", "agg_sales_by_category_month")
    assert [(r.snapshot_month, r.n_carts) for r in wh.read("gold", "agg_sales_by_category_month").collect()] == [
        ("2024-02", 2)]


def test_branch_writes_leave_main_unchanged(spark):
    wh = Warehouse(spark, scratch())
    b1 = bronze_records(frame(spark, "products", [product(1, 1.0, "a", "2024-01-07")]), "products", NOW)
    wh.insert_only(b1, "bronze", "products_raw")
    trial = wh.on_branch("trial")
    b2 = bronze_records(frame(spark, "products", [product(2, 2.0, "a", "2024-01-07"),
                                                  product(3, 3.0, "a", "2024-01-14")]), "products", NOW)
    trial.insert_only(b2, "bronze", "products_raw")
    assert wh.read("bronze", "products_raw").count() == 1
    assert trial.read("bronze", "products_raw").count() == 3


def test_backfill_limits_grow_half_to_even(spark):
    current = spark.createDataFrame([(i, 1, "d", []) for i in range(1, 9)],
                                    "id BIGINT, userId BIGINT, date STRING, products ARRAY<STRUCT<productId: BIGINT, quantity: BIGINT>>")
    out = backfill_cart_snapshots(current, dt.date(2024, 6, 30), weeks=2, total=5).collect()
    per_week = {}
    for r in out:
        per_week.setdefault((r.week_no, r.snapshot_date), []).append(r.id)
    assert {k: sorted(v) for k, v in per_week.items()} == {
        (1, dt.date(2024, 6, 23)): [7, 8], (2, dt.date(2024, 6, 30)): [4, 5, 6, 7, 8]}


def test_versioned_append_keeps_old_states(spark):
    ddl = "product_id BIGINT, title STRING, category STRING, price DOUBLE, _branch STRING, _version BIGINT, _committed_at TIMESTAMP"
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", "c", 10.0, "main", 1, t), (1, "a", "c", 12.345, "trial", 2, t), (2, "b", "c", None, "trial", 2, t)]
    table = VersionedTable.create(spark, "test_states", os.path.join(scratch(), "t"), spark.createDataFrame(rows, ddl))
    head = read_branch(table.read(), "trial", ["product_id", "title", "category", "price"])
    added = table.append_version(reprice(head, 1.1), "trial", NOW).collect()
    assert sorted(((r.product_id, r.price, r._version) for r in added), key=str) == [(1, 13.58, 3), (2, None, 3)]
    hist = [(r._branch, r._version, r.n_rows) for r in version_history(table.read()).collect()]
    assert hist == [("main", 1, 1), ("trial", 2, 2), ("trial", 3, 2)]
    widened = table.add_columns("currency STRING")
    assert widened.filter(F.col("currency").isNotNull()).count() == 0 and widened.count() == 5


def test_full_build_from_a_raw_zone_sets_bad_objects_aside(spark):
    from shopsnap.plans.build import run_full_build_from_raw, set_aside_path

    raw = scratch()
    bodies = {
        "products": '[{"id": 1, "title": "T", "price": 5.0, "category": "c", "rating": {"rate": 4.0, "count": 1}}]',
        "users": '[{"id": 7, "email": "a@b.io", "name": {"firstname": "a", "lastname": "b"},'
                 ' "address": {"zipcode": "12345"}}]',
        "carts": '[{"id": 3, "userId": 7, "date": "2024-01-05", "products": [{"productId": 1, "quantity": 2}]}]',
    }
    for domain, body in bodies.items():
        folder = os.path.join(raw, domain, "snapshot_date=2024-01-07", "ingestion_ts=1704607200000")
        os.makedirs(folder)
        with open(os.path.join(folder, f"{domain}.json"), "w") as f:
            f.write(body)
        with open(os.path.join(folder, f"{domain}_bad.json"), "w") as f:
            f.write('[{"id": 1,')
    wh = Warehouse(spark, scratch())
    report = {(r.layer, r.table_name): r.n_rows for r in run_full_build_from_raw(wh, raw, NOW).collect()}
    assert report[("gold", "fact_cart_items")] == 1 and report[("bronze", "carts_raw")] == 1
    fact = wh.read("gold", "fact_cart_items").first()
    assert (fact.line_revenue, fact.us_region) == (10.0, "East")
    assert spark.read.parquet(set_aside_path(wh)).count() == 3
    from shopsnap.plans.build import rejected_objects

    log = rejected_objects(wh).collect()
    assert sorted((r.domain, r.path.split("/")[-1], r.reason, r.n_bytes) for r in log) == [
        (d, f"{d}_bad.json", "truncated", 10) for d in ("carts", "products", "users")]
    assert {(r.batch_id, r.snapshot_date, r.ingestion_ts) for r in log} == {
        ("manual", dt.date(2024, 1, 7), 1704607200000)}


def test_replayed_content_keeps_cross_run_history(spark):
    wh = Warehouse(spark, scratch())
    a, b = product(1, 1.0, "a", "2024-01-07", hour=6), product(1, 2.0, "a", "2024-01-07", hour=7)
    a_again = product(1, 1.0, "a", "2024-01-07", hour=8)
    for batch in ([a], [b], [a_again]):
        wh.insert_only(bronze_records(frame(spark, "products", batch), "products", NOW), "bronze", "products_raw")
    latest = silver.silver_products(wh.read("bronze", "products_raw"), NOW).collect()
    assert [r.price for r in latest] == [2.0]
    one_batch = bronze_records(frame(spark, "products", [a, b, a_again]), "products", NOW)
    assert [r.price for r in silver.silver_products(one_batch, NOW).collect()] == [1.0]


def test_correction_removing_a_line_keeps_the_stored_line_but_not_in_the_header(spark):
    wh = Warehouse(spark, scratch())
    first = [cart(1, 5, "2024-01-07", [(7, 1), (8, 2)], hour=6)]
    correction = [cart(1, 5, "2024-01-07", [(7, 4)], hour=7)]
    for batch in (first, correction):
        wh.insert_only(bronze_records(frame(spark, "carts", batch), "carts", NOW), "bronze", "carts_raw")
        items = silver.silver_cart_items(wh.read("bronze", "carts_raw"), NOW)
        wh.upsert(items, "silver", "cart_items")
        wh.upsert(silver.cart_headers(items, NOW), "silver", "carts")
    stored = sorted((r.product_id, r.quantity) for r in wh.read("silver", "cart_items").collect())
    header = wh.read("silver", "carts").first()
    assert stored == [(7, 4), (8, 2)]
    assert (header.n_distinct_products, header.total_quantity) == (1, 4)
