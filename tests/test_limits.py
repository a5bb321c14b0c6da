"""Values and inputs at the edges of what tables can hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsnap.functions.exact import mean2, times2
from shopsnap.jobs.common import load
from shopsnap.operators.silver import explode_cart_items
from shopsnap.sources.versions import VersionedTable
from shopsnap.sources.zone import late_deliveries
from shopsnap.session import new_run_dir


def test_large_prices_keep_their_revenue(spark):
    df = spark.createDataFrame([(3, 1e11), (2, 5e14)], "quantity int, price double")
    assert sorted(r[0] for r in df.select(times2("quantity", "price")).collect()) == [3e11, 1e15]
    assert df.agg(mean2("price")).first()[0] == (1e11 + 5e14) / 2
    with pytest.raises(Exception, match="amount too large"):
        df.select(times2("quantity", F.lit(1e19))).collect()


def test_merged_quantity_beyond_32_bits_is_left_out(spark):
    line = {"productId": 1, "quantity": 2**31 - 1}
    schema = ("cart_id int, user_id int, cart_date date, snapshot_date date, "
              "products array<struct<productId: bigint, quantity: bigint>>")
    day = dt.date(2024, 1, 7)
    one, two = (spark.createDataFrame([(1, 1, day, day, [line] * n)], schema) for n in (1, 2))
    assert explode_cart_items(one).first()["quantity"] == 2**31 - 1
    assert explode_cart_items(two).isEmpty()


def test_state_without_an_added_column_is_saved(spark):
    states = spark.createDataFrame([(1, "main", 1, dt.datetime(2024, 1, 1))],
                                   "product_id long, _branch string, _version long, _committed_at timestamp")
    table = VersionedTable.create(spark, "limits_catalogue", new_run_dir(spark, "limits"), states)
    table.add_columns("note STRING")
    saved = table.append_version(spark.createDataFrame([(2,)], "product_id long"), "main", dt.datetime(2024, 2, 1))
    assert [(r.product_id, r.note) for r in saved.collect()] == [(2, None)]


def test_lateness_does_not_depend_on_the_session_clock(spark):
    key = "root/carts/snapshot_date=2024-01-07/ingestion_ts=1704672000000/carts.json"  # a day after midnight UTC
    listing = spark.createDataFrame([(key, dt.datetime(2024, 1, 8), 5)], "path string, modificationTime timestamp, length long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            now = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
            assert late_deliveries(listing, "root", now).first()["max_days_late"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tasks_after_a_shuffle_grow_with_the_data(spark, tmp_path):
    spark.range(300_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(
        str(tmp_path / "numbers.parquet"))
    part = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k"}
    before = {name: spark.conf.get(name, None) for name in part}
    try:
        for name, value in part.items():
            spark.conf.set(name, value)
        dealt = load(spark, str(tmp_path), "numbers").repartition("id")
        assert dealt.rdd.getNumPartitions() > 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
