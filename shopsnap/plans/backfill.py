"""Backfill a weekly history of all three domains, land it as raw objects and build it.

The current state of each domain is the distinct records of the objects of
``end_date``.  Products and users are copied into every week; carts grow
week by week, and only carts that Silver can take use up the few places.  Each week's records are landed as JSON-array objects of bounded
size (records are spread over hash buckets sized from the week's count), then
the whole batch flow runs on the landed raw zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.functions.paths import path_snapshot_date
from shopsnap.operators.backfill import backfill_cart_snapshots, stamp_weekly
from shopsnap.operators.silver import takes_cart
from shopsnap.plans.build import run_full_build
from shopsnap.schemas import DOMAINS, domain_spec
from shopsnap.sources import fs
from shopsnap.sources.landing import write_objects
from shopsnap.sources.raw import read_raw_json
from shopsnap.sources.tables import Warehouse
from shopsnap.sources.zone import list_objects

# Delivery hour of a backfilled snapshot (UTC).
DELIVERY_HOUR = 6


def current_state(feed: DataFrame, domain: str, end_date: dt.date) -> DataFrame:
    """Distinct records of the objects whose key holds ``snapshot_date=<end_date>``."""
    fields = domain_spec(domain).field_names
    return feed.filter(path_snapshot_date("source_path") == F.lit(end_date)).select(*fields).distinct()


def backfill_domain(current: DataFrame, domain: str, end_date: dt.date, weeks: int, total: int) -> DataFrame:
    if domain == "carts":
        return backfill_cart_snapshots(current.where(takes_cart()), end_date, weeks, total)
    return stamp_weekly(current, end_date, weeks)


def land_weekly(history: DataFrame, domain: str, root: str, max_records: int = 5000) -> None:
    """Land a weekly history as JSON-array objects of about ``max_records`` records at most."""
    fields = domain_spec(domain).field_names
    # One count per week: bounded by the number of weeks.
    counts = history.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_records)))
    record = F.struct(*fields)
    bucketed = history.join(F.broadcast(counts), "snapshot_date").withColumn(
        "_bucket", F.pmod(F.xxhash64(F.to_json(record)), n_buckets))
    ms = (F.unix_date("snapshot_date").cast("bigint") * 86400 + DELIVERY_HOUR * 3600) * 1000
    objects = bucketed.groupBy("snapshot_date", "_bucket").agg(
        F.to_json(F.collect_list(record)).alias("body"))
    write_objects(objects.select(F.lit(domain).alias("domain"), "snapshot_date",
                                 ms.alias("ingestion_ts"), "body"), root)


def backfill_and_build(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    raw_root: str,
    warehouse: Warehouse,
    now: dt.datetime,
    end_date: dt.date = dt.date(2024, 6, 30),
    weeks: int = 26,
    total: int = 7,
) -> DataFrame:
    """Backfill, land and fully build; returns the health report."""
    for domain in DOMAINS:
        history = backfill_domain(current_state(feeds[domain], domain, end_date), domain, end_date, weeks, total)
        land_weekly(history, domain, raw_root)
    landed = {d: read_raw_json(spark, raw_root, d, glob="*.txt")[0] for d in DOMAINS}
    listing = list_objects(spark, raw_root, "*.txt")
    return run_full_build(warehouse, landed, now, "backfill", raw_root=fs.qualify(spark, raw_root),
                          listing=listing, ready_suffix=".txt")
