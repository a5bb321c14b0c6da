"""Runnable landing and raw-zone jobs over the request, response and listing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.jobs.common import DEFAULT_BATCH, DEFAULT_NOW, feeds, fresh_warehouse, load
from shopsnap.operators.backfill import backfill_cart_snapshots as backfill_carts
from shopsnap.operators.bronze import bronze_records
from shopsnap.plans import backfill
from shopsnap.session import new_run_dir
from shopsnap.sources import landing as flow
from shopsnap.sources import zone
from shopsnap.sources.raw import read_raw_json

DEFAULT_END_DATE = dt.date(2024, 6, 30)


def path_metadata(spark: SparkSession, data_dir: str, root: str = zone.DEFAULT_ROOT,
                  now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Domain, snapshot date and ingestion time of every raw JSON object, from its key."""
    return zone.path_metadata(load(spark, data_dir, "raw_objects"), root, now)


def raw_zone_readiness(spark: SparkSession, data_dir: str, root: str = zone.DEFAULT_ROOT) -> DataFrame:
    """Per expected domain: JSON objects in the raw zone and whether a run can start."""
    return zone.raw_zone_readiness(load(spark, data_dir, "raw_objects"), root)


def detect_new_objects(spark: SparkSession, data_dir: str, last_seen: dt.datetime = zone.EPOCH) -> DataFrame:
    """JSON objects written after the stored mark, with the next mark."""
    return zone.detect_new_objects(load(spark, data_dir, "raw_objects"), last_seen)


def expand_ingest_requests(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One fetch per requested domain with defaults, URL, file name and object key."""
    return flow.expand_ingest_requests(load(spark, data_dir, "ingest_requests"), now=now)


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched response labelled accept, retry or error."""
    return flow.route_responses(load(spark, data_dir, "fetch_responses"))


def dedupe_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first accepted payload per domain, snapshot and body hash."""
    return flow.dedupe_payloads(load(spark, data_dir, "fetch_responses"))


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted, deduplicated payload as one raw object and read the zone back."""
    root = new_run_dir(spark, "landed")
    return flow.land_raw(flow.dedupe_payloads(load(spark, data_dir, "fetch_responses")), root)


def landing_to_bronze_products(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                               batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Route, deduplicate and land product responses, then load the landed objects into Bronze."""
    root = new_run_dir(spark, "landed")
    responses = load(spark, data_dir, "fetch_responses").filter(F.col("domain") == "products")
    flow.write_objects(flow.dedupe_payloads(responses), root)
    records, _ = read_raw_json(spark, root, "products", glob="*.txt")
    wh = fresh_warehouse(spark, "landing-bronze")
    wh.insert_only(bronze_records(records, "products", now, batch_id), "bronze", "products_raw")
    return wh.read("bronze", "products_raw")


def backfill_cart_snapshots(spark: SparkSession, data_dir: str, end_date: dt.date = DEFAULT_END_DATE,
                            weeks: int = 26, total: int = 7) -> DataFrame:
    """Weekly cart history stamped from the cart state of ``end_date``, growing to ``total`` carts."""
    current = backfill.current_state(load(spark, data_dir, "cart_feed"), "carts", end_date)
    return backfill_carts(current, end_date, weeks, total)


def backfill_and_build(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Backfill 26 weeks of all domains from current state, land them and run the full build."""
    root = new_run_dir(spark, "backfill-raw")
    return backfill.backfill_and_build(spark, feeds(spark, data_dir), root,
                                       fresh_warehouse(spark, "backfill"), now)


def late_deliveries(spark: SparkSession, data_dir: str, root: str = zone.DEFAULT_ROOT,
                    now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Objects per domain and snapshot with the lateness of the last delivery, latest first."""
    return zone.late_deliveries(load(spark, data_dir, "raw_objects"), root, now)
