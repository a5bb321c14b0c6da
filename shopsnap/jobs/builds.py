"""Runnable warehouse jobs: each layer written through its own sink, and whole-flow runs.

Every job writes into a fresh warehouse folder under the session's shared
checkpoint folder and returns the stored result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.functions.paths import date_literal, path_ingestion_millis, path_snapshot_date
from shopsnap.jobs.common import DEFAULT_BATCH, DEFAULT_NOW, Layers, feeds, fresh_warehouse, load
from shopsnap.operators.quality import silver_violations as violations
from shopsnap.operators.quality import table_health as health
from shopsnap.plans import build
from shopsnap.plans import poll
from shopsnap.schemas import domain_spec
from shopsnap.sources.tables import Warehouse

# -- Bronze -----------------------------------------------------------------------------


def _bronze_job(spark: SparkSession, data_dir: str, domain: str, now: dt.datetime, batch_id: str) -> DataFrame:
    wh = fresh_warehouse(spark, f"bronze-{domain}")
    layers = Layers(spark, data_dir, now, batch_id)
    build.bronze_ingest(wh, domain, layers.feed(domain), now, batch_id)
    return wh.read("bronze", domain_spec(domain).bronze_table)


def bronze_ingest_products(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                           batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Insert-only Bronze load of the product feed, one row per snapshot and content."""
    return _bronze_job(spark, data_dir, "products", now, batch_id)


def bronze_ingest_users(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                        batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Insert-only Bronze load of the user feed, one row per snapshot and content."""
    return _bronze_job(spark, data_dir, "users", now, batch_id)


def bronze_ingest_carts(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                        batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Insert-only Bronze load of the cart feed, one row per snapshot and content."""
    return _bronze_job(spark, data_dir, "carts", now, batch_id)


# -- Silver -----------------------------------------------------------------------------


def _silver_job(spark: SparkSession, data_dir: str, name: str, now: dt.datetime) -> DataFrame:
    wh = fresh_warehouse(spark, f"silver-{name}")
    layers = Layers(spark, data_dir, now)
    source = {
        "products": lambda: layers.silver_products,
        "users": lambda: layers.silver_users,
        "cart_items": lambda: layers.silver_cart_items,
        "carts": lambda: layers.silver_carts,
    }[name]()
    wh.upsert(source, "silver", name, dealt=True)
    return wh.read("silver", name)


def silver_products(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Cleaned, validated products, latest delivery per product and snapshot, upserted."""
    return _silver_job(spark, data_dir, "products", now)


def silver_users(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Cleaned users with full name, email validity and US region, upserted."""
    return _silver_job(spark, data_dir, "users", now)


def silver_cart_items(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Valid cart lines of the latest delivery of each cart and snapshot, upserted."""
    return _silver_job(spark, data_dir, "cart_items", now)


def silver_carts(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Cart headers summarised from the valid lines, upserted."""
    return _silver_job(spark, data_dir, "carts", now)


def silver_violations(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rule violations left in Silver: zero for a correct build."""
    layers = Layers(spark, data_dir, now)
    return violations(layers.silver_products, layers.silver_cart_items, layers.silver_users)


# -- Gold -------------------------------------------------------------------------------


def _gold_warehouse(spark: SparkSession, data_dir: str, now: dt.datetime):
    wh = fresh_warehouse(spark, "gold")
    layers = Layers(spark, data_dir, now)
    products = layers.silver_products.persist(StorageLevel.MEMORY_AND_DISK)  # three tables are built from it
    try:
        counts = build.build_gold(wh, products, layers.silver_users, layers.silver_cart_items)
    finally:
        products.unpersist()
    return wh, counts


def _gold_table(spark: SparkSession, data_dir: str, name: str, now: dt.datetime) -> DataFrame:
    """Build one Gold table, from no more feeds than it needs."""
    layers = Layers(spark, data_dir, now)
    alone = {
        "dim_products": lambda: layers.dim_products,
        "dim_users": lambda: layers.dim_users,
        "agg_product_price_history": lambda: layers.price_history,
    }
    if name in alone:
        wh = fresh_warehouse(spark, "gold")
        wh.overwrite(alone[name](), "gold", name)
    else:
        wh, _ = _gold_warehouse(spark, data_dir, now)
    return wh.read("gold", name)


def gold_dim_products(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Product dimension: latest state plus lifetime first/last snapshot and means."""
    return _gold_table(spark, data_dir, "dim_products", now)


def gold_dim_users(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Customer dimension: latest identity, contact, address and region."""
    return _gold_table(spark, data_dir, "dim_users", now)


def gold_fact_cart_items(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Sales fact: one row per cart line and snapshot."""
    return _gold_table(spark, data_dir, "fact_cart_items", now)


def gold_sales_by_category_month(spark: SparkSession, data_dir: str,
                                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Monthly sales mart by product category."""
    return _gold_table(spark, data_dir, "agg_sales_by_category_month", now)


def gold_sales_by_region_month(spark: SparkSession, data_dir: str,
                               now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Monthly sales mart by customer US region."""
    return _gold_table(spark, data_dir, "agg_sales_by_region_month", now)


def gold_product_price_history(spark: SparkSession, data_dir: str,
                               now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Monthly price and rating history per product with the change against the previous month."""
    return _gold_table(spark, data_dir, "agg_product_price_history", now)


def gold_build(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild all six Gold tables in order and report their row counts."""
    _, counts = _gold_warehouse(spark, data_dir, now)
    return counts


# -- Whole flows -------------------------------------------------------------------------


def full_build_run(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                   batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Readiness, Bronze, Silver, Gold and the health report, in one application."""
    wh = fresh_warehouse(spark, "full-build")
    return build.run_full_build(wh, feeds(spark, data_dir), now, batch_id)


def table_health(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Presence, row count and pass/fail of the thirteen tables of a fully built warehouse."""
    wh = fresh_warehouse(spark, "health")
    build.run_full_build(wh, feeds(spark, data_dir), now)
    return health(wh)


def _split_snapshot(frames: dict[str, DataFrame], snapshot: dt.date, now: dt.datetime):
    snap = F.coalesce(path_snapshot_date("source_path"), date_literal(now))
    late = {d: df.filter(snap == F.lit(snapshot)) for d, df in frames.items()}
    rest = {d: df.filter(snap != F.lit(snapshot)) for d, df in frames.items()}
    return rest, late


def incremental_snapshot_refresh(spark: SparkSession, data_dir: str, snapshot: dt.date = dt.date(2024, 3, 10),
                                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Build without one snapshot, then load it late: only its partitions are merged."""
    wh = fresh_warehouse(spark, "incremental")
    rest, late = _split_snapshot(feeds(spark, data_dir), snapshot, now)
    build.run_full_build(wh, rest, now, "initial")
    build.refresh_snapshots(wh, late, now, "late-snapshot")
    return wh.read("gold", "agg_sales_by_category_month")


def _split_last_delivery(frames: dict[str, DataFrame], now: dt.datetime):
    """Per domain, the rows of each snapshot's last delivery apart from all earlier ones.

    The last delivery is the greatest ingestion time in the key among the
    snapshot's objects.  There is one such time for each snapshot date, so they
    are sent to the records, and no record is shipped.
    """
    early, last = {}, {}
    for domain, df in frames.items():
        keyed = df.withColumns({
            "_snap": F.coalesce(path_snapshot_date("source_path"), date_literal(now)),
            "_ms": F.coalesce(path_ingestion_millis("source_path"), F.lit(-1).cast("bigint")),
        })
        newest = keyed.groupBy("_snap").agg(F.max("_ms").alias("_last_ms"))
        tagged = keyed.join(F.broadcast(newest), "_snap").withColumn("_is_last", F.col("_ms") == F.col("_last_ms"))
        last[domain] = tagged.filter("_is_last").select(*df.columns)
        early[domain] = tagged.filter(~F.col("_is_last")).select(*df.columns)
    return early, last


def silver_change_log(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Audit of Silver corrections: per upsert run, table and snapshot, keys replaced and inserted.

    The warehouse is first built from every delivery but each snapshot's last
    one (run ``initial``); the last deliveries then arrive as a correction run
    (``last-deliveries``), whose Silver upserts replace the rows they correct
    and insert the keys seen for the first time.
    """
    root = fresh_warehouse(spark, "change-log").root
    wh = Warehouse(spark, root, change_log=True)
    early, last = _split_last_delivery(feeds(spark, data_dir), now)
    build.run_full_build(wh, early, now, "initial")
    build.refresh_snapshots(wh, last, now, "last-deliveries")
    return wh.changes().filter(F.col("layer") == "silver").select(
        "batch_id", "table_name", F.col("partition_value").cast("date").alias("snapshot_date"),
        "n_replaced", "n_inserted")


def full_build_on_branch(spark: SparkSession, data_dir: str, branch: str = "etl-trial",
                         now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Build main without the latest snapshot, then run the whole flow on a branch.

    Returns the health report of both lines; main keeps its row counts while
    the branch holds the full history.
    """
    wh = fresh_warehouse(spark, "branch-build")
    frames = feeds(spark, data_dir)
    latest = frames["carts"].select(F.max(path_snapshot_date("source_path"))).first()[0]
    rest, _ = _split_snapshot(frames, latest, now)
    build.run_full_build(wh, rest, now, "main-run")
    on_branch = wh.on_branch(branch)
    build.run_full_build(on_branch, frames, now, f"{branch}-run")
    return health(wh).select(F.lit("main").alias("branch"), "*").unionByName(
        health(on_branch).select(F.lit(branch).alias("branch"), "*"))


def poll_and_refresh(spark: SparkSession, data_dir: str, last_seen: dt.datetime | None = None,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Run the full build only when the raw-zone listing holds objects newer than the mark."""
    wh = fresh_warehouse(spark, "poll")
    listing = load(spark, data_dir, "raw_objects")
    return poll.poll_and_refresh(
        wh, listing, lambda: build.run_full_build(wh, feeds(spark, data_dir), now), last_seen)
