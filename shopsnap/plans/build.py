"""Layer builds: Bronze, Silver and Gold, and the whole batch flow in one application.

The order of steps is part of the semantics: Bronze for every domain, then
Silver, then Gold (dimensions before the fact, the fact before the marts), then
the health check.  Each layer is written before the next one reads it, which
cuts the lineage at every boundary.  A rerun on the same input leaves every
table unchanged: Bronze adds nothing, Silver upserts the same rows and Gold is
rebuilt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.operators import gold, silver
from shopsnap.operators.bronze import bronze_records
from shopsnap.operators.quality import assert_healthy, table_health
from shopsnap.plans import progress
from shopsnap.plans.guard import exclusive_run
from shopsnap.schemas import DOMAINS, domain_spec
from shopsnap.sources import fs
from shopsnap.sources.erased import without_erased
from shopsnap.sources.raw import parse_objects, read_objects, records_of, set_aside_detail
from shopsnap.sources.tables import Warehouse
from shopsnap.sources.zone import DEFAULT_ROOT, list_objects, raw_zone_readiness

GOLD_ORDER = (
    "dim_products", "dim_users", "fact_cart_items", "agg_sales_by_category_month",
    "agg_sales_by_region_month", "agg_product_price_history",
)


SILVER_OF = {"products": ("products",), "users": ("users",), "carts": ("cart_items", "carts")}


class RawZoneNotReady(RuntimeError):
    pass


def bronze_ingest(
    warehouse: Warehouse, domain: str, records: DataFrame, now: dt.datetime, batch_id: str = "manual"
) -> list:
    """Insert-only load of one domain's records into its Bronze table; returns the touched snapshot dates.

    Customers whose data was erased are left out.
    """
    if domain == "users":
        records = without_erased(warehouse, records)
    batch = bronze_records(records, domain, now, batch_id)
    return warehouse.insert_only(batch, "bronze", domain_spec(domain).bronze_table, dealt=True)


def set_aside_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_rejected"


REJECTED_DDL = ("_batch_id STRING, domain STRING, path STRING, snapshot_date DATE, ingestion_ts BIGINT, "
                "n_bytes BIGINT, reason STRING")


def rejected_objects(warehouse: Warehouse) -> DataFrame:
    """The objects Bronze runs (batch and streaming) set aside, one row per object and run.

    Gives the run (``batch_id``), domain, object key, snapshot and ingestion
    (epoch ms) from the key, size in bytes and the reason, so the objects can be
    fixed at the source and landed again.  Empty when nothing was set aside.
    """
    spark = warehouse.spark
    path = set_aside_path(warehouse)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], REJECTED_DDL).withColumnRenamed("_batch_id", "batch_id")
    return spark.read.schema(REJECTED_DDL).parquet(path).select(
        F.col("_batch_id").alias("batch_id"), "domain", "path", "snapshot_date", "ingestion_ts", "n_bytes",
        "reason")


def bronze_ingest_raw(
    warehouse: Warehouse, raw_root: str, domain: str, now: dt.datetime, batch_id: str = "manual",
    glob: str = "*.json",
) -> list:
    """Read a domain's raw objects, set unreadable ones aside, load the rest insert-only.

    A missing or empty raw folder is a no-op.  Unreadable objects are appended
    to ``<warehouse>/_rejected`` with their key, key metadata, size and the
    reason they were set aside.  Returns the
    touched snapshot dates.
    """
    objects = read_objects(warehouse.spark, f"{raw_root.rstrip('/')}/{domain}", glob)
    return load_objects(warehouse, domain, objects, now, batch_id)


def load_objects(warehouse: Warehouse, domain: str, objects: DataFrame, now: dt.datetime, batch_id: str) -> list:
    """Log the unreadable ones of a domain's objects and load the others insert-only; returns the touched snapshot dates.

    Objects are read and parsed once and kept as columns while both outputs are written.
    """
    parsed = parse_objects(objects, domain)
    slim = parsed.withColumn("text", F.when(~F.col("readable"), F.col("text")))
    stored, staged = warehouse.stage(slim, f"raw-{domain}")
    try:
        rejected = set_aside_detail(stored, F.lit(domain), f"{domain}/").withColumn("_batch_id", F.lit(batch_id))
        rejected.write.mode("append").parquet(set_aside_path(warehouse))
        return bronze_ingest(warehouse, domain, records_of(stored, domain, f"{domain}/"), now, batch_id)
    finally:
        fs.delete_own(warehouse.spark, staged)


def run_full_build_from_raw(
    warehouse: Warehouse, raw_root: str, now: dt.datetime, batch_id: str = "manual", glob: str = "*.json",
) -> DataFrame:
    """The whole batch flow from a raw zone of JSON-array objects: readiness over the full
    listing, Bronze with set-aside for every domain, Silver, Gold and the health report."""
    listing = list_objects(warehouse.spark, raw_root, glob)
    check_ready(listing, fs.qualify(warehouse.spark, raw_root), tuple(DOMAINS), glob.lstrip("*"))
    with exclusive_run(warehouse):
        for domain in DOMAINS:
            bronze_ingest_raw(warehouse, raw_root, domain, now, batch_id, glob)
        build_changed_silver(warehouse, now, batch_id)
        rebuild_gold(warehouse)
    report = table_health(warehouse)
    assert_healthy(report)
    return report


def build_silver(
    warehouse: Warehouse, now: dt.datetime, snapshots: Sequence[dt.date] | None = None,
    batch_id: str | None = None,
) -> None:
    """Upsert the four Silver tables from Bronze, for all or only the given snapshots.

    Silver is always derived from every Bronze delivery of a touched snapshot,
    never from the new batch alone, so an older delivery can never overwrite a
    newer one.
    """
    for domain in DOMAINS:
        build_silver_domain(warehouse, domain, now, snapshots, batch_id)


def build_silver_domain(
    warehouse: Warehouse, domain: str, now: dt.datetime, snapshots: Sequence[dt.date] | None = None,
    batch_id: str | None = None,
) -> None:
    """Upsert the Silver tables of one domain; carts give cart items and carts."""
    bronze = warehouse.read("bronze", domain_spec(domain).bronze_table, snapshots)
    if domain == "products":
        warehouse.upsert(silver.silver_products(bronze, now), "silver", "products", batch_id, dealt=True)
        return
    if domain == "users":
        warehouse.upsert(silver.silver_users(bronze, now), "silver", "users", batch_id, dealt=True)
        return
    items = silver.grouped_cart_items(bronze, now).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        warehouse.upsert(items, "silver", "cart_items", batch_id, dealt=True)
        warehouse.upsert(silver.cart_headers(items, now), "silver", "carts", batch_id, dealt=True)
    finally:
        items.unpersist()


def build_changed_silver(warehouse: Warehouse, now: dt.datetime, batch_id: str | None = None) -> dict[str, list]:
    """Upsert Silver for the snapshots whose Bronze rows differ from those it was last built from.

    Each domain's state is saved once its tables are written, so a run that was interrupted is
    made up for by the next one. Returns the snapshot dates by domain.
    """
    changed = {}
    for domain in DOMAINS:
        current = progress.bronze_digests(warehouse, domain)
        built = progress.built_digests(warehouse, domain)
        changed[domain] = sorted(date for date, digest in current.items() if built.get(date) != digest)
        if changed[domain] or not all(warehouse.exists("silver", name) for name in SILVER_OF[domain]):
            snapshots = changed[domain] if len(changed[domain]) < len(current) else None
            build_silver_domain(warehouse, domain, now, snapshots, batch_id)
            progress.save_built(warehouse, domain, current)
    return changed


def build_gold(
    warehouse: Warehouse,
    products: DataFrame | None = None,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the six Gold tables in full from Silver; returns their row counts.

    Silver is read from the warehouse unless given.  The fact is stored once
    and both sales marts read the stored copy.
    """
    products = products if products is not None else warehouse.read("silver", "products")
    users = users if users is not None else warehouse.read("silver", "users")
    items = items if items is not None else warehouse.read("silver", "cart_items")
    warehouse.overwrite(gold.dim_products(products), "gold", "dim_products")
    warehouse.overwrite(gold.dim_users(users), "gold", "dim_users")
    fact = gold.fact_cart_items(
        items, products, warehouse.read("gold", "dim_products"), warehouse.read("gold", "dim_users"))
    # There are few months, so lines are written where they were joined and not shipped once more.
    warehouse.overwrite(fact, "gold", "fact_cart_items", dealt=True)
    stored_fact = warehouse.read("gold", "fact_cart_items")
    warehouse.overwrite(gold.sales_by_category_month(stored_fact), "gold", "agg_sales_by_category_month")
    warehouse.overwrite(gold.sales_by_region_month(stored_fact), "gold", "agg_sales_by_region_month")
    warehouse.overwrite(gold.product_price_history(products), "gold", "agg_product_price_history")
    return gold_counts(warehouse)


def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild Gold from Silver, and note what it was built from."""
    build_gold(warehouse)
    progress.save_built(warehouse, "gold", progress.silver_state(warehouse))


def gold_counts(warehouse: Warehouse) -> DataFrame:
    parts = [
        warehouse.read("gold", name).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name in GOLD_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_listing(feeds: Mapping[str, DataFrame], path_col: str = "source_path") -> DataFrame:
    """The raw zone seen through the feeds: one row per distinct object key."""
    listing = None
    for df in feeds.values():
        part = df.select(F.col(path_col).alias("path")).distinct()
        listing = part if listing is None else listing.unionByName(part)
    return listing


def check_ready(listing: DataFrame, root: str = DEFAULT_ROOT, domains: Sequence[str] = tuple(DOMAINS),
                suffix: str = ".json") -> None:
    ready = raw_zone_readiness(listing, root, domains, suffix).collect()
    missing = [r.domain for r in ready if not r.ready]
    if missing:
        raise RawZoneNotReady("no raw JSON object for: " + ", ".join(missing))


def run_full_build(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    now: dt.datetime,
    batch_id: str = "manual",
    *,
    raw_root: str = DEFAULT_ROOT,
    listing: DataFrame | None = None,
    ready_suffix: str = ".json",
) -> DataFrame:
    """Readiness, Bronze for every domain, Silver, Gold, then the health report.

    Raises when a domain has no raw object or when the health check fails.
    """
    check_ready(listing if listing is not None else feed_listing(feeds), raw_root, list(feeds), ready_suffix)
    with exclusive_run(warehouse):
        for domain in DOMAINS:
            bronze_ingest(warehouse, domain, feeds[domain], now, batch_id)
        build_changed_silver(warehouse, now, batch_id)
        rebuild_gold(warehouse)
    report = table_health(warehouse)
    assert_healthy(report)
    return report


def refresh_snapshots(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    now: dt.datetime,
    batch_id: str = "manual",
) -> list:
    """Load newly arrived rows, upsert only the Silver partitions they touch, rebuild Gold.

    Returns the touched snapshot dates.
    """
    touched: set = set()
    with exclusive_run(warehouse):
        for domain, records in feeds.items():
            touched.update(bronze_ingest(warehouse, domain, records, now, batch_id))
        if touched:
            build_silver(warehouse, now, sorted(touched), batch_id)
            build_gold(warehouse)
    return sorted(touched)
