"""Shared plumbing for the runnable jobs: feed loading, the run clock, lazy layer frames.

A job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet table
per input (``product_feed.parquet``, ``user_feed.parquet``, ...).  The feed
tables hold the elements of the raw JSON objects, one row per element, with the
object's key in ``source_path``, which is exactly what the raw-zone reader
returns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopsnap.operators import gold, silver
from shopsnap.functions.paths import with_path_metadata
from shopsnap.operators.bronze import bronze_records, typed_records
from shopsnap.session import new_run_dir, size_shuffles_by_data
from shopsnap.sources.tables import Warehouse

# Run clock of the jobs: fixed so reruns are reproducible.  Keys without a
# snapshot date fall back to its date.
DEFAULT_NOW = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_BATCH = "manual"

FEED_TABLES = {"products": "product_feed", "users": "user_feed", "carts": "cart_feed"}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table; the session's shuffles are sized by their data from then on."""
    size_shuffles_by_data(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {domain: load(spark, data_dir, table) for domain, table in FEED_TABLES.items()}


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


@dataclass
class Layers:
    """Bronze, Silver and Gold of a set of feeds as lazy DataFrames (nothing written).

    Reports read these; the build jobs write the same transforms through the
    table sinks.
    """

    spark: SparkSession
    data_dir: str
    now: dt.datetime = DEFAULT_NOW
    batch_id: str = DEFAULT_BATCH

    def feed(self, domain: str) -> DataFrame:
        return load(self.spark, self.data_dir, FEED_TABLES[domain])

    def bronze(self, domain: str) -> DataFrame:
        return bronze_records(self.feed(domain), domain, self.now, self.batch_id)

    def records(self, domain: str) -> DataFrame:
        """Typed records with snapshot and ingestion time: all Silver needs (no hash, no shuffle)."""
        return with_path_metadata(typed_records(self.feed(domain), domain), "_source_file", self.now)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.records("products"), self.now)

    @cached_property
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.records("users"), self.now)

    @cached_property
    def silver_cart_items(self) -> DataFrame:
        return silver.silver_cart_items(self.records("carts"), self.now)

    @cached_property
    def silver_carts(self) -> DataFrame:
        return silver.cart_headers(silver.grouped_cart_items(self.records("carts"), self.now), self.now)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products)

    @cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.silver_users)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_cart_items(self.silver_cart_items, self.silver_products,
                                    self.dim_products, self.dim_users)

    @cached_property
    def sales_by_category_month(self) -> DataFrame:
        return gold.sales_by_category_month(self.fact)

    @cached_property
    def sales_by_region_month(self) -> DataFrame:
        return gold.sales_by_region_month(self.fact)

    @cached_property
    def price_history(self) -> DataFrame:
        return gold.product_price_history(self.silver_products)
