"""Runnable jobs over the versioned catalogue table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopsnap.jobs.common import load
from shopsnap.session import new_run_dir
from shopsnap.sources import versions as v

CATALOG_COLUMNS = ["product_id", "title", "category", "price"]
UTC = dt.timezone.utc


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "catalog_versions")


def _stored(spark: SparkSession, data_dir: str) -> v.VersionedTable:
    """The catalogue stored as a versioned table of its own, registered under a fresh name."""
    path = new_run_dir(spark, "catalog")
    name = "catalog_states_" + path.rsplit("-", 1)[-1]
    return v.VersionedTable.create(spark, name, f"{path}/catalog", _catalog(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved states of the catalogue with commit time and size."""
    return v.version_history(_catalog(spark, data_dir))


def read_at_version(spark: SparkSession, data_dir: str, version: int = 5) -> DataFrame:
    """The catalogue as it was at a version id."""
    return v.read_at_version(_catalog(spark, data_dir), version, CATALOG_COLUMNS)


def read_at_timestamp(spark: SparkSession, data_dir: str,
                      ts: dt.datetime = dt.datetime(2024, 5, 25, tzinfo=UTC)) -> DataFrame:
    """The main line of the catalogue as of a point in time."""
    return v.read_at_timestamp(_catalog(spark, data_dir), ts, v.MAIN, CATALOG_COLUMNS)


def read_branch(spark: SparkSession, data_dir: str, branch: str = "price-trial") -> DataFrame:
    """The head state of a named branch."""
    return v.read_branch(_catalog(spark, data_dir), branch, CATALOG_COLUMNS)


def append_branch_version(spark: SparkSession, data_dir: str, branch: str = "price-trial",
                          committed_at: dt.datetime = dt.datetime(2024, 6, 15, 12, tzinfo=UTC),
                          factor: float = 1.1) -> DataFrame:
    """Save the branch head with prices times ``factor`` as the next version on that branch."""
    table = _stored(spark, data_dir)
    head = v.read_branch(table.read(), branch, CATALOG_COLUMNS)
    written = table.append_version(v.reprice(head, factor), branch, committed_at)
    return written.select(*CATALOG_COLUMNS, *v.VERSION_COLUMNS)


def add_catalog_column(spark: SparkSession, data_dir: str, column: str = "currency",
                       dtype: str = "STRING") -> DataFrame:
    """Add a nullable column to the stored catalogue without rewriting its data files."""
    table = _stored(spark, data_dir)
    return table.add_columns(f"`{column}` {dtype}").select(*CATALOG_COLUMNS, *v.VERSION_COLUMNS, column)


def merge_catalog_branch(spark: SparkSession, data_dir: str, branch: str = "price-trial",
                         committed_at: dt.datetime = dt.datetime(2024, 7, 1, 12, tzinfo=UTC)) -> DataFrame:
    """Merge a branch of the stored catalogue into main, and tell which products changed where."""
    merged = v.merge_branch(_stored(spark, data_dir), branch, committed_at)
    return merged.select("product_id", "outcome", "in_merged", "title", "category", "price")
