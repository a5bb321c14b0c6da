"""Versioned tables: saved states with ``_branch``, ``_version`` and ``_committed_at``.

Every saved state holds the whole table at that state.  States are stored as
an append-only Parquet table partitioned by branch and version and registered
in the session catalog, so

* reading a version, or the head of a branch, prunes to one partition;
* saving a state appends one new partition and never rewrites stored ones;
* adding a column is a catalog change (``ALTER TABLE .. ADD COLUMNS``): data
  files stay as they are and older rows read NULL.

Version ids rise with commit time across all branches; a new state takes the
greatest id plus one.  There is no commit protocol: one writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.functions.exact import money, round2
from shopsnap.functions.paths import ts_literal

VERSION_COLUMNS = ["_branch", "_version", "_committed_at"]
MAIN = "main"


def version_history(versions: DataFrame) -> DataFrame:
    """One row per saved state with its commit time and row count, by version."""
    return versions.groupBy("_branch", "_version").agg(
        F.max("_committed_at").alias("committed_at"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    ).orderBy("_version")


def read_at_version(versions: DataFrame, version: int, columns: list[str] | None = None) -> DataFrame:
    rows = versions.filter(F.col("_version") == F.lit(version))
    return rows.select(*columns) if columns else rows.drop(*VERSION_COLUMNS)


def _state(versions: DataFrame, chosen, columns: list[str] | None) -> DataFrame:
    rows = versions.filter(F.col("_version") == chosen)
    return rows.select(*columns) if columns else rows.drop(*VERSION_COLUMNS)


def read_at_timestamp(versions: DataFrame, ts: dt.datetime, branch: str = MAIN,
                      columns: list[str] | None = None) -> DataFrame:
    """The branch's last state committed at or before ``ts`` (a scalar subquery, no driver round trip)."""
    chosen = versions.filter((F.col("_branch") == branch) & (F.col("_committed_at") <= ts_literal(ts))).agg(
        F.max("_version")).scalar()
    return _state(versions, chosen, columns)


def head_version(versions: DataFrame, branch: str):
    return versions.filter(F.col("_branch") == F.lit(branch)).agg(F.max("_version")).scalar()


def read_branch(versions: DataFrame, branch: str, columns: list[str] | None = None) -> DataFrame:
    """The head state (greatest version) of a branch; no rows for an unknown branch."""
    return _state(versions, head_version(versions, branch), columns)


def reprice(state: DataFrame, factor: float) -> DataFrame:
    """Each non-NULL price times ``factor``, rounded half away from zero to cents."""
    return state.withColumn("price", round2(money("price") * F.lit(factor).cast("decimal(10,4)")))


class VersionedTable:
    """A versioned table stored at ``path`` and registered as ``name`` in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path

    @classmethod
    def create(cls, spark: SparkSession, name: str, path: str, states: DataFrame) -> VersionedTable:
        """Register the table and store the given states (rows carrying the version columns)."""
        data_cols = [c for c in states.columns if c not in VERSION_COLUMNS]
        ordered = states.select(*data_cols, "_committed_at", "_branch", "_version")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} already exists")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (_branch, _version) "
                  f"LOCATION '{path}'")
        table = cls(spark, name, path)
        table._append(ordered)
        return table

    def _append(self, rows: DataFrame) -> None:
        fields = self.spark.table(self.name).schema.fields
        filled = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
        rows.select(*filled).write.insertInto(self.name, overwrite=False)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_version(self, state: DataFrame, branch: str, committed_at: dt.datetime) -> DataFrame:
        """Save ``state`` as the next version on ``branch``; returns the rows written."""
        current = self.read()
        next_version = current.agg(F.coalesce(F.max("_version"), F.lit(0)) + 1).first()[0]
        rows = state.withColumns({
            "_branch": F.lit(branch), "_version": F.lit(next_version).cast("bigint"),
            "_committed_at": ts_literal(committed_at),
        })
        self._append(rows)
        return self.read().filter(F.col("_version") == F.lit(next_version))

    def add_columns(self, ddl: str) -> DataFrame:
        """Add nullable columns by changing the table's schema only; returns the table."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({ddl})")
        return self.read()


def merge_branch(table: VersionedTable, branch: str, committed_at: dt.datetime, key: str = "product_id") -> DataFrame:
    """Merge a branch into main and save the result as main's next version; returns what became of each key.

    Both heads are compared with the state that the branch began from, in one pass over the three. ``outcome`` tells which
    head changed a row: ``unchanged``, ``main``, ``branch``, ``both`` if alike, or ``conflict``. Changes of the branch are taken, and main
    wins a conflict. ``in_merged`` tells whether the merged state holds the row. An unknown branch saves nothing.
    """
    versions = table.read()
    columns = [c for c in versions.columns if c not in (key, *VERSION_COLUMNS)]
    ids = versions.groupBy("_branch").agg(F.min("_version").alias("first"), F.max("_version").alias("head"))
    ids = {r["_branch"]: r for r in ids.where(F.col("_branch").isin(MAIN, branch)).collect()}
    trial = ids.get(branch)
    before = (F.col("_branch") == MAIN) & (F.col("_version") < F.lit(trial and trial["first"]))
    base = versions.where(before).agg(F.max("_version")).first()[0]
    main = ids[MAIN]["head"] if MAIN in ids else None
    heads = {"_main": main, "_trial": trial and trial["head"], "_base": base}
    state = F.struct(*columns)
    rows = versions.where(F.col("_version").isin([v for v in heads.values() if v is not None]) & F.lit(trial is not None))
    rows = rows.groupBy(key).agg(*(F.max(F.when(F.col("_version") == F.lit(v), state)).alias(n) for n, v in heads.items()))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    outcome = (F.when(same("_main", "_base") & same("_trial", "_base"), "unchanged").when(same("_trial", "_base"), "main")
               .when(same("_main", "_base"), "branch").when(same("_main", "_trial"), "both").otherwise("conflict"))
    merged = rows.withColumn("outcome", outcome).withColumn(
        "_merged", F.when(F.col("outcome") == "branch", F.col("_trial")).otherwise(F.col("_main")))
    if trial is not None:
        table.append_version(merged.where("_merged is not null").select(key, "_merged.*"), MAIN, committed_at)
    return merged.select(key, "outcome", F.col("_merged").isNotNull().alias("in_merged"), "_merged.*")
