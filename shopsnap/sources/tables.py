"""Warehouse tables as partitioned Parquet folders, with merge and overwrite sinks.

Tables live at ``<root>/<layer>/<name>``.  Parquet has no row-level ``MERGE``,
so merges are joins followed by partition-level writes:

* ``insert_only`` appends the batch rows whose key is not stored yet;
* ``upsert`` rewrites only the partitions the batch touches (matched rows are
  replaced whole, others inserted, nothing deleted);
* ``overwrite`` replaces data and schema entirely.

Spark cannot overwrite a table it is reading, so every merge stages its input
under ``<root>/_staging`` first, which also cuts the lineage and makes the merge
survive lost executors.  Merges assume one writer per table at a time.

With ``change_log`` on, every upsert also appends one row per touched
partition to ``<table root>/_changes``: how many batch keys replaced a stored
row and how many were inserted, to audit corrections.

A ``branch`` other than ``main`` writes to ``<root>/_branches/<branch>`` and
reads partition by partition: a partition the branch has written shadows the
main one, every other partition is read from main.  Forking a branch copies
nothing; only the partitions a branch changes are stored twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.schemas import TableSpec, table_spec
from shopsnap.sources import fs

MAIN = "main"
# Marks a branch's table that was overwritten as a whole, so that no partition of main shows through.
REPLACES_MAIN = "_replaces_main"
# Keys and content hashes take about half the space that Spark's default leaves them.
COMPRESSION = "zstd"


class TableMissing(LookupError):
    pass


class DuplicateKeys(ValueError):
    pass


CHANGES_DDL = ("batch_id STRING, layer STRING, table_name STRING, partition_value STRING, "
               "n_replaced BIGINT, n_inserted BIGINT")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, branch: str = MAIN, change_log: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.branch = branch
        self.change_log = change_log

    # -- locations -----------------------------------------------------------------
    def _dir(self, spec: TableSpec, branch: str) -> str:
        if branch == MAIN:
            return f"{self.root}/{spec.layer}/{spec.name}"
        return f"{self.root}/_branches/{branch}/{spec.layer}/{spec.name}"

    def path(self, layer: str, name: str) -> str:
        return self._dir(table_spec(layer, name), self.branch)

    def on_branch(self, branch: str) -> Warehouse:
        return Warehouse(self.spark, self.root, branch, self.change_log)

    def branches(self) -> list[str]:
        """Names of the branches other than main that hold data."""
        return fs.names(self.spark, f"{self.root}/_branches")

    def state_path(self, name: str) -> str:
        """Where this branch keeps what its runs have to remember."""
        branch = "" if self.branch == MAIN else f"/_branches/{self.branch}"
        return f"{self.root}{branch}/_state/{name}"

    def owns(self, layer: str, name: str) -> bool:
        """Whether this branch itself has written to the table."""
        return fs.exists(self.spark, self.path(layer, name))

    def changes_path(self) -> str:
        if self.branch == MAIN:
            return f"{self.root}/_changes"
        return f"{self.root}/_branches/{self.branch}/_changes"

    def changes(self) -> DataFrame:
        """The upsert log of this branch (empty when nothing was logged)."""
        path = self.changes_path()
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], CHANGES_DDL)
        return self.spark.read.schema(CHANGES_DDL).parquet(path)

    def _count_changes(self, staged: DataFrame, target: DataFrame | None, spec: TableSpec) -> list:
        """Per touched partition, batch keys matching a stored row and the rest.

        Keys compare with ``=`` as in the merge, so a NULL key is an insert.  The
        result has one row per touched partition, bounded by the snapshot calendar.
        """
        part = F.col(spec.partition_by).cast("string").alias("partition_value")
        if target is None:
            hits = staged.select(part, F.lit(None).alias("_hit"))
        else:
            stored = target.select(*spec.keys).withColumn("_hit", F.lit(1))
            hits = staged.select(*spec.keys).join(stored, list(spec.keys), "left").select(part, "_hit")
        return hits.groupBy("partition_value").agg(
            F.count("_hit").alias("n_replaced"),
            (F.count(F.lit(1)) - F.count("_hit")).alias("n_inserted")).collect()

    def _log_changes(self, rows: list, spec: TableSpec, batch_id: str | None) -> None:
        log = [(batch_id, spec.layer, spec.name, r.partition_value, r.n_replaced, r.n_inserted) for r in rows]
        self.spark.createDataFrame(log, CHANGES_DDL).write.mode("append").parquet(self.changes_path())

    def exists(self, layer: str, name: str) -> bool:
        spec = table_spec(layer, name)
        return fs.exists(self.spark, self._dir(spec, MAIN)) or (
            self.branch != MAIN and fs.exists(self.spark, self._dir(spec, self.branch))
        )

    # -- reads -----------------------------------------------------------------------
    def _read_dir(self, spec: TableSpec, path: str) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(path).select(*spec.columns)

    def _partition_values(self, path: str, column: str) -> list[str]:
        """Partition values present under a table folder, from the listing alone."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        hfs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not hfs.exists(p):
            return []
        prefix = f"{column}="
        names = [s.getPath().getName() for s in hfs.listStatus(p) if s.isDirectory()]
        return [n[len(prefix):] for n in names if n.startswith(prefix)]

    def read(self, layer: str, name: str, partitions: Sequence | None = None) -> DataFrame:
        """The table as this branch sees it, optionally restricted to some partitions."""
        spec = table_spec(layer, name)
        main_dir = self._dir(spec, MAIN)
        main = self._read_dir(spec, main_dir) if fs.exists(self.spark, main_dir) else None
        df = main
        if self.branch != MAIN:
            br_dir = self._dir(spec, self.branch)
            if fs.exists(self.spark, br_dir):
                br = self._read_dir(spec, br_dir)
                whole = fs.exists(self.spark, f"{br_dir}/{REPLACES_MAIN}")
                if main is None or spec.partition_by is None or whole:
                    df = br
                else:
                    shadowed = self._partition_values(br_dir, spec.partition_by)
                    part = F.col(spec.partition_by).cast("string")
                    df = br.unionByName(main.filter(~part.isin(shadowed)) if shadowed else main)
        if df is None:
            raise TableMissing(f"{layer}.{name} does not exist under {self.root}")
        if partitions is not None:
            if spec.partition_by is None:
                raise ValueError(f"{layer}.{name} is not partitioned")
            df = df.filter(F.col(spec.partition_by).isin(list(partitions)))
        return df

    # -- staging ---------------------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write rows to a new folder of their own; returns them as stored, and the folder."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def _conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def _touched(self, staged: DataFrame, spec: TableSpec) -> list:
        # Distinct partition values of one batch: bounded by the snapshot calendar.
        return [r[0] for r in staged.select(spec.partition_by).distinct().collect()]

    def _checked_partitions(self, staged: DataFrame, spec: TableSpec) -> list:
        """Touched partition values of an upsert batch; raises when a key holds two rows.

        When the partition column is part of the key, one aggregation answers both
        (one row per touched partition comes back), so the batch is read once.
        """
        keys = list(spec.keys)
        per_key = staged.groupBy(*keys).count()
        if spec.partition_by in keys:
            rows = per_key.groupBy(spec.partition_by).agg(F.max("count").alias("_most")).collect()
            clean = all(r["_most"] == 1 for r in rows)
        else:
            rows, clean = None, not per_key.filter(F.col("count") > 1).limit(1).collect()
        if not clean:
            dup = per_key.filter(F.col("count") > 1).limit(1).collect()
            raise DuplicateKeys(f"{spec.layer}.{spec.name}: batch holds several rows for key {dup[0][:-1]}")
        return [r[0] for r in rows] if rows is not None else self._touched(staged, spec)

    def _listed(self, spec: TableSpec) -> list:
        """Partition values of the table on this branch, typed, from the folder listing."""
        dtype = spec.schema[spec.partition_by].dataType.simpleString()
        out = []
        for v in self._partition_values(self._dir(spec, self.branch), spec.partition_by):
            if v == "__HIVE_DEFAULT_PARTITION__":
                out.append(None)
            else:
                out.append(dt.date.fromisoformat(v) if dtype == "date" else v)
        return sorted(out, key=lambda x: (x is None, x))

    def _create(self, df: DataFrame, spec: TableSpec, check_keys: bool, dealt: bool = False) -> list:
        """First write of a table straight from the plan; returns its partitions.

        Key uniqueness is checked on the written files; a table failing it is
        removed again (it was created by this call).
        """
        self._write_new(df, spec, "errorifexists", dealt)
        if check_keys:
            written = self._read_dir(spec, self._dir(spec, self.branch))
            dup = written.groupBy(*spec.keys).count().filter(F.col("count") > 1).limit(1).collect()
            if dup:
                fs.delete_own(self.spark, self._dir(spec, self.branch))
                raise DuplicateKeys(f"{spec.layer}.{spec.name}: batch holds several rows for key {dup[0][:-1]}")
        return self._listed(spec) if spec.partition_by else []

    def _gathered(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows of a partition brought together, so that the number of files follows the data's size.

        Adaptive execution splits large partitions over several tasks and merges small ones.
        """
        return df.hint("rebalance", F.col(spec.partition_by)) if spec.partition_by else df

    def _write_new(self, df: DataFrame, spec: TableSpec, mode: str, dealt: bool = False) -> None:
        writer = (df if dealt else self._gathered(df, spec)).write.mode(mode).option("compression", COMPRESSION)
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.parquet(self._dir(spec, self.branch))

    def _replace_partitions(self, df: DataFrame, spec: TableSpec) -> None:
        (self._gathered(df, spec).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", COMPRESSION)
         .partitionBy(spec.partition_by).parquet(self._dir(spec, self.branch)))

    # -- sinks -----------------------------------------------------------------------
    def create_if_absent(self, df: DataFrame, layer: str, name: str) -> bool:
        """Create and fill the table only when it does not exist; True when created."""
        spec = table_spec(layer, name)
        if self.exists(layer, name):
            return False
        self._write_new(self._conform(df, spec), spec, "errorifexists")
        return True

    def insert_only(self, df: DataFrame, layer: str, name: str, *, dealt: bool = False) -> list:
        """Add the rows whose key is not stored yet; replaying a batch adds nothing.

        Returns the partition values the batch touches.  ``dealt`` tells that each partition's rows
        are in few tasks already, so that a new table is written from those.
        """
        spec = table_spec(layer, name)
        keys = list(spec.keys)
        if not self.exists(layer, name):
            return self._create(self._conform(df, spec), spec, check_keys=False, dealt=dealt)
        staged, stage_path = self.stage(self._conform(df, spec), f"{layer}-{name}")
        try:
            touched = self._touched(staged, spec)
            if not touched:
                return []
            target = self.read(layer, name, touched)
            new = staged.join(target.select(*keys), keys, "left_anti")
            if self.branch == MAIN:
                self._write_new(new, spec, "append")
                return touched
            # On a branch, copy on write only the partitions that gain rows.
            added, added_path = self.stage(new, f"{layer}-{name}-added")
            try:
                changed = self._touched(added, spec)
                if changed:
                    merged, merged_path = self.stage(
                        self.read(layer, name, changed).unionByName(added), f"{layer}-{name}-merged")
                    # Kept if the overwrite fails: it may then be the only full copy.
                    self._replace_partitions(merged, spec)
                    fs.delete_own(self.spark, merged_path)
            finally:
                fs.delete_own(self.spark, added_path)
            return touched
        finally:
            fs.delete_own(self.spark, stage_path)

    def upsert(self, df: DataFrame, layer: str, name: str, batch_id: str | None = None, *, dealt: bool = False) -> list:
        """Replace matched rows whole and insert the rest, rewriting only touched partitions.

        Rejects a batch holding two rows for one key.  Returns the touched
        partition values.  With ``change_log`` on, the replaced and inserted
        counts are logged under ``batch_id`` once the merge has succeeded.  ``dealt`` is that of ``insert_only``.
        """
        spec = table_spec(layer, name)
        keys = list(spec.keys)
        log = self.change_log and spec.partition_by is not None
        if not self.exists(layer, name):
            created = self._create(self._conform(df, spec), spec, check_keys=True, dealt=dealt)
            if log:
                written = self._read_dir(spec, self._dir(spec, self.branch))
                self._log_changes(self._count_changes(written, None, spec), spec, batch_id)
            return created
        staged, stage_path = self.stage(self._conform(df, spec), f"{layer}-{name}")
        try:
            touched = self._checked_partitions(staged, spec)
            if not touched:
                return []
            target = self.read(layer, name, touched)
            counts = self._count_changes(staged, target, spec) if log else []
            kept = target.join(staged.select(*keys), keys, "left_anti")
            merged, merged_path = self.stage(kept.unionByName(staged), f"{layer}-{name}-merged")
            # Kept if the overwrite fails: it may then be the only full copy.
            self._replace_partitions(merged, spec)
            fs.delete_own(self.spark, merged_path)
            if log:
                self._log_changes(counts, spec, batch_id)
            return touched
        finally:
            fs.delete_own(self.spark, stage_path)

    def take_over(self, branch: str, layer: str, name: str) -> None:
        """Replace partitions of this table, or all of it, by what ``branch`` has written.

        The branch stays as it is, so an interrupted call can be repeated.
        """
        spec = table_spec(layer, name)
        source = self._dir(spec, branch)
        if not fs.exists(self.spark, source):
            return
        df = self._read_dir(spec, source)
        if spec.partition_by is None or fs.exists(self.spark, f"{source}/{REPLACES_MAIN}"):
            self.overwrite(df, layer, name)
        else:
            self._replace_partitions(df, spec)

    def rewrite(self, layer: str, name: str, hit: Column, change: Callable[[DataFrame], DataFrame]) -> int:
        """Write every partition with a row where ``hit`` is true anew, as ``change`` returns its rows.

        Only what this branch has written itself is touched, and no old data file of those partitions remains.
        Returns how many rows were hit.
        """
        spec = table_spec(layer, name)
        if not self.owns(layer, name):
            return 0
        stored = self._read_dir(spec, self._dir(spec, self.branch))
        part = F.col(spec.partition_by) if spec.partition_by else F.lit(None)
        counts = {r[0]: r["n"] for r in stored.where(hit).groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
        if not counts:
            return 0
        held = stored.where(part.isin([*counts])) if spec.partition_by else stored
        staged, path = self.stage(change(held), f"{layer}-{name}-rewritten")
        # Kept if the overwrite fails: it may then be the only full copy.
        if spec.partition_by:
            self._replace_partitions(staged, spec)
            left = {r[0] for r in staged.select(part).distinct().collect()}
            for value in counts.keys() - left:  # an overwrite skips partitions that get no rows
                empty = staged.drop(spec.partition_by).limit(0).coalesce(1)
                empty.write.mode("overwrite").parquet(f"{self._dir(spec, self.branch)}/{spec.partition_by}={value}")
        else:
            self.overwrite(staged, layer, name)
        fs.delete_own(self.spark, path)
        return sum(counts.values())

    def overwrite(self, df: DataFrame, layer: str, name: str, *, dealt: bool = False) -> None:
        """Replace the table's data and schema entirely; partitions not rewritten disappear."""
        spec = table_spec(layer, name)
        rows = self._conform(df, spec)
        writer = (rows if dealt else self._gathered(rows, spec)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        writer.parquet(self._dir(spec, self.branch))
        if self.branch != MAIN:
            fs.touch(self.spark, f"{self._dir(spec, self.branch)}/{REPLACES_MAIN}")
