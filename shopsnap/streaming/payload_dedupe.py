"""Streaming payload deduplication that remembers a payload for a retention period.

Arrival time is the ingestion stamp of each response.  A (domain, snapshot,
body hash) that was kept suppresses its repeats until they arrive more than
the retention period after it.  Each micro-batch is compared with the rows kept
so far, which are the output itself, so there is no watermark and a payload
that arrives late is never lost.  The output is partitioned by snapshot, and a batch
reads only the snapshots it holds, so its cost doesn't grow with the history.  A batch that runs again after a failure finds
its own rows there and adds none twice.  Expiry follows arrival time, never the
snapshot date, since backfills deliver old snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsnap.sources.landing import route

RETENTION_DAYS = 30
KEYS = ("domain", "snapshot_date", "body_sha256")
KEPT = "domain STRING, snapshot_date DATE, ingestion_ts BIGINT, body_sha256 STRING, body STRING"


def new_payloads(accepted: DataFrame, kept: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The rows of ``accepted`` that no kept row, old or new, suppresses."""
    arrived = accepted.select(*KEYS, F.col("ingestion_ts").alias("new"), F.lit(None).cast("bigint").alias("old"), "body")
    known = kept.select(*KEYS, F.lit(None).cast("bigint").alias("new"), F.col("ingestion_ts").alias("old"), F.lit(None).cast("string").alias("body"))
    seen = arrived.union(known).groupBy(*KEYS).agg(
        F.array_sort(F.collect_set("new")).alias("times"), F.max("old").alias("last"), F.max("body").alias("body"))

    def keep(chosen, time):
        last = F.coalesce(F.try_element_at(chosen, F.lit(-1)), F.col("last"))
        return F.when(last.isNull() | (time > last + retention_days * 86_400_000), F.concat(chosen, F.array(time))).otherwise(chosen)

    times = F.aggregate("times", F.array().cast("array<bigint>"), keep)
    return seen.select("domain", "snapshot_date", F.explode(times).alias("ingestion_ts"), "body_sha256", "body")


def kept_payloads(spark: SparkSession, path: str, snapshots: list[dt.date | None] | None = None) -> DataFrame:
    """The payloads kept in the folder ``path``, of all or only the given snapshots."""
    kept = spark.read.schema(KEPT).parquet(path)
    if snapshots is not None:
        date = F.col("snapshot_date")
        known = date.isin([d for d in snapshots if d is not None])
        kept = kept.where(known | date.isNull() if None in snapshots else known)
    return kept.select("domain", "snapshot_date", "ingestion_ts", "body_sha256", "body")


def dedupe_payload_stream(
    responses: DataFrame, path: str, checkpoint: str, retention_days: int = RETENTION_DAYS
) -> StreamingQuery:
    """Append accepted responses without repeats to the Parquet folder ``path``; stops when all input is read."""
    spark = responses.sparkSession
    spark.createDataFrame([], KEPT).write.mode("append").partitionBy("snapshot_date").parquet(path)
    accepted = responses.filter(route() == "accept").select(
        "domain", "snapshot_date", "ingestion_ts", F.sha2(F.col("body"), 256).alias("body_sha256"), "body")

    def add(batch: DataFrame, _: int) -> None:
        # Distinct snapshots of one batch: bounded by the snapshot calendar.
        dates = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        kept = kept_payloads(batch.sparkSession, path, dates)
        new_payloads(batch, kept, retention_days).write.mode("append").partitionBy("snapshot_date").parquet(path)

    return (accepted.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
