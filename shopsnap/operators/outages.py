"""Periods in which an API gave no usable data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.sources.landing import route

_DAY_MS = 86_400_000


def api_outages(responses: DataFrame) -> DataFrame:
    """One row per longest run of failed calls of a domain, up to its next successful call.

    Retries share their call's ingestion time, so a call fails only if all of them do. Failed calls with the same next success
    belong together. It is looked for within the day first and then among the first successes of later days, so
    no task has to sort all calls of a domain. ``n_missing`` counts snapshots asked for in vain and never delivered.
    """
    routed = responses.select("domain", "snapshot_date", "ingestion_ts", (route() == "accept").alias("ok"))
    calls = routed.groupBy("domain", "ingestion_ts").agg(F.max("ok").alias("ok"))
    calls = calls.withColumn("day", F.floor(F.col("ingestion_ts") / _DAY_MS))
    success = F.when(F.col("ok"), F.col("ingestion_ts"))
    days = calls.groupBy("domain", "day").agg(F.min(success).alias("first"))
    later = Window.partitionBy("domain").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("domain", "day", F.min("first").over(later).alias("later"))
    rest = Window.partitionBy("domain", "day").orderBy("ingestion_ts").rowsBetween(1, Window.unboundedFollowing)
    failed = calls.withColumn("next", F.min(success).over(rest)).where("not ok").join(days, ["domain", "day"])
    failed = failed.select("domain", "ingestion_ts", F.coalesce("next", "later").alias("ended_ms"))
    outages = failed.groupBy("domain", "ended_ms").agg(
        F.min("ingestion_ts").alias("started_ms"), F.count("*").alias("n_calls"))
    delivered = routed.where("ok").select("domain", "snapshot_date").distinct()
    missing = routed.join(delivered, ["domain", "snapshot_date"], "left_anti").join(failed, ["domain", "ingestion_ts"])
    missing = missing.groupBy("domain", F.coalesce("ended_ms", F.lit(-1)).alias("_ended")).agg(
        F.count_distinct("snapshot_date").alias("n_missing"))
    return outages.withColumn("_ended", F.coalesce("ended_ms", F.lit(-1))).join(missing, ["domain", "_ended"], "left").select(
        "domain", "started_ms", "ended_ms", (F.col("ended_ms") - F.col("started_ms")).alias("duration_ms"), "n_calls",
        F.coalesce("n_missing", F.lit(0)).alias("n_missing"))
