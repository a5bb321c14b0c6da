"""The raw zone as a listing of objects: readiness and new-object detection.

Both operators take a listing DataFrame ``(path, modificationTime, ...)`` so the
same code serves a cloud listing, ``list_objects`` over a Hadoop path, or any
table of object metadata.  Every object counts: nothing is sampled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.functions.paths import path_domain, ts_literal, with_path_metadata
from shopsnap.schemas import DOMAINS
from shopsnap.sources import fs

DEFAULT_ROOT = "s3a://raw-zone/shopfeed"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def list_objects(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Listing of every file under ``root`` (path, modificationTime, length), without contents.

    The ``binaryFile`` source lists and prunes on the executors; only metadata
    columns are selected, so no file is opened.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT"
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(root))
    return df.select("path", "modificationTime", "length")


def _is_json(path_col: str = "path"):
    return F.col(path_col).endswith(".json")


def raw_zone_readiness(
    listing: DataFrame, root: str = DEFAULT_ROOT, domains: Sequence[str] = tuple(DOMAINS),
    suffix: str = ".json",
) -> DataFrame:
    """Per listed domain: the number of JSON objects under ``<root>/<domain>/`` and readiness."""
    spark = listing.sparkSession
    prefix = root.rstrip("/") + "/"
    counts = (listing.filter(F.col("path").startswith(prefix) & F.col("path").endswith(suffix))
              .select(path_domain("path", root).alias("domain"))
              .groupBy("domain").agg(F.count(F.lit(1)).alias("n_json")))
    # The expected-domain list is a handful of names: broadcasting it is bounded.
    wanted = spark.createDataFrame([(d,) for d in domains], "domain STRING")
    return (F.broadcast(wanted).join(counts, "domain", "left")
            .select("domain", F.coalesce("n_json", F.lit(0)).cast("bigint").alias("n_json"))
            .withColumn("ready", F.col("n_json") > 0))


def detect_new_objects(listing: DataFrame, last_seen: dt.datetime = EPOCH) -> DataFrame:
    """JSON objects modified strictly after ``last_seen``, each with the next mark.

    ``new_mark`` is the greatest modification time among them, the same on
    every row; the caller stores it only after the triggered load succeeds, so
    a failed run is detected again.
    """
    new = listing.filter(_is_json() & (F.col("modificationTime") > ts_literal(last_seen)))
    mark = new.agg(F.max("modificationTime")).scalar()
    return new.select("path", "modificationTime", mark.alias("new_mark"))


def path_metadata(listing: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Domain, snapshot date and ingestion time of every JSON object, from its key."""
    df = listing.filter(_is_json()).select("path", path_domain("path", root).alias("domain"))
    df = with_path_metadata(df, "path", now, flag="used_fallback")
    return df.select("path", "domain", "snapshot_date", "ingestion_ts", "used_fallback")


def late_deliveries(listing: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Per domain and snapshot: how many JSON objects arrived and how late the last one came.

    Lateness is the ingestion time in the key against the snapshot's own date
    (midnight UTC), in whole days; keys without a usable date are left out.
    Sorted by the greatest lateness first.
    """
    meta = path_metadata(listing, root, now).filter(~F.col("used_fallback"))
    late_days = F.floor((F.unix_micros("ingestion_ts") - F.unix_date("snapshot_date") * F.lit(86_400_000_000))
                        / F.lit(86_400_000_000)).cast("bigint")
    return meta.groupBy("domain", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.min("ingestion_ts").alias("first_ingestion"),
        F.max("ingestion_ts").alias("last_ingestion"),
        F.max(late_days).alias("max_days_late"),
    ).orderBy(F.col("max_days_late").desc_nulls_last(), F.col("domain").asc_nulls_last(),
              F.col("snapshot_date").asc_nulls_last())
