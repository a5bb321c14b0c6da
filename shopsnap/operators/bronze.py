"""Bronze: source records plus snapshot, ingestion time, lineage and a content hash.

Input is one row per element of a raw JSON array with the object's key in a path
column (what ``sources.raw.read_raw_json`` returns).  A record delivered several
times for one snapshot, within one object or across objects, collapses to the
copy with the latest ingestion time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.functions.hashing import record_hash
from shopsnap.functions.paths import ts_literal, with_path_metadata
from shopsnap.operators.latest import by_partition, latest_per
from shopsnap.schemas import SOURCE_SYSTEM, domain_spec

# The hash comes first, as it tells rows apart quickest when they are sorted.
BRONZE_KEYS = ("_record_hash", "snapshot_date")


def typed_records(records: DataFrame, domain: str, path_col: str = "source_path") -> DataFrame:
    """The declared source fields, cast to their declared types, plus the object path."""
    spec = domain_spec(domain)
    return records.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields],
        F.col(path_col).alias("_source_file"),
    )


def bronze_records(
    records: DataFrame,
    domain: str,
    now: dt.datetime,
    batch_id: str = "manual",
    *,
    path_col: str = "source_path",
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Bronze rows for one batch: one per (snapshot_date, _record_hash)."""
    spec = domain_spec(domain)
    df = typed_records(records, domain, path_col)
    df = with_path_metadata(df, "_source_file", now)
    # Hashes are longer than most records, so they are made after the shuffle.
    df = by_partition(df, "snapshot_date", spec.field_names).withColumn("_record_hash", record_hash(spec.schema))
    df = latest_per(df, BRONZE_KEYS, ["ingestion_ts", "_source_file"])
    df = df.withColumns({
        "_ingested_at": ts_literal(now),
        "_batch_id": F.lit(batch_id),
        "source_domain": F.lit(spec.name),
        "source_system": F.lit(source_system),
    })
    return df.select(
        *spec.field_names, "_source_file", "snapshot_date", "ingestion_ts", "_ingested_at",
        "_batch_id", "source_domain", "source_system", "_record_hash",
    )
