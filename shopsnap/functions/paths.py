"""Snapshot and ingestion metadata carried by a raw object's key.

Raw objects live at
``<root>/<domain>/snapshot_date=YYYY-MM-DD/ingestion_ts=<epoch ms>/<file>.json``.
Keys that lack either value, or hold an impossible date, fall back to the run
clock instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_PATTERN = r"snapshot_date=(\d{4}-\d{2}-\d{2})"
INGESTION_PATTERN = r"ingestion_ts=(\d+)"

# Epoch-millisecond range that converts to a timestamp without overflow.
_MAX_MILLIS = 9_000_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(now: dt.datetime) -> dt.datetime:
    """A naive or aware datetime as an aware UTC datetime."""
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def ts_literal(now: dt.datetime) -> Column:
    """A timezone-independent TIMESTAMP literal for an instant."""
    micros = int(utc(now).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(now: dt.datetime) -> Column:
    """The UTC calendar date of an instant, as a DATE literal."""
    return F.lit(utc(now).date())


def path_snapshot_date(path: Column | str) -> Column:
    """Snapshot date in the key, or NULL when absent or not a real date."""
    text = F.regexp_extract(_col(path), SNAPSHOT_PATTERN, 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def path_ingestion_millis(path: Column | str) -> Column:
    """Epoch milliseconds in the key, or NULL."""
    ms = F.regexp_extract(_col(path), INGESTION_PATTERN, 1).try_cast("bigint")
    return F.when(ms.between(-_MAX_MILLIS, _MAX_MILLIS), ms)


def path_ingestion_ts(path: Column | str) -> Column:
    """Ingestion time in the key as a TIMESTAMP, or NULL."""
    return F.timestamp_millis(path_ingestion_millis(path))


def path_domain(path: Column | str, root: str) -> Column:
    """The path segment right after ``root`` (NULL when the path is not under it)."""
    prefix = root.rstrip("/") + "/"
    p = _col(path)
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    return F.when(p.startswith(prefix), F.substring_index(rest, "/", 1))


def with_path_metadata(df, path_col: str, now: dt.datetime, *, flag: str | None = None):
    """Add snapshot_date and ingestion_ts derived from ``path_col``, falling back to ``now``.

    Each pattern is extracted once into its own column, so the optimizer keeps
    one regex evaluation per row instead of inlining it into every use.
    """
    p = _col(path_col)
    df = df.withColumns({
        "_snap_text": F.regexp_extract(p, SNAPSHOT_PATTERN, 1),
        "_ms_text": F.regexp_extract(p, INGESTION_PATTERN, 1),
    })
    df = df.withColumns({
        "_snap": F.try_to_date(F.col("_snap_text"), "yyyy-MM-dd"),
        "_ms": F.col("_ms_text").try_cast("bigint"),
    })
    ms = F.when(F.col("_ms").between(-_MAX_MILLIS, _MAX_MILLIS), F.col("_ms"))
    df = df.withColumn("_ing", F.timestamp_millis(ms))
    cols = {
        "snapshot_date": F.coalesce(F.col("_snap"), date_literal(now)),
        "ingestion_ts": F.coalesce(F.col("_ing"), ts_literal(now)),
    }
    if flag:
        cols[flag] = F.col("_snap").isNull() | F.col("_ing").isNull()
    return df.withColumns(cols).drop("_snap_text", "_ms_text", "_snap", "_ms", "_ing")
