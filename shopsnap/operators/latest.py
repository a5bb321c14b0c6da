"""Keep the newest row per key.

Each key's rows are reduced to the greatest one, first within every map task and then across them, so a key
repeated millions of times ships one row per task. Where most keys hold one row, that first step only sorts the
whole input for nothing; ``by_partition`` then brings the rows of a key together before they are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The group of keys a row was dealt by, and how many groups each partition of a table has: the most files it gets.
GROUP = "_group"
GROUPS_PER_PARTITION = 16


def by_partition(df: DataFrame, partition: str, keys: Sequence[str]) -> DataFrame:
    """Rows dealt to tasks by a table's partition and groups of ``keys``.

    Whatever is then worked out per partition and keys, and written by partition, needs no further shuffle.
    The group stays in the rows as ``_group``.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS_PER_PARTITION)).cast("int")
    return df.withColumn(GROUP, group).repartition(partition, GROUP)


def with_group(df: DataFrame, *keys: str) -> list[str]:
    """``keys``, and the group that the rows were dealt by, if any."""
    return [*keys, *(c for c in df.columns if c == GROUP)]


def latest_per(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_by`` tuple (NULLs lowest).

    Among equal tuples, the greatest other columns win, so reruns pick the same row. Each row is shipped once, as one
    struct that begins with ``order_by``.
    """
    keys = with_group(df, *keys)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    newest = F.max(F.struct(*order_by, *others)).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(*(c if c in keys else F.col(f"_newest.{c}").alias(c) for c in df.columns))
