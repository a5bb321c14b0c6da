"""Backfill: rebuild a weekly history by stamping the current state onto past weekly dates.

Week ``i`` (1 = oldest) of ``weeks`` is dated ``end_date - 7 * (weeks - i)``
days.  Dimensions are copied whole into every week.  Carts grow: week ``i``
holds the ``max(1, round_half_even(total * i / weeks))`` records with the
highest ids (NULL ids last), so at most ``total`` records are ever chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.operators.silver import lines_key


def week_date(end_date: dt.date, weeks: int, week_no: Column) -> Column:
    return F.date_sub(F.lit(end_date), (F.lit(weeks) - week_no) * 7)


def week_limit(i: Column, weeks: int, total: int) -> Column:
    """max(1, total * i / weeks rounded half to even), in exact decimal arithmetic."""
    ratio = (F.lit(total) * i).cast("decimal(20,0)") / F.lit(weeks).cast("decimal(20,0)")
    return F.greatest(F.lit(1), F.bround(ratio, 0).cast("int"))


def stamp_weekly(current: DataFrame, end_date: dt.date, weeks: int = 26) -> DataFrame:
    """Every current record in every week: snapshot_date, week_no and the record."""
    stamped = current.select(F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_no"), "*")
    return stamped.select(week_date(end_date, weeks, F.col("week_no")).alias("snapshot_date"),
                          F.col("week_no").cast("int").alias("week_no"), *current.columns)


def backfill_cart_snapshots(
    current: DataFrame, end_date: dt.date, weeks: int = 26, total: int = 7
) -> DataFrame:
    """Weekly cart history of growing size from the current cart records.

    Only the ``total`` highest-ranked records can appear, so they are taken with
    a top-n (no global sort), ranked among themselves, and each one is expanded
    into the weeks whose limit reaches its rank.
    """
    order = [F.col("id").desc_nulls_last(), F.col("userId").desc_nulls_last(),
             F.col("date").desc_nulls_last(), lines_key(F.col("products")).desc_nulls_last()]
    top = current.select("id", "userId", "date", "products").orderBy(*order).limit(total)
    # At most `total` rows reach this window.
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    weeks_of = F.filter(F.sequence(F.lit(1), F.lit(weeks)),
                        lambda i: week_limit(i, weeks, total) >= F.col("_rank"))
    exploded = ranked.select(F.explode(weeks_of).alias("week_no"), "id", "userId", "date", "products")
    return exploded.select(week_date(end_date, weeks, F.col("week_no")).alias("snapshot_date"),
                           F.col("week_no").cast("int").alias("week_no"), "id", "userId", "date", "products")
