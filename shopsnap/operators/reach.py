"""Distinct customers over months, quarters and all time.

Distinct counts can't be added up, but sets can be joined. A set of customers is kept as bitmaps, one for each
stretch of 32,768 ids. They are built in a single pass over the sales and then merged for every larger group and
period, so no customer is counted or shipped twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = ("category", "us_region")


def customer_reach(fact: DataFrame) -> DataFrame:
    """Per month with sales: customers in it, in it and the two months before, and so far.

    Once over all sales, and once per category and per region; sales without one are a group of their own.
    """
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    sets = fact.groupBy(*GROUPS, "snapshot_month", F.bitmap_bucket_number("user_id").alias("stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("customers"))
    scopes = [F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("group_name"))]
    scopes += [F.struct(F.lit(name).alias("scope"), F.col(name).alias("group_name")) for name in GROUPS]
    sets = sets.select("snapshot_month", "stretch", "customers", F.inline(F.array(*scopes)))
    sets = sets.groupBy("scope", "group_name", "snapshot_month", "stretch").agg(F.bitmap_or_agg("customers").alias("customers"))
    # Every month of a group needs all its stretches, as customers of earlier months count on.
    months = sets.select("scope", "group_name", "snapshot_month").distinct()
    stretches = sets.select(F.col("scope").alias("s"), F.col("group_name").alias("g"), "stretch").distinct()
    every = months.join(stretches, (F.col("scope") == F.col("s")) & F.col("group_name").eqNullSafe(F.col("g"))).drop("s", "g")
    known = sets.select(*(F.col(c).alias(f"_{c}") for c in sets.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("scope", "group_name", "snapshot_month", "stretch")]
    filled = every.join(known, same, "left").withColumn("_number", number(F.col("snapshot_month")))
    so_far = Window.partitionBy("scope", "group_name", "stretch").orderBy("_number")
    periods = {
        "n_customers": F.col("_customers"),
        "n_customers_quarter": F.bitmap_or_agg("_customers").over(so_far.rangeBetween(-2, 0)),
        "n_customers_to_date": F.bitmap_or_agg("_customers").over(so_far.rangeBetween(Window.unboundedPreceding, 0)),
    }
    counts = filled.select("scope", "group_name", "snapshot_month", *(
        F.coalesce(F.bitmap_count(c), F.lit(0)).alias(name) for name, c in periods.items()))
    return counts.groupBy("scope", "group_name", "snapshot_month").agg(*(F.sum(name).alias(name) for name in periods))
