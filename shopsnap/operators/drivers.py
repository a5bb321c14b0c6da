"""What moved a category's revenue from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.functions.exact import money

_WHOLE = "decimal(38,0)"


def _nearest(numerator: Column, divisor: Column) -> Column:
    """The quotient of whole numbers, rounded half away from zero in whole numbers."""
    size = F.call_function("div", F.abs(numerator) * 2 + divisor, divisor * 2)
    return F.when(numerator < 0, -size).otherwise(size)


def revenue_change_drivers(fact: DataFrame) -> DataFrame:
    """Each category's change in revenue against its latest earlier month with sales, in four parts.

    For products sold in both months, ``price_effect`` is what this month's units brought beyond last month's
    revenue per unit, and ``volume_effect`` the rest. ``gained`` and ``lost`` are the revenue of products sold in one
    of the months only. The parts add up to the change to the cent. Lines are summed by product and month
    first, so best-sellers stay small.
    """
    cents = (money("line_revenue") * 100).cast("decimal(28,0)")
    sales = fact.where(F.col("line_revenue").isNotNull()).groupBy("category", "snapshot_month", "product_id").agg(
        F.sum(cents).cast("decimal(28,0)").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).cast("decimal(19,0)").alias("units"))
    in_order = Window.partitionBy("category").orderBy("snapshot_month")
    months = sales.groupBy("category", "snapshot_month").agg(F.count(F.lit(1)).alias("products")).select(
        F.col("category").alias("_category"), F.col("snapshot_month").alias("_month"),
        F.lead("snapshot_month").over(in_order).alias("_next"), F.lag("snapshot_month").over(in_order).alias("_before"))
    placed = sales.join(months, F.col("category").eqNullSafe(F.col("_category")) & (F.col("snapshot_month") == F.col("_month")))
    # Each sum counts in its own month, and as the past of the next one.
    sides = F.array(
        F.struct(F.when(F.col("_before").isNotNull(), F.col("_month")).alias("month"), F.lit(True).alias("now")),
        F.struct(F.col("_next").alias("month"), F.lit(False).alias("now")))
    sided = placed.select("category", "product_id", "revenue", "units", F.inline(sides)).where("month IS NOT NULL")
    one = lambda column, now: F.max(F.when(F.col("now") == now, F.col(column)))
    pairs = sided.groupBy("category", "month", "product_id").agg(
        one("revenue", True).alias("new"), one("revenue", False).alias("old"),
        one("units", True).alias("new_units"), one("units", False).alias("old_units"))
    new, old = F.col("new"), F.col("old")
    beyond = (new * F.col("old_units")).cast(_WHOLE) - (old * F.col("new_units")).cast(_WHOLE)
    pairs = pairs.withColumn("price", _nearest(beyond, F.col("old_units")))
    total = lambda c: (F.coalesce(F.sum(c.cast("decimal(28,0)")), F.lit(0)).cast("decimal(36,2)") / 100).cast("double")
    return pairs.groupBy("category", F.col("month").alias("snapshot_month")).agg(
        total(new).alias("revenue"), total(old).alias("prev_revenue"), total(F.col("price")).alias("price_effect"),
        total(new - old - F.col("price")).alias("volume_effect"),
        total(F.when(old.isNull(), new)).alias("gained"), total(F.when(new.isNull(), -old)).alias("lost"))
