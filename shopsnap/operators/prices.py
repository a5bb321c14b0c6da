"""Prices that stand out from the same product's prices around that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Prices that are looked at together, and how many times the usual spread a price may differ.
NEIGHBOURS, TIMES = 7, 4
#: The spread counts as this part of the usual price at least.
LEAST_SPREAD = 1 / 8


def suspicious_prices(products: DataFrame) -> DataFrame:
    """Prices of Silver products that are probably misprints, with the usual price and spread around them.

    Each price is judged among seven of the product: its own, three before and three after, or the first or last
    seven near either end. Median and median deviation describe them, which a misprint hardly moves, while a steady rise
    widens the spread. Products with fewer snapshots are left out.
    """
    half = NEIGHBOURS // 2
    history = Window.partitionBy("product_id")
    around = history.orderBy("snapshot_date").rowsBetween(1 - NEIGHBOURS, NEIGHBOURS - 1)
    df = products.select("product_id", "snapshot_date", "price").withColumns({
        "_place": F.row_number().over(history.orderBy("snapshot_date")),
        "_count": F.count("*").over(history),
        "_near": F.collect_list("price").over(around),
    }).where(F.col("_count") >= NEIGHBOURS)
    first = F.greatest(F.lit(1), F.least(F.col("_place") - half, F.col("_count") - NEIGHBOURS + 1))
    begins = F.greatest(F.lit(1), F.col("_place") - NEIGHBOURS + 1)
    middle = lambda values: F.get(F.sort_array(values), F.lit(half))
    df = df.withColumn("_near", F.slice("_near", (first - begins + 1).cast("int"), NEIGHBOURS))
    df = df.withColumn("usual_price", middle(F.col("_near")))
    df = df.withColumn("spread", middle(F.transform("_near", lambda p: F.abs(p - F.col("usual_price")))))
    far = F.abs(F.col("price") - F.col("usual_price")) > TIMES * F.greatest("spread", F.col("usual_price") * LEAST_SPREAD)
    return df.where(far).select("product_id", "snapshot_date", "price", "usual_price", "spread")
