"""A log of what changed in carts, from their weekly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cart_changes(items: DataFrame) -> DataFrame:
    """Per cart, product and snapshot, the quantity before and after, where they differ.

    A snapshot is compared with the cart's previous one, however long ago. Each line counts as the state after its
    own snapshot and as the state before the cart's next one, so one grouping finds all changes.
    """
    cart = Window.partitionBy("cart_id").orderBy("snapshot_date")
    snapshots = items.select("cart_id", "snapshot_date").distinct().withColumn("_next", F.lead("snapshot_date").over(cart))
    lines = items.join(snapshots, ["cart_id", "snapshot_date"]).select("cart_id", "product_id", F.inline(F.array(
        F.struct("snapshot_date", F.lit(0).alias("before"), F.col("quantity").alias("after")),
        F.struct(F.col("_next").alias("snapshot_date"), F.col("quantity").alias("before"), F.lit(0).alias("after")),
    ))).where("snapshot_date is not null")
    changes = lines.groupBy("cart_id", "product_id", "snapshot_date").agg(
        F.max("before").alias("quantity_before"), F.max("after").alias("quantity_after")).where("quantity_before != quantity_after")
    change = (F.when(F.col("quantity_before") == 0, "added").when(F.col("quantity_after") == 0, "removed")
              .when(F.col("quantity_after") > F.col("quantity_before"), "raised").otherwise("lowered"))
    return changes.withColumn("change", change)
