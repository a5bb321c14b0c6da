"""Analyses over the layers: customer histories and cohorts, products bought together, delivery accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.functions.exact import money, round2
from shopsnap.functions.hashing import record_hash
from shopsnap.functions.text import as_int
from shopsnap.operators.silver import usable_price
from shopsnap.schemas import domain_spec

CUSTOMER_STATE = ("full_name", "email", "email_is_valid", "city", "zipcode", "us_region", "latitude", "longitude", "phone")


def customer_history(users: DataFrame) -> DataFrame:
    """One row per customer and stretch of snapshots with the same state, with validity dates.

    ``valid_to`` is the day the next state starts, NULL for the current one.  Being
    absent from a snapshot is no change; a return to an earlier state is one.
    """
    by_date = Window.partitionBy("user_id").orderBy("snapshot_date")
    state = F.struct(*CUSTOMER_STATE)
    rows = users.select("user_id", "snapshot_date", *CUSTOMER_STATE).withColumns({
        "_before": F.lag(state).over(by_date),
        "_place": F.row_number().over(by_date),
        "_last": F.count(F.lit(1)).over(Window.partitionBy("user_id")),
    })
    starts = rows.where(~F.col("_before").eqNullSafe(state)).withColumns({
        "valid_to": F.lead("snapshot_date").over(by_date),
        "_next": F.lead("_place").over(by_date),
    })
    return starts.select(
        "user_id", *CUSTOMER_STATE, F.col("snapshot_date").alias("valid_from"), "valid_to",
        F.col("_next").isNull().alias("is_current"),
        (F.coalesce("_next", F.col("_last") + 1) - F.col("_place")).cast("bigint").alias("n_snapshots"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """New carts and returning customers per month, by the month of a customer's first cart.

    A cart counts at its first snapshot only.  Carts are summed per customer and month
    before months are compared, so an account with very many carts stays small.
    """
    states = fact.groupBy("cart_id", "snapshot_date").agg(
        F.max("user_id").alias("user_id"), F.sum(money("line_revenue")).alias("revenue"))
    carts = states.groupBy("cart_id").agg(F.min(F.struct("snapshot_date", "user_id", "revenue")).alias("new"))
    monthly = carts.groupBy(
        F.col("new.user_id").alias("user_id"), F.date_format("new.snapshot_date", "yyyy-MM").alias("snapshot_month")
    ).agg(F.count(F.lit(1)).alias("n_carts"), F.sum("new.revenue").alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("snapshot_month").over(Window.partitionBy("user_id")))
    cohorts = monthly.groupBy("cohort_month", "snapshot_month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n_carts").alias("n_carts"), round2(F.sum("revenue")).alias("revenue"))
    # Everyone in a cohort has a new cart in its first month.
    first_month = F.when(F.col("cohort_month") == F.col("snapshot_month"), F.col("n_customers"))
    return cohorts.withColumn("cohort_size", F.max(first_month).over(Window.partitionBy("cohort_month"))).withColumn(
        "retention", F.col("n_customers") / F.col("cohort_size"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products that a cart holds in one snapshot.

    A cart mostly holds the same products in all its snapshots, so equal baskets of a
    cart are merged before pairs are formed.
    """
    baskets = items.groupBy("cart_id", "snapshot_date").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = baskets.select("cart_id", "products").distinct()
    firsts = baskets.select("cart_id", "products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("cart_id", "product_a", F.explode(later).alias("product_b")).distinct()
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_carts"))
    single = items.groupBy("product_id").agg(F.count_distinct("cart_id").alias("n"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_carts_{side}")),
                               f"product_{side}")
    every = items.agg(F.count_distinct("cart_id").cast("double")).scalar()
    both, a, b = (F.col(c).cast("double") for c in ("n_carts", "n_carts_a", "n_carts_b"))
    return counted.select(
        "product_a", "product_b", "n_carts", "n_carts_a", "n_carts_b", (both / every).alias("support"),
        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * every / (a * b)).alias("lift"),
    )


def record_fates(records: DataFrame, domain: str) -> DataFrame:
    """Per snapshot, how many delivered records were repeats, invalid, superseded or kept.

    ``records`` are typed records with their snapshot.  All counts follow from how often each
    content and each id occurs, so no record is compared with another.
    """
    valid = as_int("id").isNotNull()
    if domain == "carts":
        valid = valid & as_int("userId").isNotNull()
    if domain == "products":
        valid = valid & usable_price("price")
    contents = records.select(
        "snapshot_date", as_int("id").alias("id"), valid.alias("valid"), record_hash(domain_spec(domain).schema).alias("content")
    ).groupBy("snapshot_date", "id", "valid", "content").agg(F.count(F.lit(1)).alias("n"))
    entities = contents.groupBy("snapshot_date", "id", "valid").agg(
        F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("different"))
    different = F.col("different")
    fates = entities.groupBy("snapshot_date").agg(
        F.sum(F.col("delivered") - different).alias("repeat"),
        F.sum(F.when(~F.col("valid"), different)).alias("invalid"),
        F.sum(F.when(F.col("valid"), different - 1)).alias("superseded"),
        F.count(F.when(F.col("valid"), 1)).alias("kept"),
    )
    found = fates.unpivot("snapshot_date", ["repeat", "invalid", "superseded", "kept"], "fate", "n_records")
    return found.where("n_records > 0").select(F.lit(domain).alias("domain"), "snapshot_date", "fate", "n_records")
