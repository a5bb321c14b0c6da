"""Reports over the warehouse: previews, listings, cross-domain joins, rollups and views.

Every ordered report has a total order with NULLs placed explicitly, so the
same rows come back on every run.  Top-n reports use ``orderBy().limit()``,
which Spark plans as a per-partition top-n followed by a merge, never a full
sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.functions.exact import diff2, exact_sum, mean2, ratio2, round2, sum2, times2, money


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


# -- Bronze previews ------------------------------------------------------------------

def preview_bronze_products(bronze: DataFrame, n: int = 20) -> DataFrame:
    return bronze.select("id", "title", "price", "category", "rating", "snapshot_date",
                         "ingestion_ts", "_batch_id").limit(n)


def preview_bronze_users(bronze: DataFrame, n: int = 20) -> DataFrame:
    return bronze.select("id", "email", "name", "address", "snapshot_date", "_source_file").limit(n)


def preview_bronze_carts(bronze: DataFrame, n: int = 20) -> DataFrame:
    return bronze.select("id", "userId", "date", "products", "snapshot_date").limit(n)


def bronze_volumes(bronze_by_domain: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per domain and snapshot, stacked and sorted by domain then snapshot."""
    parts = [
        df.groupBy("snapshot_date").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .select(F.lit(domain).alias("domain"), "snapshot_date", "n_rows")
        for domain, df in bronze_by_domain.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(_asc("domain"), _asc("snapshot_date"))


# -- Silver listings ------------------------------------------------------------------

def recent_products(products: DataFrame, n: int = 25) -> DataFrame:
    return products.select(
        "product_id", "title", "category", "price", "price_band", "rating_rate", "rating_count",
        "snapshot_date",
    ).orderBy(_desc("snapshot_date"), _asc("product_id")).limit(n)


def recent_users(users: DataFrame, n: int = 25) -> DataFrame:
    return users.select(
        "user_id", "full_name", "email", "email_is_valid", "city", "zipcode", "us_region",
        "snapshot_date",
    ).orderBy(_desc("snapshot_date"), _asc("user_id")).limit(n)


def recent_cart_items(items: DataFrame, n: int = 30) -> DataFrame:
    return items.select(
        "cart_id", "user_id", "product_id", "quantity", "cart_date", "snapshot_date",
    ).orderBy(_desc("snapshot_date"), _asc("cart_id"), _asc("product_id")).limit(n)


# -- Gold listings --------------------------------------------------------------------

def product_catalog(dim_products: DataFrame, n: int = 25) -> DataFrame:
    return dim_products.select(
        "product_id", "title", "category", "price", "first_seen_date", "last_seen_date",
        "avg_price_6m", "avg_rating_6m",
    ).orderBy(_asc("category"), _asc("product_id")).limit(n)


def customer_directory(dim_users: DataFrame) -> DataFrame:
    return dim_users.select("user_id", "full_name", "city", "us_region", "email_is_valid").orderBy(
        _asc("us_region"), _asc("user_id"))


def recent_fact_lines(fact: DataFrame, n: int = 30) -> DataFrame:
    return fact.select(
        "snapshot_month", "snapshot_date", "cart_id", "product_id", "user_id", "us_region",
        "product_title", "category", "quantity", "unit_price", "line_revenue",
    ).orderBy(_desc("snapshot_month"), _asc("cart_id"), _asc("product_id"), _asc("snapshot_date")).limit(n)


def category_month_report(category_month: DataFrame, n: int | None = None) -> DataFrame:
    """The category mart in month and category order; the smoke check prints the first 24."""
    out = category_month.select(
        "snapshot_month", "category", "n_carts", "units_sold", "revenue", "revenue_per_cart",
    ).orderBy(_asc("snapshot_month"), _asc("category"))
    return out.limit(n) if n is not None else out


def region_month_report(region_month: DataFrame) -> DataFrame:
    return region_month.select(
        "snapshot_month", "us_region", "revenue", "units_sold", "n_customers",
    ).orderBy(_asc("snapshot_month"), _desc("revenue"), _asc("us_region"))


def sales_trend_view(category_month: DataFrame, view_name: str = "sales_trend") -> DataFrame:
    """Month, category, revenue, units and carts, registered under ``view_name``."""
    view = category_month.select("snapshot_month", "category", "revenue", "units_sold", "n_carts")
    view.createOrReplaceTempView(view_name)
    return view


# -- Snapshot-matched cross-domain reports ----------------------------------------------

def snapshot_lines(items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Cart items inner-joined to the product and user rows of the same snapshot."""
    p = products.select("product_id", "snapshot_date", "title", "category", "price")
    u = users.select("user_id", "snapshot_date", "full_name", "us_region")
    return (items.select("cart_id", "user_id", "product_id", "snapshot_date", "quantity")
            .join(p, ["product_id", "snapshot_date"], "inner")
            .join(u, ["user_id", "snapshot_date"], "inner"))


def cross_domain_lines(items: DataFrame, products: DataFrame, users: DataFrame, n: int = 40) -> DataFrame:
    lines = snapshot_lines(items, products, users)
    return lines.select(
        "snapshot_date", F.col("cart_id").cast("int").alias("cart_id"),
        F.col("product_id").cast("int").alias("product_id"),
        F.col("full_name").alias("customer"), F.col("us_region").alias("customer_region"),
        F.col("title").alias("product"), "category", F.col("quantity").cast("int").alias("quantity"),
        "price", times2("quantity", "price").alias("line_amount"),
    ).orderBy(_desc("snapshot_date"), _desc("line_amount"), _asc("cart_id"), _asc("product_id")).limit(n)


def top_customers(items: DataFrame, products: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Top groups of (name, region at the line's snapshot) by revenue rounded after summing."""
    lines = snapshot_lines(items, products, users)
    line_value = F.col("quantity").cast("decimal(10,0)") * money("price")
    return lines.groupBy("full_name", "us_region").agg(
        F.count_distinct("cart_id").alias("n_carts"),
        F.sum("quantity").cast("bigint").alias("units"),
        round2(F.sum(line_value)).alias("revenue"),
    ).orderBy(_desc("revenue"), _asc("full_name"), _asc("us_region")).limit(n)


# -- Rollups over the fact and marts ----------------------------------------------------

def revenue_by_category_region(fact: DataFrame) -> DataFrame:
    return fact.groupBy("category", "us_region").agg(
        exact_sum("line_revenue").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).orderBy(_desc("revenue"), _asc("category"), _asc("us_region"))


def category_price_profile(dim_products: DataFrame) -> DataFrame:
    return dim_products.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        mean2("price").alias("avg_price"),
        mean2("avg_rating_6m").alias("avg_rating"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).orderBy(_desc("avg_price"), _asc("category"))


def customer_360(fact: DataFrame, dim_users: DataFrame, view_name: str = "customer_360") -> DataFrame:
    """Per customer of the dimension: distinct carts and revenue, with current name and region."""
    users = dim_users.select("user_id", "full_name", "us_region")
    out = fact.select("user_id", "cart_id", "line_revenue").join(users, "user_id", "inner").groupBy(
        "user_id", "full_name", "us_region"
    ).agg(
        F.count_distinct("cart_id").alias("n_carts"),
        sum2("line_revenue").alias("revenue"),
    ).select(F.col("user_id").cast("int"), "full_name", "us_region", "n_carts", "revenue")
    out.createOrReplaceTempView(view_name)
    return out


def monthly_revenue_trend(category_month: DataFrame) -> DataFrame:
    """Per month: revenue, units and the per-category cart counts summed (a cart spanning
    categories counts once per category), with revenue per cart."""
    df = category_month.groupBy("snapshot_month").agg(
        sum2("revenue").alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("n_carts").cast("bigint").alias("n_carts"),
    )
    return df.withColumn("revenue_per_cart", ratio2(F.col("revenue"), F.col("n_carts"))).orderBy(
        _asc("snapshot_month"))


def price_movers(price_history: DataFrame, n: int = 15) -> DataFrame:
    df = price_history.groupBy("product_id").agg(
        F.min("avg_price").alias("min_monthly_price"),
        F.max("avg_price").alias("max_monthly_price"),
        F.max(F.abs("price_change_pct")).alias("max_abs_change_pct"),
    ).filter(F.col("min_monthly_price") != F.col("max_monthly_price"))
    df = df.withColumn("price_spread", diff2(F.col("max_monthly_price"), F.col("min_monthly_price")))
    return df.select(
        F.col("product_id").cast("int"), "min_monthly_price", "max_monthly_price", "price_spread",
        "max_abs_change_pct",
    ).orderBy(_desc("price_spread"), _asc("product_id")).limit(n)


def category_revenue_delta(category_month: DataFrame) -> DataFrame:
    """Revenue against the same category's previous month present (gaps skipped)."""
    w = Window.partitionBy("category").orderBy("snapshot_month")
    df = category_month.select("category", "snapshot_month", "revenue").withColumn(
        "prev_revenue", F.lag("revenue").over(w))
    df = df.withColumn("delta", diff2(F.col("revenue"), F.col("prev_revenue")))
    return df.orderBy(_asc("category"), _asc("snapshot_month"))


def price_band_mix(products: DataFrame) -> DataFrame:
    """Per month and price band: distinct products and their share of the month's products.

    The share uses each month's distinct product count; a product whose price
    crossed a band boundary within the month counts in both bands.
    """
    monthly = products.select(F.date_format("snapshot_date", "yyyy-MM").alias("snapshot_month"),
                              "price_band", "product_id")
    per_band = monthly.groupBy("snapshot_month", "price_band").agg(
        F.count_distinct("product_id").alias("n_products"))
    per_month = monthly.groupBy("snapshot_month").agg(F.count_distinct("product_id").alias("_month_total"))
    out = per_band.join(per_month, "snapshot_month").withColumn(
        "share_pct", ratio2(F.col("n_products") * F.lit(100), F.col("_month_total")))
    return out.select("snapshot_month", "price_band", "n_products", "share_pct").orderBy(
        _asc("snapshot_month"), _asc("price_band"))
