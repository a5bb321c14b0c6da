"""Silver: typed, flat, one row per entity and snapshot.

Validity filters run before deduplication, so an invalid correction leaves the
older valid delivery in place.  Deliveries tied on ingestion time are ranked by
their cleaned values, so reruns pick the same winner.

Input is Bronze, or any frame of source fields with ``snapshot_date`` and
``ingestion_ts``: Bronze only drops exact repeats of a record within a
snapshot, keeping the latest copy, which never changes the latest delivery
per entity, so Silver computed from the parsed records directly is the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsnap.functions.paths import ts_literal
from shopsnap.functions.text import (
    as_int,
    cart_date,
    email_is_valid,
    full_name,
    plain_number,
    price_band,
    title_words,
    trim_spaces,
    year_month,
    zip_region,
)
from shopsnap.operators.latest import by_partition, latest_per, with_group
from shopsnap.schemas import table_spec

# Stored quantities have 32 bits, and exact amounts 18 digits before the point.
LARGEST_QUANTITY = (1 << 31) - 1
LARGEST_PRICE = 1e18

# Latest delivery first; among deliveries of the same time, the greatest cleaned
# values win, compared column by column with NULLs lowest.  The order is total
# on everything that reaches the output, so reruns pick the same row.
_PRODUCT_ORDER = ["ingestion_ts", "title", "price", "category", "description", "image_url",
                  "rating_rate", "rating_count"]
_USER_ORDER = ["ingestion_ts", "email", "username", "phone", "first_name", "last_name", "city",
               "street", "street_number", "zipcode", "latitude", "longitude"]
_CART_ORDER = ["ingestion_ts", "user_id", "cart_date", "_lines_key"]


def _conform(df: DataFrame, name: str) -> DataFrame:
    spec = table_spec("silver", name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def flatten_products(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        as_int("id").alias("product_id"),
        trim_spaces("title").alias("title"),
        F.col("price"),
        trim_spaces(F.lower("category")).alias("category"),
        trim_spaces("description").alias("description"),
        F.col("image").alias("image_url"),
        F.col("rating.rate").alias("rating_rate"),
        as_int("rating.count").alias("rating_count"),
        "snapshot_date", "ingestion_ts",
    )


def usable_price(price: Column | str) -> Column:
    """True for a number >= 0 that exact sums can hold; NULL, NaN and negative prices are not."""
    p = F.col(price) if isinstance(price, str) else price
    too_large = (p >= LARGEST_PRICE) & (p < float("inf"))
    return F.coalesce(~F.isnan(p) & (p >= 0) & ~too_large, F.lit(False))


def filter_valid_products(df: DataFrame) -> DataFrame:
    """Rows with an id and a usable price."""
    return df.filter(F.col("product_id").isNotNull() & usable_price("price"))


def silver_products(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    df = filter_valid_products(flatten_products(bronze))
    df = latest_per(by_partition(df, "snapshot_date", ["product_id"]), ["product_id", "snapshot_date"], _PRODUCT_ORDER)
    df = df.withColumns({"price_band": price_band("price"), "_silver_at": ts_literal(now)})
    return _conform(df, "products")


def flatten_users(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        as_int("id").alias("user_id"),
        trim_spaces(F.lower("email")).alias("email"),
        F.col("username"),
        F.col("phone"),
        title_words("name.firstname").alias("first_name"),
        title_words("name.lastname").alias("last_name"),
        title_words("address.city").alias("city"),
        trim_spaces("address.street").alias("street"),
        as_int("address.number").alias("street_number"),
        trim_spaces("address.zipcode").alias("zipcode"),
        plain_number("address.geolocation.lat").alias("latitude"),
        plain_number("address.geolocation.long").alias("longitude"),
        "snapshot_date", "ingestion_ts",
    ).filter(F.col("user_id").isNotNull())


def silver_users(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    df = by_partition(flatten_users(bronze), "snapshot_date", ["user_id"])
    df = latest_per(df, ["user_id", "snapshot_date"], _USER_ORDER)
    df = df.withColumns({
        "full_name": full_name("first_name", "last_name"),
        "email_is_valid": email_is_valid("email"),
        "us_region": zip_region("zipcode"),
        "_silver_at": ts_literal(now),
    })
    return _conform(df, "users")


def lines_key(products: Column) -> Column:
    """Canonical text of a cart's lines ('productId:quantity' joined by ',', '~' for NULL)."""
    def line(x):
        return F.concat_ws(":", F.coalesce(x["productId"].cast("string"), F.lit("~")),
                           F.coalesce(x["quantity"].cast("string"), F.lit("~")))
    return F.array_join(F.transform(products, line), ",")


def type_carts(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        as_int("id").alias("cart_id"),
        as_int("userId").alias("user_id"),
        cart_date("date").alias("cart_date"),
        "products", "snapshot_date", "ingestion_ts",
    ).filter(F.col("cart_id").isNotNull() & F.col("user_id").isNotNull())


def storable_quantity(quantity: Column) -> Column:
    """True for a positive number of units that fits in 32 bits."""
    return (quantity > 0) & (quantity <= LARGEST_QUANTITY)


def takes_cart() -> Column:
    """True for a raw cart record with ids Silver can hold and at least one valid line."""
    line_counts = F.exists("products", lambda x: as_int(x["productId"]).isNotNull() & storable_quantity(x["quantity"]))
    return F.coalesce(as_int("id").isNotNull() & as_int("userId").isNotNull() & line_counts, F.lit(False))


def explode_cart_items(carts: DataFrame) -> DataFrame:
    """Valid lines (known product id, quantity > 0), one row per cart, product and snapshot.

    A product listed twice in a cart is merged by summing its quantities.  Quantities
    beyond 32 bits, merged ones included, are left out; the quarantine lists them.  The
    input is already clustered by snapshot and groups of carts, which also clusters
    this grouping, so the merge adds no shuffle.
    """
    cart = with_group(carts, "cart_id", "snapshot_date", "user_id", "cart_date")
    lines = carts.select(*cart, F.explode("products").alias("line")).select(
        *cart,
        as_int("line.productId").alias("product_id"),
        F.col("line.quantity").alias("quantity"),
    ).filter(F.col("product_id").isNotNull() & storable_quantity(F.col("quantity")))
    merged = lines.groupBy(*cart, "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    return merged.where(storable_quantity(F.col("quantity"))).withColumn("quantity", F.col("quantity").try_cast("int"))


def grouped_cart_items(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Silver cart items with the group they were dealt by, so that headers need no shuffle of their own."""
    carts = by_partition(type_carts(bronze), "snapshot_date", ["cart_id"]).withColumn("_lines_key", lines_key(F.col("products")))
    carts = latest_per(carts, ["cart_id", "snapshot_date"], _CART_ORDER)
    return explode_cart_items(carts).withColumn("_silver_at", ts_literal(now))


def silver_cart_items(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    return _conform(grouped_cart_items(bronze, now), "cart_items")


def cart_headers(items: DataFrame, now: dt.datetime) -> DataFrame:
    """Per cart and snapshot: distinct products, total quantity and the cart's month."""
    df = items.groupBy(*with_group(items, "cart_id", "snapshot_date")).agg(
        F.max("user_id").alias("user_id"),
        F.max("cart_date").alias("cart_date"),
        F.count_distinct("product_id").alias("n_distinct_products"),
        F.sum("quantity").alias("total_quantity"),
    )
    df = df.withColumns({"cart_month": year_month("cart_date"), "_silver_at": ts_literal(now)})
    return _conform(df, "carts")
