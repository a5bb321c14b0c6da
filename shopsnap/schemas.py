"""Domain specs and the schemas of every stored table.

A domain is one entity feed of the shop API.  Its spec names the declared
record schema (raw JSON is always read against it, never inferred), the
business id field, and the Bronze table it lands in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

PRODUCT_FIELDS = (
    "id BIGINT, title STRING, price DOUBLE, category STRING, description STRING, "
    "image STRING, rating STRUCT<rate: DOUBLE, count: BIGINT>"
)
USER_FIELDS = (
    "id BIGINT, email STRING, username STRING, phone STRING, "
    "name STRUCT<firstname: STRING, lastname: STRING>, "
    "address STRUCT<city: STRING, street: STRING, number: BIGINT, zipcode: STRING, "
    "geolocation: STRUCT<lat: STRING, long: STRING>>"
)
CART_FIELDS = (
    "id BIGINT, userId BIGINT, date STRING, "
    "products ARRAY<STRUCT<productId: BIGINT, quantity: BIGINT>>"
)

BRONZE_LINEAGE = (
    "_source_file STRING, snapshot_date DATE, ingestion_ts TIMESTAMP, _ingested_at TIMESTAMP, "
    "_batch_id STRING, source_domain STRING, source_system STRING, _record_hash STRING"
)


@dataclass(frozen=True)
class DomainSpec:
    name: str
    fields_ddl: str
    api_path: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.fields_ddl)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def bronze_ddl(self) -> str:
        return f"{self.fields_ddl}, {BRONZE_LINEAGE}"


DOMAINS: dict[str, DomainSpec] = {
    "products": DomainSpec("products", PRODUCT_FIELDS, "/products"),
    "users": DomainSpec("users", USER_FIELDS, "/users"),
    "carts": DomainSpec("carts", CART_FIELDS, "/carts"),
}

# Lineage constant stamped on every Bronze row.
SOURCE_SYSTEM = "shop-api"


def domain_spec(name: str) -> DomainSpec:
    try:
        return DOMAINS[name]
    except KeyError:
        raise ValueError(f"unknown domain {name!r}; expected one of {sorted(DOMAINS)}") from None


SILVER_PRODUCTS = (
    "product_id INT, title STRING, price DOUBLE, category STRING, description STRING, "
    "image_url STRING, rating_rate DOUBLE, rating_count INT, snapshot_date DATE, "
    "ingestion_ts TIMESTAMP, price_band STRING, _silver_at TIMESTAMP"
)
SILVER_USERS = (
    "user_id INT, email STRING, username STRING, first_name STRING, last_name STRING, "
    "phone STRING, city STRING, street STRING, street_number INT, zipcode STRING, "
    "latitude DOUBLE, longitude DOUBLE, snapshot_date DATE, ingestion_ts TIMESTAMP, "
    "full_name STRING, email_is_valid BOOLEAN, us_region STRING, _silver_at TIMESTAMP"
)
SILVER_CART_ITEMS = (
    "cart_id INT, user_id INT, cart_date DATE, snapshot_date DATE, product_id INT, "
    "quantity INT, _silver_at TIMESTAMP"
)
SILVER_CARTS = (
    "cart_id INT, user_id INT, cart_date DATE, snapshot_date DATE, "
    "n_distinct_products BIGINT, total_quantity BIGINT, cart_month STRING, _silver_at TIMESTAMP"
)
DIM_PRODUCTS = (
    "product_id INT, title STRING, category STRING, price DOUBLE, price_band STRING, "
    "rating_rate DOUBLE, rating_count INT, image_url STRING, first_seen_date DATE, "
    "last_seen_date DATE, avg_price_6m DOUBLE, avg_rating_6m DOUBLE"
)
DIM_USERS = (
    "user_id INT, full_name STRING, email STRING, email_is_valid BOOLEAN, city STRING, "
    "zipcode STRING, us_region STRING, latitude DOUBLE, longitude DOUBLE, phone STRING"
)
FACT_CART_ITEMS = (
    "snapshot_date DATE, snapshot_month STRING, cart_id INT, cart_date DATE, "
    "cart_month_native STRING, user_id INT, us_region STRING, city STRING, product_id INT, "
    "product_title STRING, category STRING, quantity INT, unit_price DOUBLE, line_revenue DOUBLE"
)
SALES_BY_CATEGORY_MONTH = (
    "category STRING, snapshot_month STRING, n_carts BIGINT, n_customers BIGINT, "
    "units_sold BIGINT, revenue DOUBLE, avg_line_revenue DOUBLE, revenue_per_cart DOUBLE"
)
SALES_BY_REGION_MONTH = (
    "us_region STRING, snapshot_month STRING, n_carts BIGINT, n_customers BIGINT, "
    "units_sold BIGINT, revenue DOUBLE"
)
PRODUCT_PRICE_HISTORY = (
    "product_id INT, snapshot_month STRING, avg_price DOUBLE, min_price DOUBLE, "
    "max_price DOUBLE, avg_rating DOUBLE, rating_count INT, prev_avg_price DOUBLE, "
    "price_change_pct DOUBLE"
)


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    ddl: str
    partition_by: str | None
    keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[tuple[str, str], TableSpec] = {
    (t.layer, t.name): t
    for t in (
        TableSpec("bronze", "products_raw", DOMAINS["products"].bronze_ddl, "snapshot_date",
                  ("snapshot_date", "_record_hash")),
        TableSpec("bronze", "users_raw", DOMAINS["users"].bronze_ddl, "snapshot_date",
                  ("snapshot_date", "_record_hash")),
        TableSpec("bronze", "carts_raw", DOMAINS["carts"].bronze_ddl, "snapshot_date",
                  ("snapshot_date", "_record_hash")),
        TableSpec("silver", "products", SILVER_PRODUCTS, "snapshot_date",
                  ("product_id", "snapshot_date")),
        TableSpec("silver", "users", SILVER_USERS, "snapshot_date", ("user_id", "snapshot_date")),
        TableSpec("silver", "cart_items", SILVER_CART_ITEMS, "snapshot_date",
                  ("cart_id", "product_id", "snapshot_date")),
        TableSpec("silver", "carts", SILVER_CARTS, "snapshot_date", ("cart_id", "snapshot_date")),
        TableSpec("gold", "dim_products", DIM_PRODUCTS, None, ("product_id",)),
        TableSpec("gold", "dim_users", DIM_USERS, None, ("user_id",)),
        TableSpec("gold", "fact_cart_items", FACT_CART_ITEMS, "snapshot_month",
                  ("cart_id", "product_id", "snapshot_date")),
        TableSpec("gold", "agg_sales_by_category_month", SALES_BY_CATEGORY_MONTH,
                  "snapshot_month", ("category", "snapshot_month")),
        TableSpec("gold", "agg_sales_by_region_month", SALES_BY_REGION_MONTH,
                  "snapshot_month", ("us_region", "snapshot_month")),
        TableSpec("gold", "agg_product_price_history", PRODUCT_PRICE_HISTORY,
                  "snapshot_month", ("product_id", "snapshot_month")),
    )
}

# The thirteen warehouse tables in build order.
WAREHOUSE_TABLES: list[TableSpec] = list(TABLES.values())


def table_spec(layer: str, name: str) -> TableSpec:
    return TABLES[(layer, name)]
