"""Reference SQL (DuckDB dialect) for the layer tables, used to test the Spark jobs.

Each ``*_SQL`` constant is one self-contained statement over the input tables
registered as views under their own names (``product_feed``, ``user_feed``,
``cart_feed``), with the jobs' fixed run clock.  The statements share common
table expressions, assembled below.  Money follows the same exact rules as the
Spark code: decimal sums, and means and ratios rounded half away from zero in
integer arithmetic, cast to DOUBLE last.
"""

from __future__ import annotations

NOW_TS = "TIMESTAMP '2024-07-01 00:00:00'"
NOW_DATE = "DATE '2024-07-01'"


def mean2(x: str) -> str:
    """Exact mean of a DOUBLE column, rounded half away from zero to cents."""
    units = f"sum(({x})::DECIMAL(20,9) * 1000000000)::HUGEINT"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE (CASE WHEN {units} < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({units}) + {n} * 10000000) // (2 * {n} * 10000000))::DOUBLE / 100 END)"
    )


def ratio2(cents: str, den: str) -> str:
    """(cents / 100) / den rounded half away from zero to cents; NULL for a 0 or NULL divisor."""
    return (
        f"(CASE WHEN ({den}) = 0 OR ({cents}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN ({cents}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({cents}) + ({den})) // (2 * ({den})))::DOUBLE / 100 END)"
    )


def cents(x: str) -> str:
    """A 2-decimal DOUBLE as integer cents."""
    return f"(({x})::DECIMAL(20,2) * 100)::HUGEINT"


def pct2(cur: str, prev: str) -> str:
    """(cur - prev) / prev * 100 rounded half away from zero to 2 places; NULL for a 0 or NULL base."""
    num = f"(({cents(cur)} - {cents(prev)}) * 10000)"
    den = cents(prev)
    return (
        f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {cents(cur)} IS NULL THEN NULL ELSE "
        f"(CASE WHEN ({num} < 0) <> ({den} < 0) AND {num} <> 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den})))::DOUBLE / 100 END)"
    )


def path_snapshot(path: str) -> str:
    return f"try_strptime(regexp_extract({path}, 'snapshot_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE"


def _path_ingestion(path: str) -> str:
    ms = f"TRY_CAST(regexp_extract({path}, 'ingestion_ts=(\\d+)', 1) AS BIGINT)"
    return f"(CASE WHEN {ms} BETWEEN -9000000000000000 AND 9000000000000000 THEN epoch_ms({ms}) END)"


def _bronze(name: str, feed: str, fields: str) -> str:
    return f"""{name} AS (
  SELECT {fields}, source_path AS _source_file, snapshot_date, ingestion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, {fields}
                                 ORDER BY ingestion_ts DESC, source_path DESC) AS _rn
    FROM (SELECT *,
            coalesce({path_snapshot('source_path')}, {NOW_DATE}) AS snapshot_date,
            coalesce({_path_ingestion('source_path')}, {NOW_TS}) AS ingestion_ts
          FROM {feed}))
  WHERE _rn = 1)"""


B_PRODUCTS = _bronze("b_products", "product_feed", "id, title, price, category, description, image, rating")
B_USERS = _bronze("b_users", "user_feed", "id, email, username, phone, name, address")
B_CARTS = _bronze("b_carts", "cart_feed", "id, userId, date, products")


def _initcap(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({t}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ') END)")


S_PRODUCTS = f"""s_products AS (
  SELECT product_id, title, price, category, description, image_url, rating_rate, rating_count,
         snapshot_date, ingestion_ts,
         CASE WHEN price < 20 THEN '0-20' WHEN price < 50 THEN '20-50' WHEN price < 100 THEN '50-100'
              ELSE '100+' END AS price_band,
         {NOW_TS} AS _silver_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY product_id, snapshot_date
          ORDER BY ingestion_ts DESC, title DESC NULLS LAST, price DESC NULLS LAST,
                   category DESC NULLS LAST, description DESC NULLS LAST, image_url DESC NULLS LAST,
                   rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST) AS _rn
        FROM (SELECT TRY_CAST(id AS INTEGER) AS product_id, trim(title, ' ') AS title, price,
                     trim(lower(category), ' ') AS category, trim(description, ' ') AS description,
                     image AS image_url, rating.rate AS rating_rate,
                     TRY_CAST(rating.count AS INTEGER) AS rating_count, snapshot_date, ingestion_ts
              FROM b_products)
        WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)
  WHERE _rn = 1)"""

S_USERS = f"""s_users AS (
  SELECT user_id, email, username, first_name, last_name, phone, city, street, street_number, zipcode,
         latitude, longitude, snapshot_date, ingestion_ts,
         concat_ws(' ', first_name, last_name) AS full_name,
         regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}$') AS email_is_valid,
         CASE WHEN substr(zipcode, 1, 1) IN ('0', '1', '2') THEN 'East'
              WHEN substr(zipcode, 1, 1) IN ('3', '4', '5') THEN 'South/Central'
              WHEN substr(zipcode, 1, 1) IN ('6', '7') THEN 'Central'
              WHEN substr(zipcode, 1, 1) IN ('8', '9') THEN 'West'
              ELSE 'Unknown' END AS us_region,
         {NOW_TS} AS _silver_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY user_id, snapshot_date
          ORDER BY ingestion_ts DESC, email DESC NULLS LAST, username DESC NULLS LAST,
                   phone DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                   city DESC NULLS LAST, street DESC NULLS LAST, street_number DESC NULLS LAST,
                   zipcode DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS _rn
        FROM (SELECT TRY_CAST(id AS INTEGER) AS user_id, trim(lower(email), ' ') AS email, username, phone,
                     {_initcap('name.firstname')} AS first_name, {_initcap('name.lastname')} AS last_name,
                     {_initcap('address.city')} AS city, trim(address.street, ' ') AS street,
                     TRY_CAST(address.number AS INTEGER) AS street_number,
                     trim(address.zipcode, ' ') AS zipcode,
                     TRY_CAST(address.geolocation.lat AS DOUBLE) AS latitude,
                     TRY_CAST(address.geolocation.long AS DOUBLE) AS longitude,
                     snapshot_date, ingestion_ts
              FROM b_users)
        WHERE user_id IS NOT NULL)
  WHERE _rn = 1)"""

S_CART_ITEMS = f"""s_carts_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cart_id, snapshot_date
             ORDER BY ingestion_ts DESC, user_id DESC NULLS LAST, cart_date DESC NULLS LAST,
                      _lines_key DESC NULLS LAST) AS _rn
    FROM (SELECT TRY_CAST(id AS INTEGER) AS cart_id, TRY_CAST(userId AS INTEGER) AS user_id,
                 CASE WHEN regexp_full_match(date, '(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ][\\s\\S]*)?')
                      THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS cart_date,
                 products, snapshot_date, ingestion_ts,
                 array_to_string(list_transform(products, lambda x: coalesce(x.productId::VARCHAR, '~') || ':'
                                 || coalesce(x.quantity::VARCHAR, '~')), ',') AS _lines_key
          FROM b_carts)
    WHERE cart_id IS NOT NULL AND user_id IS NOT NULL)
  WHERE _rn = 1),
s_items AS (
  SELECT cart_id, user_id, cart_date, snapshot_date, product_id, sum(quantity)::INTEGER AS quantity,
         {NOW_TS} AS _silver_at
  FROM (SELECT cart_id, user_id, cart_date, snapshot_date,
               TRY_CAST(l.productId AS INTEGER) AS product_id, l.quantity AS quantity
        FROM (SELECT cart_id, user_id, cart_date, snapshot_date, unnest(products) AS l FROM s_carts_latest))
  WHERE product_id IS NOT NULL AND quantity > 0
  GROUP BY cart_id, user_id, cart_date, snapshot_date, product_id)"""

S_CARTS = f"""s_carts AS (
  SELECT cart_id, max(user_id) AS user_id, max(cart_date) AS cart_date, snapshot_date,
         count(DISTINCT product_id)::BIGINT AS n_distinct_products, sum(quantity)::BIGINT AS total_quantity,
         strftime(max(cart_date), '%Y-%m') AS cart_month, {NOW_TS} AS _silver_at
  FROM s_items GROUP BY cart_id, snapshot_date)"""

G_DIM_PRODUCTS = f"""g_dim_products AS (
  SELECT l.product_id, l.title, l.category, l.price, l.price_band, l.rating_rate, l.rating_count, l.image_url,
         a.first_seen_date, a.last_seen_date, a.avg_price_6m, a.avg_rating_6m
  FROM (SELECT * FROM s_products
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1) l
  JOIN (SELECT product_id, min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date,
               {mean2('price')} AS avg_price_6m, {mean2('rating_rate')} AS avg_rating_6m
        FROM s_products GROUP BY product_id) a USING (product_id))"""

G_DIM_USERS = """g_dim_users AS (
  SELECT user_id, full_name, email, email_is_valid, city, zipcode, us_region, latitude, longitude, phone
  FROM s_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) = 1)"""

G_FACT = """g_fact AS (
  SELECT i.snapshot_date, strftime(i.snapshot_date, '%Y-%m') AS snapshot_month, i.cart_id, i.cart_date,
         strftime(i.cart_date, '%Y-%m') AS cart_month_native, i.user_id, u.us_region, u.city, i.product_id,
         coalesce(p.title, d.title) AS product_title, coalesce(p.category, d.category) AS category,
         i.quantity, coalesce(p.price, d.price) AS unit_price,
         round(i.quantity * coalesce(p.price, d.price)::DECIMAL(20,9), 2)::DOUBLE AS line_revenue
  FROM s_items i
  LEFT JOIN s_products p ON p.product_id = i.product_id AND p.snapshot_date = i.snapshot_date
  LEFT JOIN g_dim_products d ON d.product_id = i.product_id
  LEFT JOIN g_dim_users u ON u.user_id = i.user_id)"""

_REVENUE_CENTS = f"sum({cents('line_revenue')})"

G_CATEGORY_MONTH = f"""g_category_month AS (
  SELECT category, snapshot_month, count(DISTINCT cart_id)::BIGINT AS n_carts,
         count(DISTINCT user_id)::BIGINT AS n_customers, sum(quantity)::BIGINT AS units_sold,
         sum(line_revenue::DECIMAL(20,2))::DOUBLE AS revenue,
         {mean2('line_revenue')} AS avg_line_revenue,
         {ratio2(_REVENUE_CENTS, 'count(DISTINCT cart_id)')} AS revenue_per_cart
  FROM g_fact GROUP BY category, snapshot_month)"""

G_REGION_MONTH = """g_region_month AS (
  SELECT us_region, snapshot_month, count(DISTINCT cart_id)::BIGINT AS n_carts,
         count(DISTINCT user_id)::BIGINT AS n_customers, sum(quantity)::BIGINT AS units_sold,
         sum(line_revenue::DECIMAL(20,2))::DOUBLE AS revenue
  FROM g_fact GROUP BY us_region, snapshot_month)"""

G_PRICE_HISTORY = f"""g_price_monthly AS (
  SELECT product_id, strftime(snapshot_date, '%Y-%m') AS snapshot_month, {mean2('price')} AS avg_price,
         min(price) AS min_price, max(price) AS max_price, {mean2('rating_rate')} AS avg_rating,
         max(rating_count) AS rating_count
  FROM s_products GROUP BY product_id, strftime(snapshot_date, '%Y-%m')),
g_price_lagged AS (
  SELECT *, lag(avg_price) OVER (PARTITION BY product_id ORDER BY snapshot_month) AS prev_avg_price
  FROM g_price_monthly),
g_price_history AS (
  SELECT product_id, snapshot_month, avg_price, min_price, max_price, avg_rating, rating_count,
         prev_avg_price, {pct2('avg_price', 'prev_avg_price')} AS price_change_pct
  FROM g_price_lagged)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SILVER_CTES = with_ctes(B_PRODUCTS, B_USERS, B_CARTS, S_PRODUCTS, S_USERS, S_CART_ITEMS, S_CARTS)
GOLD_CTES = with_ctes(B_PRODUCTS, B_USERS, B_CARTS, S_PRODUCTS, S_USERS, S_CART_ITEMS, S_CARTS,
                      G_DIM_PRODUCTS, G_DIM_USERS, G_FACT, G_CATEGORY_MONTH, G_REGION_MONTH,
                      G_PRICE_HISTORY)

SILVER_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM s_products"
SILVER_USERS_SQL = SILVER_CTES + "SELECT * FROM s_users"
SILVER_CART_ITEMS_SQL = SILVER_CTES + (
    "SELECT cart_id, user_id, cart_date, snapshot_date, product_id, quantity, _silver_at FROM s_items")
SILVER_CARTS_SQL = SILVER_CTES + (
    "SELECT cart_id, user_id, cart_date, snapshot_date, n_distinct_products, total_quantity, cart_month,"
    " _silver_at FROM s_carts")
SILVER_VIOLATIONS_SQL = SILVER_CTES + """SELECT
  (SELECT count(*) FILTER (WHERE price < 0 OR product_id IS NULL) FROM s_products)::BIGINT AS bad_products,
  (SELECT count(*) FILTER (WHERE quantity <= 0 OR product_id IS NULL) FROM s_items)::BIGINT AS bad_items,
  (SELECT count(*) FILTER (WHERE user_id IS NULL) FROM s_users)::BIGINT AS bad_users"""

GOLD_DIM_PRODUCTS_SQL = GOLD_CTES + "SELECT * FROM g_dim_products"
GOLD_DIM_USERS_SQL = GOLD_CTES + "SELECT * FROM g_dim_users"
GOLD_FACT_CART_ITEMS_SQL = GOLD_CTES + "SELECT * FROM g_fact"
GOLD_SALES_BY_CATEGORY_MONTH_SQL = GOLD_CTES + "SELECT * FROM g_category_month"
GOLD_SALES_BY_REGION_MONTH_SQL = GOLD_CTES + "SELECT * FROM g_region_month"
GOLD_PRODUCT_PRICE_HISTORY_SQL = GOLD_CTES + "SELECT * FROM g_price_history"
PRODUCT_LIFETIME_SQL = SILVER_CTES + f"""SELECT product_id, min(snapshot_date) AS first_seen_date,
  max(snapshot_date) AS last_seen_date, {mean2('price')} AS avg_price_6m, {mean2('rating_rate')} AS avg_rating_6m
FROM s_products GROUP BY product_id"""
GOLD_BUILD_COUNTS_SQL = GOLD_CTES + """SELECT 'dim_products' AS table_name, count(*)::BIGINT AS n_rows FROM g_dim_products
UNION ALL SELECT 'dim_users', count(*) FROM g_dim_users
UNION ALL SELECT 'fact_cart_items', count(*) FROM g_fact
UNION ALL SELECT 'agg_sales_by_category_month', count(*) FROM g_category_month
UNION ALL SELECT 'agg_sales_by_region_month', count(*) FROM g_region_month
UNION ALL SELECT 'agg_product_price_history', count(*) FROM g_price_history"""

BRONZE_VOLUMES_SQL = with_ctes(B_PRODUCTS, B_USERS, B_CARTS) + """SELECT domain, snapshot_date, n_rows FROM (
  SELECT 'products' AS domain, snapshot_date, count(*)::BIGINT AS n_rows FROM b_products GROUP BY snapshot_date
  UNION ALL SELECT 'users', snapshot_date, count(*) FROM b_users GROUP BY snapshot_date
  UNION ALL SELECT 'carts', snapshot_date, count(*) FROM b_carts GROUP BY snapshot_date)
ORDER BY domain, snapshot_date"""
