"""Reference SQL (DuckDB dialect) for the report jobs, used to test them."""

from __future__ import annotations

from shopsnap.jobs.layers_sql import GOLD_CTES, SILVER_CTES, cents, mean2, ratio2

RECENT_PRODUCTS_SQL = SILVER_CTES + """SELECT product_id, title, category, price, price_band, rating_rate,
  rating_count, snapshot_date
FROM s_products ORDER BY snapshot_date DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 25"""

RECENT_USERS_SQL = SILVER_CTES + """SELECT user_id, full_name, email, email_is_valid, city, zipcode, us_region,
  snapshot_date
FROM s_users ORDER BY snapshot_date DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 25"""

RECENT_CART_ITEMS_SQL = SILVER_CTES + """SELECT cart_id, user_id, product_id, quantity, cart_date, snapshot_date
FROM s_items ORDER BY snapshot_date DESC NULLS LAST, cart_id ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 30"""

PRODUCT_CATALOG_SQL = GOLD_CTES + """SELECT product_id, title, category, price, first_seen_date, last_seen_date,
  avg_price_6m, avg_rating_6m
FROM g_dim_products ORDER BY category ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 25"""

CUSTOMER_DIRECTORY_SQL = GOLD_CTES + """SELECT user_id, full_name, city, us_region, email_is_valid
FROM g_dim_users ORDER BY us_region ASC NULLS LAST, user_id ASC NULLS LAST"""

RECENT_FACT_LINES_SQL = GOLD_CTES + """SELECT snapshot_month, snapshot_date, cart_id, product_id, user_id,
  us_region, product_title, category, quantity, unit_price, line_revenue
FROM g_fact
ORDER BY snapshot_month DESC NULLS LAST, cart_id ASC NULLS LAST, product_id ASC NULLS LAST,
  snapshot_date ASC NULLS LAST
LIMIT 30"""

CATEGORY_MONTH_REPORT_SQL = GOLD_CTES + """SELECT snapshot_month, category, n_carts, units_sold, revenue,
  revenue_per_cart
FROM g_category_month ORDER BY snapshot_month ASC NULLS LAST, category ASC NULLS LAST"""

REGION_MONTH_REPORT_SQL = GOLD_CTES + """SELECT snapshot_month, us_region, revenue, units_sold, n_customers
FROM g_region_month ORDER BY snapshot_month ASC NULLS LAST, revenue DESC NULLS LAST, us_region ASC NULLS LAST"""

SALES_TREND_VIEW_SQL = GOLD_CTES + """SELECT snapshot_month, category, revenue, units_sold, n_carts
FROM g_category_month"""

_SNAPSHOT_LINES = """snapshot_lines AS (
  SELECT i.snapshot_date, i.cart_id, i.product_id, i.quantity, u.full_name, u.us_region,
         p.title, p.category, p.price
  FROM s_items i
  JOIN s_products p ON p.product_id = i.product_id AND p.snapshot_date = i.snapshot_date
  JOIN s_users u ON u.user_id = i.user_id AND u.snapshot_date = i.snapshot_date)"""

CROSS_DOMAIN_LINES_SQL = SILVER_CTES + "," + _SNAPSHOT_LINES + """
SELECT snapshot_date, cart_id, product_id, full_name AS customer, us_region AS customer_region,
  title AS product, category, quantity, price,
  round(quantity * price::DECIMAL(20,9), 2)::DOUBLE AS line_amount
FROM snapshot_lines
ORDER BY snapshot_date DESC NULLS LAST, line_amount DESC NULLS LAST, cart_id ASC NULLS LAST,
  product_id ASC NULLS LAST
LIMIT 40"""

TOP_CUSTOMERS_SQL = SILVER_CTES + "," + _SNAPSHOT_LINES + """
SELECT full_name, us_region, count(DISTINCT cart_id)::BIGINT AS n_carts, sum(quantity)::BIGINT AS units,
  round(sum(quantity * price::DECIMAL(20,9)), 2)::DOUBLE AS revenue
FROM snapshot_lines GROUP BY full_name, us_region
ORDER BY revenue DESC NULLS LAST, full_name ASC NULLS LAST, us_region ASC NULLS LAST
LIMIT 10"""

REVENUE_BY_CATEGORY_REGION_SQL = GOLD_CTES + """SELECT category, us_region,
  sum(line_revenue::DECIMAL(20,9))::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM g_fact GROUP BY category, us_region
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST, us_region ASC NULLS LAST"""

CATEGORY_PRICE_PROFILE_SQL = GOLD_CTES + f"""SELECT category, count(*)::BIGINT AS n_products,
  {mean2('price')} AS avg_price, {mean2('avg_rating_6m')} AS avg_rating,
  min(price) AS min_price, max(price) AS max_price
FROM g_dim_products GROUP BY category
ORDER BY avg_price DESC NULLS LAST, category ASC NULLS LAST"""

CUSTOMER_360_SQL = GOLD_CTES + """SELECT u.user_id, u.full_name, u.us_region,
  count(DISTINCT f.cart_id)::BIGINT AS n_carts, sum(f.line_revenue::DECIMAL(20,2))::DOUBLE AS revenue
FROM g_fact f JOIN g_dim_users u ON u.user_id = f.user_id
GROUP BY u.user_id, u.full_name, u.us_region"""

MONTHLY_REVENUE_TREND_SQL = GOLD_CTES + f"""SELECT snapshot_month,
  sum(revenue::DECIMAL(20,2))::DOUBLE AS revenue, sum(units_sold)::BIGINT AS units_sold,
  sum(n_carts)::BIGINT AS n_carts,
  {ratio2('sum(' + cents('revenue') + ')', 'sum(n_carts)')} AS revenue_per_cart
FROM g_category_month GROUP BY snapshot_month ORDER BY snapshot_month ASC NULLS LAST"""

PRICE_MOVERS_SQL = GOLD_CTES + """SELECT product_id, min(avg_price) AS min_monthly_price,
  max(avg_price) AS max_monthly_price,
  (max(avg_price)::DECIMAL(20,2) - min(avg_price)::DECIMAL(20,2))::DOUBLE AS price_spread,
  max(abs(price_change_pct)) AS max_abs_change_pct
FROM g_price_history GROUP BY product_id
HAVING min(avg_price) <> max(avg_price)
ORDER BY price_spread DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 15"""

CATEGORY_REVENUE_DELTA_SQL = GOLD_CTES + """SELECT category, snapshot_month, revenue, prev_revenue,
  (revenue::DECIMAL(20,2) - prev_revenue::DECIMAL(20,2))::DOUBLE AS delta
FROM (SELECT category, snapshot_month, revenue,
             lag(revenue) OVER (PARTITION BY category ORDER BY snapshot_month) AS prev_revenue
      FROM g_category_month)
ORDER BY category ASC NULLS LAST, snapshot_month ASC NULLS LAST"""

PRICE_BAND_MIX_SQL = SILVER_CTES + f""", monthly AS (
  SELECT strftime(snapshot_date, '%Y-%m') AS snapshot_month, price_band, product_id FROM s_products),
per_band AS (SELECT snapshot_month, price_band, count(DISTINCT product_id)::BIGINT AS n_products
             FROM monthly GROUP BY ALL),
per_month AS (SELECT snapshot_month, count(DISTINCT product_id) AS total FROM monthly GROUP BY ALL)
SELECT b.snapshot_month, b.price_band, b.n_products,
  {ratio2('b.n_products * 100 * 100', 'm.total')} AS share_pct
FROM per_band b JOIN per_month m USING (snapshot_month)
ORDER BY b.snapshot_month ASC NULLS LAST, b.price_band ASC NULLS LAST"""
