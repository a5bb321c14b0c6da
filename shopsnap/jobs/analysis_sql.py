"""Reference SQL (DuckDB dialect) for the analyses, used to test them."""

from __future__ import annotations

from shopsnap.jobs import reporting_sql
from shopsnap.jobs.layers_sql import B_CARTS, B_PRODUCTS, B_USERS, GOLD_CTES, NOW_DATE, SILVER_CTES, path_snapshot, with_ctes

_STATE = ("full_name", "email", "email_is_valid", "city", "zipcode", "us_region", "latitude", "longitude", "phone")
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _STATE)

CUSTOMER_HISTORY_SQL = SILVER_CTES + f""", marked AS (
  SELECT user_id, snapshot_date, (row_number() OVER w = 1 OR {_CHANGED})::INT AS fresh
  FROM s_users WINDOW w AS (PARTITION BY user_id ORDER BY snapshot_date)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS stretch FROM marked),
spans AS (
  SELECT user_id, min(snapshot_date) AS valid_from, count(*)::BIGINT AS n_snapshots
  FROM numbered GROUP BY user_id, stretch)
SELECT user_id, {', '.join(_STATE)}, valid_from, lead(valid_from) OVER w AS valid_to,
  lead(valid_from) OVER w IS NULL AS is_current, n_snapshots
FROM (SELECT u.*, s.valid_from, s.n_snapshots FROM spans s
      JOIN s_users u ON u.user_id = s.user_id AND u.snapshot_date = s.valid_from)
WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)"""

CUSTOMER_COHORTS_SQL = GOLD_CTES + """, new_carts AS (
  SELECT cart_id, user_id, snapshot_month, sum(line_revenue::DECIMAL(20,2)) AS revenue
  FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY cart_id) AS first_date FROM g_fact)
  WHERE snapshot_date = first_date GROUP BY ALL),
first_months AS (SELECT user_id, min(snapshot_month) AS cohort_month FROM new_carts GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM first_months GROUP BY cohort_month)
SELECT cohort_month, snapshot_month, count(DISTINCT user_id)::BIGINT AS n_customers, count(*)::BIGINT AS n_carts,
  sum(revenue)::DOUBLE AS revenue, cohort_size, count(DISTINCT user_id)::DOUBLE / cohort_size AS retention
FROM new_carts JOIN first_months USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, snapshot_month, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SILVER_CTES + """, pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.cart_id)::BIGINT AS n_carts
  FROM s_items a JOIN s_items b
    ON a.cart_id = b.cart_id AND a.snapshot_date = b.snapshot_date AND a.product_id < b.product_id
  GROUP BY ALL),
single AS (SELECT product_id, count(DISTINCT cart_id)::BIGINT AS n FROM s_items GROUP BY product_id),
every AS (SELECT count(DISTINCT cart_id)::DOUBLE AS n FROM s_items)
SELECT product_a, product_b, n_carts, x.n AS n_carts_a, y.n AS n_carts_b, n_carts / every.n AS support,
  n_carts::DOUBLE / x.n AS confidence_ab, n_carts::DOUBLE / y.n AS confidence_ba,
  n_carts * every.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN single x ON x.product_id = product_a JOIN single y ON y.product_id = product_b, every"""


def _fates(domain: str, feed: str, valid: str) -> str:
    """Counts of one feed; ``valid`` tests a Bronze row."""
    return f"""SELECT '{domain}' AS domain, snapshot_date, fate, n_records FROM (
  SELECT snapshot_date, delivered - stored AS repeat, stored - good AS invalid, good - kept AS superseded, kept
  FROM (SELECT coalesce({path_snapshot('source_path')}, {NOW_DATE}) AS snapshot_date, count(*)::BIGINT AS delivered
        FROM {feed} GROUP BY 1)
  JOIN (SELECT snapshot_date, count(*)::BIGINT AS stored, (count(*) FILTER (WHERE {valid}))::BIGINT AS good,
               (count(DISTINCT id) FILTER (WHERE {valid}))::BIGINT AS kept
        FROM b_{domain} GROUP BY snapshot_date) USING (snapshot_date))
UNPIVOT (n_records FOR fate IN (repeat, invalid, superseded, kept)) WHERE n_records > 0"""


_ID = "TRY_CAST(id AS INTEGER) IS NOT NULL"
FEED_RECONCILIATION_SQL = with_ctes(B_PRODUCTS, B_USERS, B_CARTS) + "\nUNION ALL ".join([
    _fates("products", "product_feed", f"{_ID} AND price IS NOT NULL AND NOT isnan(price) AND price >= 0"),
    _fates("users", "user_feed", _ID),
    _fates("carts", "cart_feed", f"{_ID} AND TRY_CAST(userId AS INTEGER) IS NOT NULL"),
])


def _published(name: str, statement: str, revenue: bool = True) -> str:
    total = "sum(revenue::DECIMAL(20,9))::DOUBLE" if revenue else "NULL::DOUBLE"
    return f"SELECT '{name}' AS report, count(*)::BIGINT AS n_rows, {total} AS total_revenue FROM ({statement})"


PUBLISH_REPORTS_SQL = "\nUNION ALL ".join([
    _published("category_month_report", reporting_sql.CATEGORY_MONTH_REPORT_SQL),
    _published("region_month_report", reporting_sql.REGION_MONTH_REPORT_SQL),
    _published("monthly_revenue_trend", reporting_sql.MONTHLY_REVENUE_TREND_SQL),
    _published("category_revenue_delta", reporting_sql.CATEGORY_REVENUE_DELTA_SQL),
    _published("revenue_by_category_region", reporting_sql.REVENUE_BY_CATEGORY_REGION_SQL),
    _published("category_price_profile", reporting_sql.CATEGORY_PRICE_PROFILE_SQL, revenue=False),
    _published("price_movers", reporting_sql.PRICE_MOVERS_SQL, revenue=False),
    _published("top_customers", reporting_sql.TOP_CUSTOMERS_SQL),
    _published("customer_360", reporting_sql.CUSTOMER_360_SQL),
    _published("customer_directory", reporting_sql.CUSTOMER_DIRECTORY_SQL, revenue=False),
])

CUSTOMER_REACH_SQL = GOLD_CTES + """, lines AS (
  SELECT DISTINCT scope, group_name, snapshot_month, user_id,
    left(snapshot_month, 4)::INT * 12 + right(snapshot_month, 2)::INT AS i
  FROM (SELECT 'all' AS scope, NULL AS group_name, snapshot_month, user_id FROM g_fact
    UNION ALL SELECT 'category', category, snapshot_month, user_id FROM g_fact
    UNION ALL SELECT 'us_region', us_region, snapshot_month, user_id FROM g_fact)),
months AS (SELECT DISTINCT scope, group_name, snapshot_month, i FROM lines)
SELECT m.scope, m.group_name, m.snapshot_month, count(DISTINCT l.user_id) FILTER (l.i = m.i) AS n_customers,
  count(DISTINCT l.user_id) FILTER (l.i > m.i - 3) AS n_customers_quarter, count(DISTINCT l.user_id) AS n_customers_to_date
FROM months m JOIN lines l ON l.scope = m.scope AND l.group_name IS NOT DISTINCT FROM m.group_name AND l.i <= m.i
GROUP BY ALL"""

SUSPICIOUS_PRICES_SQL = SILVER_CTES + """, placed AS (
  SELECT product_id, snapshot_date, price, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) AS k,
    count(*) OVER (PARTITION BY product_id) AS n FROM s_products),
near AS (
  SELECT a.product_id, a.snapshot_date, a.price, b.price AS other FROM placed a JOIN placed b
  ON a.product_id = b.product_id AND a.n >= 7 AND b.k - greatest(1, least(a.k - 3, a.n - 6)) BETWEEN 0 AND 6),
usual AS (SELECT *, median(other) OVER (PARTITION BY product_id, snapshot_date) AS usual_price FROM near),
judged AS (
  SELECT product_id, snapshot_date, price, usual_price, median(abs(other - usual_price)) AS spread FROM usual GROUP BY ALL)
SELECT * FROM judged WHERE abs(price - usual_price) > 4 * greatest(spread, usual_price / 8)"""

CART_CHANGES_SQL = SILVER_CTES + """, snapshots AS (
  SELECT cart_id, snapshot_date, lag(snapshot_date) OVER (PARTITION BY cart_id ORDER BY snapshot_date) AS previous
  FROM (SELECT DISTINCT cart_id, snapshot_date FROM s_items)),
products AS (
  SELECT DISTINCT s.cart_id, s.snapshot_date, s.previous, i.product_id FROM snapshots s JOIN s_items i
  ON i.cart_id = s.cart_id AND i.snapshot_date IN (s.snapshot_date, s.previous)),
both_sides AS (
  SELECT p.cart_id, p.product_id, p.snapshot_date, coalesce(a.quantity, 0) AS quantity_before,
    coalesce(b.quantity, 0) AS quantity_after
  FROM products p
  LEFT JOIN s_items a ON (a.cart_id, a.product_id, a.snapshot_date) = (p.cart_id, p.product_id, p.previous)
  LEFT JOIN s_items b ON (b.cart_id, b.product_id, b.snapshot_date) = (p.cart_id, p.product_id, p.snapshot_date))
SELECT *, CASE WHEN quantity_before = 0 THEN 'added' WHEN quantity_after = 0 THEN 'removed'
  WHEN quantity_after > quantity_before THEN 'raised' ELSE 'lowered' END AS change
FROM both_sides WHERE quantity_before != quantity_after"""

REVENUE_CHANGE_DRIVERS_SQL = GOLD_CTES + """, sales AS (
  SELECT category, snapshot_month AS m, product_id, sum(round(line_revenue * 100)::HUGEINT)::HUGEINT AS r, sum(quantity)::HUGEINT AS u
  FROM g_fact WHERE line_revenue IS NOT NULL GROUP BY ALL),
months AS (
  SELECT category, m, lag(m) OVER (PARTITION BY category ORDER BY m) AS p FROM (SELECT DISTINCT category, m FROM sales)),
new AS (SELECT s.*, o.p FROM sales s JOIN months o ON s.category IS NOT DISTINCT FROM o.category AND s.m = o.m AND o.p IS NOT NULL),
old AS (SELECT s.*, o.m AS n FROM sales s JOIN months o ON s.category IS NOT DISTINCT FROM o.category AND s.m = o.p),
pairs AS (
  SELECT coalesce(a.category, b.category) AS category, coalesce(a.m, b.n) AS m, a.r, b.r AS q,
    a.r * b.u - a.u * b.r AS beyond, b.u
  FROM new a FULL JOIN old b ON a.category IS NOT DISTINCT FROM b.category AND a.m = b.n AND a.product_id = b.product_id),
effects AS (SELECT *, sign(beyond)::HUGEINT * ((2 * abs(beyond) + u) // (2 * u)) AS e FROM pairs)
SELECT category, m AS snapshot_month, coalesce(sum(r), 0)::DOUBLE / 100 AS revenue, coalesce(sum(q), 0)::DOUBLE / 100 AS prev_revenue,
  coalesce(sum(e), 0)::DOUBLE / 100 AS price_effect, coalesce(sum(r - q - e), 0)::DOUBLE / 100 AS volume_effect,
  coalesce(sum(r) FILTER (q IS NULL), 0)::DOUBLE / 100 AS gained, coalesce(-sum(q) FILTER (r IS NULL), 0)::DOUBLE / 100 AS lost
FROM effects GROUP BY ALL"""

QUARANTINE_RECORDS_SQL = """WITH lines AS (SELECT source_path, id, unnest(products) AS line FROM cart_feed),
faults AS (
  SELECT 'products' AS domain, source_path, id, NULL::BIGINT AS product_id, 'id' AS reason FROM product_feed WHERE TRY_CAST(id AS INT) IS NULL
  UNION ALL SELECT 'products', source_path, id, NULL, 'price' FROM product_feed WHERE price IS NULL OR isnan(price) OR price < 0
  UNION ALL SELECT 'users', source_path, id, NULL, 'id' FROM user_feed WHERE TRY_CAST(id AS INT) IS NULL
  UNION ALL SELECT 'carts', source_path, id, NULL, 'id' FROM cart_feed WHERE TRY_CAST(id AS INT) IS NULL
  UNION ALL SELECT 'carts', source_path, id, NULL, 'userId' FROM cart_feed WHERE TRY_CAST(userId AS INT) IS NULL
  UNION ALL SELECT 'carts', source_path, id, line.productId, 'productId' FROM lines WHERE TRY_CAST(line.productId AS INT) IS NULL
  UNION ALL SELECT 'carts', source_path, id, line.productId, 'quantity' FROM lines
    WHERE coalesce(line.quantity, 0) NOT BETWEEN 1 AND 2147483647)
SELECT domain, source_path, id, product_id, reason, count(*) AS n_records FROM faults GROUP BY ALL"""
