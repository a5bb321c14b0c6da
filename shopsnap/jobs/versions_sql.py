"""Reference SQL (DuckDB dialect) for the versioned catalogue jobs, used to test them."""

from __future__ import annotations

_BRANCH_HEAD = "(SELECT max(_version) FROM catalog_versions WHERE _branch = 'price-trial')"

VERSION_HISTORY_SQL = """SELECT _branch, _version, max(_committed_at) AT TIME ZONE 'UTC' AS committed_at,
  count(*)::BIGINT AS n_rows
FROM catalog_versions GROUP BY _branch, _version ORDER BY _version"""

READ_AT_VERSION_SQL = """SELECT product_id, title, category, price FROM catalog_versions WHERE _version = 5"""

READ_AT_TIMESTAMP_SQL = """SELECT product_id, title, category, price FROM catalog_versions
WHERE _version = (SELECT max(_version) FROM catalog_versions
                  WHERE _branch = 'main' AND _committed_at <= TIMESTAMPTZ '2024-05-25 00:00:00+00')"""

READ_BRANCH_SQL = f"""SELECT product_id, title, category, price FROM catalog_versions WHERE _version = {_BRANCH_HEAD}"""

APPEND_BRANCH_VERSION_SQL = f"""SELECT product_id, title, category,
  round(price::DECIMAL(20,9) * 1.1, 2)::DOUBLE AS price, 'price-trial' AS _branch,
  (SELECT max(_version) + 1 FROM catalog_versions)::BIGINT AS _version,
  TIMESTAMP '2024-06-15 12:00:00' AS _committed_at
FROM catalog_versions WHERE _version = {_BRANCH_HEAD}"""

ADD_CATALOG_COLUMN_SQL = """SELECT product_id, title, category, price, _branch, _version,
  _committed_at AT TIME ZONE 'UTC' AS _committed_at, NULL::VARCHAR AS currency
FROM catalog_versions"""

MERGE_CATALOG_BRANCH_SQL = """WITH v AS (SELECT DISTINCT _branch, _version, product_id, title, category, price FROM catalog_versions),
heads AS (
  SELECT max(_version) FILTER (_branch = 'main') AS main, max(_version) FILTER (_branch = 'price-trial') AS trial,
    max(_version) FILTER (_branch = 'main' AND _version < (SELECT min(_version) FROM v WHERE _branch = 'price-trial')) AS base
  FROM v),
m AS (SELECT product_id, {'t': title, 'c': category, 'p': price} AS s FROM v WHERE _version = (SELECT main FROM heads)),
t AS (SELECT product_id, {'t': title, 'c': category, 'p': price} AS s FROM v WHERE _version = (SELECT trial FROM heads)),
b AS (SELECT product_id, {'t': title, 'c': category, 'p': price} AS s FROM v WHERE _version = (SELECT base FROM heads)),
k AS (SELECT product_id FROM m UNION SELECT product_id FROM t UNION SELECT product_id FROM b),
j AS (
  SELECT k.product_id, m.s AS ms, t.s AS ts, CASE WHEN m.s IS NOT DISTINCT FROM b.s AND t.s IS NOT DISTINCT FROM b.s THEN 'unchanged'
    WHEN t.s IS NOT DISTINCT FROM b.s THEN 'main' WHEN m.s IS NOT DISTINCT FROM b.s THEN 'branch'
    WHEN m.s IS NOT DISTINCT FROM t.s THEN 'both' ELSE 'conflict' END AS outcome
  FROM k LEFT JOIN m USING (product_id) LEFT JOIN t USING (product_id) LEFT JOIN b USING (product_id)),
r AS (SELECT product_id, outcome, CASE WHEN outcome = 'branch' THEN ts ELSE ms END AS s FROM j)
SELECT product_id, outcome, s IS NOT NULL AS in_merged, s.t AS title, s.c AS category, s.p AS price FROM r"""
