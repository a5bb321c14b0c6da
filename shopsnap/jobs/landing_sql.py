"""Reference SQL (DuckDB dialect) for the landing and raw-zone jobs, used to test them."""

from __future__ import annotations

from shopsnap.jobs.layers_sql import NOW_DATE, NOW_TS

RAW_ROOT = "s3a://raw-zone/shopfeed/"
_SNAP = "try_strptime(regexp_extract(path, 'snapshot_date=(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')::DATE"
_MS = "TRY_CAST(regexp_extract(path, 'ingestion_ts=(\\d+)', 1) AS BIGINT)"
_DOMAIN = f"split_part(substr(path, {len(RAW_ROOT) + 1}), '/', 1)"

PATH_METADATA_SQL = f"""SELECT path,
  CASE WHEN starts_with(path, '{RAW_ROOT}') THEN {_DOMAIN} END AS domain,
  coalesce(snap, {NOW_DATE}) AS snapshot_date, coalesce(ing, {NOW_TS}) AS ingestion_ts,
  (snap IS NULL OR ing IS NULL) AS used_fallback
FROM (SELECT path, {_SNAP} AS snap,
             CASE WHEN {_MS} BETWEEN -9000000000000000 AND 9000000000000000 THEN epoch_ms({_MS}) END AS ing
      FROM raw_objects WHERE ends_with(path, '.json'))"""

RAW_ZONE_READINESS_SQL = f"""SELECT d.domain, coalesce(c.n, 0)::BIGINT AS n_json, coalesce(c.n, 0) > 0 AS ready
FROM (VALUES ('products'), ('users'), ('carts')) d(domain)
LEFT JOIN (SELECT {_DOMAIN} AS domain, count(*) AS n FROM raw_objects
           WHERE starts_with(path, '{RAW_ROOT}') AND ends_with(path, '.json') GROUP BY 1) c USING (domain)"""

DETECT_NEW_OBJECTS_SQL = """SELECT path, modificationTime AT TIME ZONE 'UTC' AS modificationTime,
  max(modificationTime) OVER () AT TIME ZONE 'UTC' AS new_mark
FROM raw_objects
WHERE ends_with(path, '.json') AND modificationTime > TIMESTAMPTZ '1970-01-01 00:00:00+00'"""

EXPAND_INGEST_REQUESTS_SQL = f"""WITH base AS (
  SELECT request_id,
         CASE WHEN snapshot_date IS NULL OR snapshot_date = '' THEN strftime({NOW_DATE}, '%Y-%m-%d')
              ELSE snapshot_date END AS snapshot_date,
         CASE WHEN domains IS NULL OR domains = '' THEN 'products,users,carts' ELSE domains END AS domains,
         CASE WHEN cart_limit IS NULL OR cart_limit = '' THEN '0' ELSE cart_limit END AS cart_limit,
         epoch_us(received_at) // 1000 AS ingestion_ts
  FROM ingest_requests),
items AS (
  SELECT b.*, r.range::INTEGER AS item_no, string_split(b.domains, ',')[r.range] AS item
  FROM base b, range(1, len(string_split(b.domains, ',')) + 1) r),
fetches AS (
  SELECT *, regexp_extract(item, '([^ ]+)', 1) AS domain, trim(cart_limit, ' ') AS limit_text
  FROM items WHERE regexp_matches(item, '[^ ]'))
SELECT request_id, item_no, domain, snapshot_date, cart_limit, ingestion_ts,
  CASE WHEN domain = 'products' THEN '/products' WHEN domain = 'users' THEN '/users' ELSE '/carts' END AS api_path,
  'https://shop-api.example'
    || CASE WHEN domain = 'products' THEN '/products' WHEN domain = 'users' THEN '/users' ELSE '/carts' END
    || CASE WHEN domain = 'carts' AND regexp_full_match(limit_text, '[0-9]*[1-9][0-9]*')
            THEN '?limit=' || limit_text || '&sort=desc' ELSE '' END AS request_url,
  domain || '_' || snapshot_date || '_' || ingestion_ts::VARCHAR || '.json' AS filename,
  '{RAW_ROOT}' || domain || '/snapshot_date=' || snapshot_date || '/ingestion_ts=' || ingestion_ts::VARCHAR
    || '/' || domain || '_' || snapshot_date || '_' || ingestion_ts::VARCHAR || '.json' AS object_key
FROM fetches"""

_ROUTE = """CASE WHEN status = 200 AND coalesce(contains(lower(content_type), 'application/json'), false)
                AND coalesce(strlen(body) > 2, false) THEN 'accept'
           WHEN status BETWEEN 500 AND 599 THEN 'retry' ELSE 'error' END"""

ROUTE_RESPONSES_SQL = f"""SELECT domain, snapshot_date, ingestion_ts, status, content_type, body,
  {_ROUTE} AS route
FROM fetch_responses"""

DEDUPE_PAYLOADS_SQL = f"""SELECT domain, snapshot_date, min(ingestion_ts) AS ingestion_ts, sha256(body) AS body_sha256,
  arg_min(body, ingestion_ts) AS body
FROM fetch_responses WHERE {_ROUTE} = 'accept'
GROUP BY domain, snapshot_date, sha256(body)"""

BACKFILL_CART_SNAPSHOTS_SQL = """WITH cur AS (
  SELECT DISTINCT id, userId, date, products FROM cart_feed
  WHERE try_strptime(regexp_extract(source_path, 'snapshot_date=(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')::DATE
        = DATE '2024-06-30'),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY id DESC NULLS LAST, userId DESC NULLS LAST, date DESC NULLS LAST,
                               lines_key DESC NULLS LAST) AS rk
  FROM (SELECT *, array_to_string(list_transform(products, lambda x: coalesce(x.productId::VARCHAR, '~') || ':'
                    || coalesce(x.quantity::VARCHAR, '~')), ',') AS lines_key FROM cur)),
weeks AS (SELECT range AS week_no FROM range(1, 27))
SELECT (DATE '2024-06-30' - INTERVAL (7 * (26 - week_no)) DAY)::DATE AS snapshot_date, week_no::INTEGER AS week_no,
  id, userId, date, products
FROM ranked JOIN weeks ON rk <= greatest(1, round_even(7 * week_no / 26.0, 0))"""

LATE_DELIVERIES_SQL = f"""WITH meta AS (
  SELECT domain, snapshot_date, ingestion_ts FROM ({PATH_METADATA_SQL}) WHERE NOT used_fallback)
SELECT domain, snapshot_date, count(*)::BIGINT AS n_objects, min(ingestion_ts) AS first_ingestion,
  max(ingestion_ts) AS last_ingestion,
  max(floor((epoch_us(ingestion_ts) - epoch_us(snapshot_date::TIMESTAMP)) / 86400000000))::BIGINT AS max_days_late
FROM meta GROUP BY domain, snapshot_date
ORDER BY max_days_late DESC NULLS LAST, domain ASC NULLS LAST, snapshot_date ASC NULLS LAST"""

API_OUTAGES_SQL = f"""WITH routed AS (SELECT domain, snapshot_date, ingestion_ts, {_ROUTE} = 'accept' AS ok FROM fetch_responses),
calls AS (SELECT domain, ingestion_ts, bool_or(ok) AS ok FROM routed GROUP BY ALL),
followed AS (
  SELECT *, min(CASE WHEN ok THEN ingestion_ts END) OVER (PARTITION BY domain ORDER BY ingestion_ts
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_ms FROM calls),
asked AS (
  SELECT f.domain, f.ended_ms, f.ingestion_ts, CASE WHEN NOT EXISTS (SELECT 1 FROM routed d WHERE d.ok AND d.domain = r.domain
    AND d.snapshot_date = r.snapshot_date) THEN r.snapshot_date END AS missing
  FROM followed f JOIN routed r ON r.domain = f.domain AND r.ingestion_ts = f.ingestion_ts WHERE NOT f.ok)
SELECT domain, min(ingestion_ts) AS started_ms, ended_ms, ended_ms - min(ingestion_ts) AS duration_ms,
  count(DISTINCT ingestion_ts) AS n_calls, count(DISTINCT missing) AS n_missing FROM asked GROUP BY domain, ended_ms"""
