"""DuckDB check queries for the data-quality, ingest, lifecycle and streaming reports."""

from __future__ import annotations

from connscope import vocab
from connscope.functions.platform import MONTHLY
from connscope.plans.sql_fragments import family_sql, gid_sql, internal_app_sql, platform_sql, sql_list, ts_utc

FLAT = ("gid__oid, mv, processed_date, entries__raw__driver__name, entries__raw__driver__version, "
        "entries__raw__os__name, entries__raw__os__architecture, entries__raw__os__version, "
        "entries__raw__application__name, entries__raw__platform")
ALL = f"{ts_utc()} AS rt, {FLAT}"
HEX24 = "regexp_full_match(gid__oid, '[0-9a-fA-F]{24}')"
LAG = f"(CAST(processed_date AS DATE) - CAST({ts_utc()} AS DATE))"

_ENRICHED = platform_sql(
    f"(SELECT {ALL}, entries__raw__driver__name AS d, entries__raw__platform AS p FROM handshakes)", vocab.PYTHON
)
ENRICH_PLATFORM_SQL = f"SELECT * EXCLUDE (d, p) FROM ({_ENRICHED})"

PLATFORM_ERRORS_SQL = f"""
SELECT rt, {FLAT}, CASE WHEN p IS NULL THEN 'null_platform' ELSE 'unparsable' END AS reason
FROM ({_ENRICHED})
WHERE d IN {sql_list(MONTHLY.parsed_names())} AND lver IS NULL AND fr IS NULL AND prov IS NULL"""

NORMALIZE_IDS_SQL = f"""
SELECT gid__oid AS raw, {gid_sql('gid__oid')} AS gid, {gid_sql('gid__oid')} IS NOT NULL AS valid,
       CAST(count(*) AS BIGINT) AS rows
FROM handshakes WHERE gid__oid IS NOT NULL GROUP BY gid__oid"""

UNKNOWN_DRIVERS_SQL = f"""
SELECT entries__raw__driver__name AS d, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT gid__oid) AS BIGINT) AS projects, min({ts_utc()}) AS first_ts, max({ts_utc()}) AS last_ts
FROM handshakes
WHERE entries__raw__driver__name IS NULL OR entries__raw__driver__name NOT IN {sql_list(vocab.MONTHLY_DRIVERS)}
GROUP BY 1"""

INGEST_HANDSHAKES_SQL = f"SELECT {ALL} FROM handshakes"

VALIDATE_HANDSHAKES_SQL = f"""
SELECT * FROM (
  SELECT {ALL}, CASE
    WHEN gid__oid IS NULL THEN 'null_gid'
    WHEN NOT {HEX24} THEN 'bad_gid'
    WHEN NOT coalesce(regexp_full_match(processed_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      AND try_strptime(processed_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_processed_date'
  END AS reason FROM handshakes)
WHERE reason IS NOT NULL"""

DEDUPE_HANDSHAKES_SQL = f"SELECT {ALL}, CAST(count(*) AS BIGINT) AS copies FROM handshakes GROUP BY ALL"

LATE_ARRIVALS_SQL = f"""
SELECT processed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if({LAG} BETWEEN 0 AND 1) AS BIGINT) AS on_time, CAST(count_if({LAG} >= 2) AS BIGINT) AS late,
       CAST(count_if({LAG} < 0) AS BIGINT) AS early, CAST(max({LAG}) AS INTEGER) AS max_lag_days
FROM handshakes GROUP BY processed_date"""

LATE_ROWS_LOST_SQL = f"""
SELECT period, CAST(count(*) AS BIGINT) AS event_rows,
       CAST(count_if(processed_date > strftime(period + INTERVAL 1 MONTH, '%Y-%m-%d')) AS BIGINT) AS lost_rows,
       CAST(count_if(processed_date < strftime(period, '%Y-%m-%d')) AS BIGINT) AS early_rows
FROM (SELECT CAST(date_trunc('month', {ts_utc()}) AS DATE) AS period, processed_date FROM handshakes
      WHERE rt >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND rt < TIMESTAMPTZ '2024-10-01 00:00:00+00')
GROUP BY period"""

_VALID = f"SELECT lower(gid__oid) AS gid, {ts_utc()} AS ts, entries__raw__driver__name AS d, * FROM handshakes WHERE {HEX24}"

ORPHAN_PROJECTS_SQL = f"""
SELECT gid, CAST(count(*) AS BIGINT) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT d) AS BIGINT) AS drivers
FROM ({_VALID}) v WHERE NOT EXISTS (SELECT 1 FROM projects WHERE group_id['oid'] = v.gid) GROUP BY gid"""

PROJECT_FIRST_LAST_SEEN_SQL = f"""
SELECT gid, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT d) AS BIGINT) AS drivers, CAST(count(DISTINCT strftime(ts, '%Y-%m')) AS BIGINT) AS active_months,
       EXISTS (SELECT 1 FROM projects WHERE group_id['oid'] = v.gid) AS in_projects
FROM ({_VALID}) v GROUP BY gid"""

LATEST_DRIVER_VERSION_SQL = f"""
WITH r AS (SELECT gid, d, ts, entries__raw__driver__version AS dv FROM ({_VALID}) WHERE d IN {sql_list(vocab.MONTHLY_DRIVERS)}),
m AS (SELECT gid, d, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY gid, d)
SELECT m.gid, m.d, (SELECT max(dv) FROM r WHERE r.gid = m.gid AND r.d = m.d AND r.ts = m.last_ts) AS dv,
       first_ts, last_ts FROM m"""

BATCH_QUALITY_SQL = """
WITH docs AS (SELECT rt, gid, mv, entries, count(*) AS n FROM handshake_batches GROUP BY rt, gid, mv, entries)
SELECT CAST(timezone('UTC', rt) AS DATE) AS date, CAST(sum(n) AS BIGINT) AS documents, CAST(sum(n - 1) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN entries IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_lists,
       CAST(sum(CASE WHEN len(entries) = 0 THEN n ELSE 0 END) AS BIGINT) AS empty_lists,
       CAST(sum(coalesce(len(entries), 0) * n) AS BIGINT) AS entries,
       CAST(sum(CASE WHEN gid IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_gid
FROM docs GROUP BY 1"""

BILLING_CHECKS_SQL = """
WITH l AS (SELECT usage_date, org_id, sku_name, daily_net_revenue AS amt, count(*) AS n FROM billing GROUP BY ALL)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS period, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN org_id IS NULL OR org_id['oid'] IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_org,
       CAST(sum(CASE WHEN amt IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_amount,
       CAST(sum(CASE WHEN amt < 0 THEN n ELSE 0 END) AS BIGINT) AS credits,
       CAST(sum(CASE WHEN amt = 0 THEN n ELSE 0 END) AS BIGINT) AS zero,
       CAST(sum(n - 1) AS BIGINT) AS repeated, CAST(sum(amt * n) AS DECIMAL(28,2)) AS net
FROM l GROUP BY 1"""

CONNECTION_SESSIONS_SQL = f"""
WITH r AS (SELECT gid, d, entries__raw__application__name AS a, ts FROM ({_VALID})),
l AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY gid, d, a ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY gid, d, a ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT gid, d, a, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS handshakes
FROM n GROUP BY gid, d, a, sid"""

_RANGE = "(rt >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND rt < TIMESTAMPTZ '2024-04-01 00:00:00+00')"
DELETE_RANGE_SQL = f"SELECT {ALL} FROM handshakes WHERE NOT {_RANGE}"
DELETE_EXTERNAL_RANGE_SQL = (
    f"SELECT {ALL} FROM handshakes WHERE NOT ({_RANGE} AND NOT {internal_app_sql('entries__raw__application__name')})"
)

STREAM_FIRST_SEEN_PROJECTS_SQL = f"""
SELECT gid, {family_sql('d')} AS family, min(ts) AS first_ts FROM ({_VALID})
WHERE d IN {sql_list(vocab.MONTHLY_DRIVERS)} GROUP BY ALL"""

STREAM_HOURLY_ACTIVE_PROJECTS_SQL = f"""
SELECT date_trunc('hour', {ts_utc()}) AS window_start, {family_sql('entries__raw__driver__name')} AS family,
       CAST(count(DISTINCT gid__oid) AS BIGINT) AS projects, CAST(count(*) AS BIGINT) AS handshakes
FROM handshakes
WHERE entries__raw__driver__name IN {sql_list(vocab.MONTHLY_DRIVERS)} AND {LAG} <= 1
GROUP BY 1, 2"""
