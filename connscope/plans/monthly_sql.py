"""DuckDB check queries for the monthly reports."""

from __future__ import annotations

from connscope import vocab
from connscope.plans.sql_fragments import excluded_app_sql, family_sql, gid_sql, platform_sql, sql_list, ts_utc


def monthly_rows_sql(start: str, end: str) -> str:
    """Handshakes of ``[start, end)`` passing the monthly filters, canonical names."""
    return f"""
SELECT {ts_utc()} AS ts, entries__raw__driver__name AS d, entries__raw__driver__version AS dv,
       gid__oid AS gid, entries__raw__os__name AS os, entries__raw__os__architecture AS osa,
       entries__raw__os__version AS osv, entries__raw__application__name AS a,
       entries__raw__platform AS p, mv AS sv, processed_date
FROM handshakes
WHERE rt >= TIMESTAMPTZ '{start} 00:00:00+00' AND rt < TIMESTAMPTZ '{end} 00:00:00+00'
  AND processed_date >= '{start}' AND processed_date <= '{end}'
  AND entries__raw__driver__name IN {sql_list(vocab.MONTHLY_DRIVERS)}
  AND (entries__raw__application__name IS NULL OR NOT {excluded_app_sql('entries__raw__application__name')})"""


def monthly_usage_sql(start: str = "2024-08-01", end: str = "2024-09-01") -> str:
    grouped = f"""(
SELECT d, dv, {gid_sql('gid')} AS gid, os, osa, osv, p, sv,
       CAST(month(ts) AS INTEGER) AS m, CAST(year(ts) AS INTEGER) AS y, max(ts) AS ts
FROM ({monthly_rows_sql(start, end)})
GROUP BY ALL)"""
    return f"""
SELECT d, dv, gid, os, osa, osv, p, sv, m, y, ts, lver, lver_scala, fr, fr_version, prov
FROM ({platform_sql(grouped, vocab.PYTHON)})"""


def monthly_history_sql(first: str = "2024-01-01", last: str = "2024-09-01") -> str:
    """Union of the per-month queries, written month by month."""
    from connscope.functions.calendar import add_months, month_range, to_date

    parts = [
        monthly_usage_sql(m.isoformat(), add_months(m, 1).isoformat())
        for m in month_range(to_date(first), to_date(last))
    ]
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


MONTHLY_USAGE_SQL = monthly_usage_sql()


def _history(first: str = "2024-01-01", last: str = "2024-09-01") -> str:
    return f"({monthly_history_sql(first, last)})"


MONTHLY_TRENDS_SQL = f"""
SELECT CAST(m AS INTEGER) AS m, CAST(y AS INTEGER) AS y, family AS d,
       CAST(count(DISTINCT gid) AS BIGINT) AS gid_count, min(ts) AS ts
FROM (SELECT *, {family_sql('d')} AS family FROM {_history('2024-02-01', '2024-08-01')})
WHERE ts >= TIMESTAMP '2024-02-01 00:00:00'
GROUP BY y, m, family"""

EXCEPT_CLIENTS_SQL = f"""
SELECT DISTINCT ts AS rt, gid AS gid__oid, sv AS mv, processed_date,
       d AS entries__raw__driver__name, dv AS entries__raw__driver__version,
       os AS entries__raw__os__name, osa AS entries__raw__os__architecture,
       osv AS entries__raw__os__version, a AS entries__raw__application__name, p AS entries__raw__platform
FROM ({monthly_rows_sql('2024-08-01', '2024-09-01')})
WHERE NOT coalesce(contains(d, 'java') AND (starts_with(dv, '018') OR starts_with(dv, '019'))
                   AND starts_with(osv, '3T'), false)"""

MONTHLY_ACTIVE_PROJECTS_SQL = f"""
SELECT y, m, CAST(count(DISTINCT gid) AS BIGINT) AS active_projects,
       CAST(count(*) AS BIGINT) AS configurations, CAST(count(DISTINCT d) AS BIGINT) AS drivers
FROM {_history()} GROUP BY y, m"""

DRIVER_VERSION_ADOPTION_SQL = f"""
WITH h AS (SELECT * FROM {_history()} WHERE gid IS NOT NULL),
v AS (SELECT y, m, d, dv, count(DISTINCT gid) AS projects FROM h GROUP BY y, m, d, dv),
t AS (SELECT y, m, d, count(DISTINCT gid) AS driver_projects FROM h GROUP BY y, m, d)
SELECT v.y, v.m, v.d, v.dv, CAST(projects AS BIGINT) AS projects, CAST(driver_projects AS BIGINT) AS driver_projects,
       CAST(projects AS DOUBLE) / driver_projects AS share
FROM v JOIN t ON v.y = t.y AND v.m = t.m AND v.d = t.d"""

LANGUAGE_VERSION_MONTHLY_SQL = f"""
SELECT y, m, {family_sql('d')} AS family, lver, CAST(count(DISTINCT gid) AS BIGINT) AS projects
FROM {_history()} WHERE gid IS NOT NULL AND lver IS NOT NULL GROUP BY ALL"""

FRAMEWORK_USAGE_MONTHLY_SQL = f"""
SELECT y, m, d, fr, CAST(count(DISTINCT gid) AS BIGINT) AS projects,
       CAST(count(DISTINCT fr_version) AS BIGINT) AS versions
FROM {_history()} WHERE gid IS NOT NULL AND fr IS NOT NULL GROUP BY y, m, d, fr"""

OS_DISTRIBUTION_MONTHLY_SQL = f"""
SELECT y, m, os, osa, CAST(count(DISTINCT gid) AS BIGINT) AS projects, CAST(count(*) AS BIGINT) AS configurations
FROM {_history()} GROUP BY y, m, os, osa"""

SERVER_DRIVER_MATRIX_SQL = f"""
SELECT y, m, {family_sql('d')} AS family, sv, CAST(count(DISTINCT gid) AS BIGINT) AS projects
FROM {_history()} GROUP BY ALL"""

PROJECT_CHURN_MONTHLY_SQL = f"""
WITH pm AS (SELECT DISTINCT gid, y * 12 + m - 1 AS mi FROM {_history()} WHERE gid IS NOT NULL),
months AS (SELECT unnest(generate_series(2024 * 12 + 1, 2024 * 12 + 8)) AS mi)
SELECT make_date(CAST(months.mi // 12 AS BIGINT), CAST(months.mi % 12 + 1 AS BIGINT), 1) AS period,
  (SELECT CAST(count(*) AS BIGINT) FROM pm WHERE pm.mi = months.mi) AS active,
  (SELECT CAST(count(*) AS BIGINT) FROM pm a WHERE a.mi = months.mi
     AND NOT EXISTS (SELECT 1 FROM pm b WHERE b.gid = a.gid AND b.mi < months.mi)) AS new,
  (SELECT CAST(count(*) AS BIGINT) FROM pm a WHERE a.mi = months.mi
     AND NOT EXISTS (SELECT 1 FROM pm b WHERE b.gid = a.gid AND b.mi = months.mi - 1)
     AND EXISTS (SELECT 1 FROM pm b WHERE b.gid = a.gid AND b.mi < months.mi - 1)) AS returning,
  (SELECT CAST(count(*) AS BIGINT) FROM pm a WHERE a.mi = months.mi
     AND EXISTS (SELECT 1 FROM pm b WHERE b.gid = a.gid AND b.mi = months.mi - 1)) AS retained,
  (SELECT CAST(count(*) AS BIGINT) FROM pm a WHERE a.mi = months.mi - 1
     AND NOT EXISTS (SELECT 1 FROM pm b WHERE b.gid = a.gid AND b.mi = months.mi)) AS churned
FROM months"""

RETENTION_COHORTS_SQL = f"""
WITH pm AS (SELECT DISTINCT gid, y * 12 + m - 1 AS mi FROM {_history()} WHERE gid IS NOT NULL),
c AS (SELECT gid, min(mi) AS cohort FROM pm GROUP BY gid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, unnest(generate_series(0, 2024 * 12 + 8 - cohort)) AS k FROM sizes)
SELECT make_date(CAST(grid.cohort // 12 AS BIGINT), CAST(grid.cohort % 12 + 1 AS BIGINT), 1) AS cohort,
       CAST(k AS INTEGER) AS month_offset, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST((SELECT count(*) FROM c JOIN pm USING (gid) WHERE c.cohort = grid.cohort AND pm.mi = grid.cohort + k)
            AS BIGINT) AS retained
FROM grid"""

MONTHLY_HISTORY_SQL = monthly_history_sql()
MONTHLY_REFRESH_SQL = monthly_history_sql("2024-07-01", "2024-08-01")

DRIVER_UPGRADE_LAG_SQL = f"""
WITH r AS (
  SELECT {ts_utc()} AS ts, entries__raw__driver__name AS d, entries__raw__driver__version AS dv,
         {gid_sql('gid__oid')} AS gid
  FROM handshakes
  WHERE entries__raw__driver__name IN {sql_list(vocab.MONTHLY_DRIVERS)}
    AND (entries__raw__application__name IS NULL OR NOT {excluded_app_sql('entries__raw__application__name')})),
f AS (SELECT d, dv, gid, min(ts) AS first_use, max(ts) AS last_use FROM r
      WHERE gid IS NOT NULL AND dv IS NOT NULL AND ts IS NOT NULL GROUP BY d, dv, gid),
l AS (SELECT *, min(first_use) OVER (PARTITION BY d, dv) AS first_seen FROM f),
g AS (SELECT *, CAST(first_use AS DATE) - CAST(first_seen AS DATE) AS lag,
             (SELECT max(CAST(last_use AS DATE)) FROM f) - CAST(first_seen AS DATE) AS observed FROM l)
SELECT d, dv, first_seen, CAST(count(*) AS BIGINT) AS projects,
       CASE WHEN observed >= 30 THEN count_if(lag <= 30) END AS within_30_days,
       CASE WHEN observed >= 90 THEN count_if(lag <= 90) END AS within_90_days,
       CAST(avg(lag) AS DOUBLE) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM g GROUP BY d, dv, first_seen, observed"""

PROJECT_DRIVER_SWITCHES_SQL = f"""
WITH s AS (SELECT gid, y * 12 + m - 1 AS mi, list_sort(list_distinct(list({family_sql('d')}))) AS fams
           FROM {_history()} WHERE gid IS NOT NULL AND d IS NOT NULL GROUP BY gid, y * 12 + m - 1),
p AS (SELECT gid, mi, fams, lag(mi) OVER (PARTITION BY gid ORDER BY mi) AS prev_mi,
             lag(fams) OVER (PARTITION BY gid ORDER BY mi) AS prev FROM s),
c AS (SELECT gid, mi, prev_mi,
             list_sort(list_filter(prev, lambda x: NOT list_contains(fams, x))) AS from_families,
             list_sort(list_filter(fams, lambda x: NOT list_contains(prev, x))) AS to_families
      FROM p WHERE prev IS NOT NULL)
SELECT gid, make_date(CAST(prev_mi // 12 AS BIGINT), CAST(prev_mi % 12 + 1 AS BIGINT), 1) AS previous_period,
       make_date(CAST(mi // 12 AS BIGINT), CAST(mi % 12 + 1 AS BIGINT), 1) AS period, from_families, to_families
FROM c WHERE len(from_families) > 0 AND len(to_families) > 0"""

OS_VERSION_DRIFT_SQL = f"""
WITH pr AS (SELECT DISTINCT y, m, os, osv, gid FROM {_history()}
            WHERE gid IS NOT NULL AND os IS NOT NULL AND osv IS NOT NULL),
v AS (SELECT y, m, os, osv, count(*) AS p FROM pr GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY y, m, os ORDER BY p DESC, osv) AS rk,
             count(*) OVER (PARTITION BY y, m, os) AS versions FROM v),
t AS (SELECT y, m, os, count(DISTINCT gid) AS projects FROM pr GROUP BY ALL)
SELECT r.y, r.m, r.os, CAST(versions AS BIGINT) AS versions, CAST(projects AS BIGINT) AS projects,
       osv AS top_version, CAST(p AS DOUBLE) / projects AS top_version_share
FROM r JOIN t ON r.y = t.y AND r.m = t.m AND r.os = t.os WHERE rk = 1"""

DRIVER_VERSION_CURRENCY_SQL = f"""
WITH k AS (SELECT DISTINCT d, y * 12 + m - 1 AS mi, gid,
                  list_transform(string_split(regexp_extract(dv, '^([0-9]+(\\.[0-9]+)*)', 1), '.'),
                                 lambda x: TRY_CAST(x AS BIGINT)) AS key
           FROM {_history()}
           WHERE gid IS NOT NULL AND d IS NOT NULL AND regexp_extract(dv, '^([0-9]+(\\.[0-9]+)*)', 1) <> ''),
mm AS (SELECT d, mi, max(key) AS month_max FROM k GROUP BY d, mi),
n AS (SELECT d, mi, max(month_max) OVER (PARTITION BY d ORDER BY mi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest FROM mm),
pp AS (SELECT k.d, k.mi, k.gid, n.newest, bool_or(k.key = n.newest) AS on_newest
       FROM k JOIN n ON k.d = n.d AND k.mi = n.mi GROUP BY ALL)
SELECT d, make_date(CAST(mi // 12 AS BIGINT), CAST(mi % 12 + 1 AS BIGINT), 1) AS period,
       array_to_string(list_transform(newest, lambda x: CAST(x AS VARCHAR)), '.') AS newest_version,
       CAST(count(*) AS BIGINT) AS projects, CAST(count_if(on_newest) AS BIGINT) AS on_newest,
       CAST(count_if(on_newest) AS DOUBLE) / count(*) AS share
FROM pp GROUP BY d, mi, newest"""
