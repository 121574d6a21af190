"""DuckDB check queries for driver support, cluster periods and the comparison of sources."""

from __future__ import annotations

from connscope import vocab
from connscope.plans.daily_sql import daily_external_sql
from connscope.plans.monthly_sql import monthly_history_sql
from connscope.plans.sql_fragments import family_sql, gid_sql, sql_list


def version_sql(text: str, parts: int = 8) -> str:
    """The first ``parts`` leading numbers of a version as a list, NULL without a leading digit."""
    numbers = f"regexp_extract({text}, '^[0-9]+([.][0-9]+)*')"
    padded = f"list_resize(CAST(string_split({numbers}, '.') AS HUGEINT[])[1:{parts}], {parts}, 0::HUGEINT)"
    return f"(CASE WHEN {numbers} <> '' THEN {padded} END)"


SERVER_DRIVER_LAG_SQL = f"""
WITH h AS (SELECT DISTINCT y, m, d, dv, sv, gid FROM ({monthly_history_sql()}) WHERE gid IS NOT NULL),
pairs AS (
  SELECT h.d, h.sv, max({version_sql('s.version')}) AS best
  FROM (SELECT DISTINCT d, sv FROM h WHERE {version_sql('sv')} IS NOT NULL) h JOIN driver_support s ON s.driver = h.d
  WHERE coalesce({version_sql('h.sv', 2)} >= {version_sql('s.oldest_server', 2)}, true)
    AND coalesce({version_sql('h.sv', 2)} <= {version_sql('s.newest_server', 2)}, true)
  GROUP BY h.d, h.sv),
c AS (
  SELECT y, m, h.d, gid, {version_sql('dv')} < best AS lags
  FROM h JOIN pairs USING (d, sv) WHERE {version_sql('dv')} IS NOT NULL AND best IS NOT NULL)
SELECT y, m, d, count(DISTINCT gid) AS projects, count(DISTINCT CASE WHEN lags THEN gid END) AS lagging,
       count(DISTINCT CASE WHEN lags THEN gid END) / count(DISTINCT gid) AS share
FROM c GROUP BY GROUPING SETS ((y, m, d), (y, m))"""

CLUSTER_STATE_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT cluster_id, date, ca_instance_size, bi_connector FROM cluster_history),
s AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - 1 AND lag(ca_instance_size) OVER w IS NOT DISTINCT FROM ca_instance_size
                  AND lag(bi_connector) OVER w IS NOT DISTINCT FROM bi_connector THEN 0 ELSE 1 END AS starts
  FROM d WINDOW w AS (PARTITION BY cluster_id ORDER BY date)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY cluster_id ORDER BY date) AS run FROM s)
SELECT cluster_id, min(date) AS valid_from, max(date) AS valid_to, any_value(ca_instance_size) AS ca_instance_size,
       any_value(bi_connector) AS bi_connector
FROM r GROUP BY cluster_id, run"""


def _projects_sql(rows: str, y: str, m: str) -> str:
    return f"""SELECT DISTINCT {y} AS y, {m} AS m, {family_sql('d')} AS family, {gid_sql('gid')} AS gid
FROM ({rows}) WHERE {gid_sql('gid')} IS NOT NULL AND d IN {sql_list(vocab.DAILY_DRIVERS)}"""


DAILY_MONTHLY_RECONCILIATION_SQL = f"""
WITH a AS ({_projects_sql(daily_external_sql(end='2024-10-01'), 'year', 'month')}), b AS ({_projects_sql(monthly_history_sql(), 'y', 'm')})
SELECT y, m, family, count(a.gid) FILTER (b.gid IS NOT NULL) AS in_both, count(a.gid) FILTER (b.gid IS NULL) AS daily_only,
       count(b.gid) FILTER (a.gid IS NULL) AS monthly_only
FROM a FULL JOIN b USING (y, m, family, gid) GROUP BY y, m, family"""
