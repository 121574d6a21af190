"""DuckDB check queries for the daily tables, from the nested documents."""

from __future__ import annotations

from connscope import vocab
from connscope.plans.sql_fragments import internal_app_sql, platform_sql, sql_list, ts_utc


def entry_rows_sql(start: str = "2024-01-01", end: str = "2024-10-08") -> str:
    """One row per list element of documents with ``start <= rt < end``, allowed drivers."""
    return f"""
SELECT * FROM (
  SELECT ts, x['raw']['driver']['name'] AS d, x['raw']['driver']['version'] AS dv, gid,
         x['raw']['os']['name'] AS os, x['raw']['os']['architecture'] AS osa, x['raw']['os']['version'] AS osv,
         x['raw']['application']['name'] AS a, x['raw']['platform'] AS p, sv
  FROM (SELECT {ts_utc()} AS ts, gid, mv AS sv, unnest(entries) AS x FROM handshake_batches
        WHERE rt >= TIMESTAMPTZ '{start} 00:00:00+00' AND rt < TIMESTAMPTZ '{end} 00:00:00+00'))
WHERE d IN {sql_list(vocab.DAILY_DRIVERS)}"""


def groups_sql(start: str = "2024-01-01", end: str = "2024-10-08") -> str:
    return f"""
SELECT d, dv, gid, os, osa, osv, p, a, sv, CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year, max(ts) AS ts, CAST(count(*) AS BIGINT) AS c
FROM ({entry_rows_sql(start, end)}) GROUP BY d, dv, gid, os, osa, osv, p, a, sv, 10, 11, 12"""


def daily_internal_sql(start: str = "2024-01-01", end: str = "2024-10-08") -> str:
    return f"""
SELECT d, dv, gid, os, osa, osv, p, a, sv, day, month, year, ts FROM ({groups_sql(start, end)})
WHERE {internal_app_sql('a')}"""


def external_groups_sql(start: str = "2024-01-01", end: str = "2024-10-08") -> str:
    return f"""(
SELECT d, dv, gid, os, osa, osv, p, sv, day, month, year, max(ts) AS ts, CAST(sum(c) AS BIGINT) AS c
FROM ({groups_sql(start, end)}) WHERE NOT {internal_app_sql('a')}
GROUP BY d, dv, gid, os, osa, osv, p, sv, day, month, year)"""


def daily_external_sql(start: str = "2024-01-01", end: str = "2024-10-08") -> str:
    daily_python = [n for n in vocab.PYTHON if n != vocab.PYTHON_ODM]
    return f"""
SELECT d, dv, gid, os, osa, osv, p, sv, day, month, year, ts, lver, lver_scala, fr, fr_version, prov
FROM ({platform_sql(external_groups_sql(start, end), daily_python)})"""


DAILY_INTERNAL_SQL = daily_internal_sql()
DAILY_EXTERNAL_SQL = daily_external_sql()
DAILY_CONNECTION_COUNT_SQL = f"""
SELECT d, dv, gid, os, osa, osv, p, sv, day, month, year, c, ts FROM {external_groups_sql()}"""

FLATTEN_BATCHES_SQL = f"""
SELECT {ts_utc()} AS rt, gid AS gid__oid, mv,
       x['raw']['driver']['name'] AS entries__raw__driver__name,
       x['raw']['driver']['version'] AS entries__raw__driver__version,
       x['raw']['os']['name'] AS entries__raw__os__name,
       x['raw']['os']['architecture'] AS entries__raw__os__architecture,
       x['raw']['os']['version'] AS entries__raw__os__version,
       x['raw']['application']['name'] AS entries__raw__application__name,
       x['raw']['platform'] AS entries__raw__platform
FROM (SELECT rt, gid, mv, unnest(entries) AS x FROM handshake_batches)"""

COMPACT_ENRICHED_SQL = DAILY_EXTERNAL_SQL

APPENDED_HANDSHAKES_SQL = f"""
SELECT * FROM ({FLATTEN_BATCHES_SQL}) WHERE regexp_full_match(gid__oid, '[0-9a-fA-F]{{24}}')"""
