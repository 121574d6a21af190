"""Shared pieces of the DuckDB check queries that state what the jobs return.

The check queries run on DuckDB over the same Parquet tables, each
registered as a view under its table name.  They are written independently
of the Spark plans and serve as their tests.
"""

from __future__ import annotations

from connscope import vocab


def sql_list(names) -> str:
    """A SQL list literal of text values."""
    return "(" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + ")"


def ts_utc(col: str = "rt") -> str:
    """A UTC timestamp without zone, as the Spark plans return it."""
    return f"timezone('UTC', {col})"


def excluded_app_sql(a: str = "a") -> str:
    prefixes = " OR ".join(f"starts_with({a}, '{p}')" for p in vocab.EXCLUDED_APPS_PREFIX)
    return (
        f"({a} IN {sql_list(vocab.EXCLUDED_APPS_EXACT)} OR {prefixes} "
        f"OR starts_with(lower({a}), '{vocab.EXCLUDED_APPS_PREFIX_ANY_CASE}'))"
    )


def internal_app_sql(a: str = "a") -> str:
    """Never NULL: a NULL application is not internal."""
    parts = " OR ".join(f"contains({a}, '{s}')" for s in vocab.INTERNAL_APPS)
    return f"coalesce(({parts}), false)"


def family_sql(d: str = "d") -> str:
    whens = " ".join(f"WHEN contains({d}, '{n}') THEN '{label}'" for n, label in vocab.FAMILIES)
    return f"(CASE {whens} ELSE {d} END)"


def gid_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9a-fA-F]{{24}}') THEN lower({col}) END)"


def platform_sql(source: str, python_names) -> str:
    """A query adding lver, lver_scala, fr, fr_version, prov to relation ``source``."""
    py = sql_list(python_names)
    java = sql_list(vocab.JAVA)
    scala = f"'{vocab.SCALA_DRIVER}'"
    node, go, ruby = sql_list(vocab.NODE), sql_list(vocab.GO), sql_list(vocab.RUBY)
    perl, cs = sql_list(vocab.PERL), sql_list(vocab.CSHARP)
    cs_pat = "'[^\\n]?([a-zA-Z]+ )+'"
    return f"""
SELECT * EXCLUDE (ok_, lv_, ls_, fr_, fv_, pv_, py_, sl_, sp_, cm_, ws_, mp_),
  CASE WHEN ok_ THEN lv_ END AS lver,
  CASE WHEN ok_ THEN ls_ END AS lver_scala,
  CASE WHEN ok_ THEN fr_ END AS fr,
  CASE WHEN ok_ THEN fv_ END AS fr_version,
  CASE WHEN ok_ THEN pv_ END AS prov
FROM (
  SELECT *,
    coalesce(CASE
      WHEN p IS NULL THEN false
      WHEN d IN {py} OR d IN {node} OR d IN {go} THEN true
      WHEN d = {scala} THEN len(sp_) >= 5 AND len(sl_) >= 2
      WHEN d IN {java} THEN len(sl_) >= 3
      WHEN d IN {ruby} THEN (NOT mp_) OR len(cm_) >= 2
      WHEN d IN {perl} THEN len(ws_) >= 2
      WHEN d IN {cs} THEN regexp_matches(p, {cs_pat})
      ELSE false END, false) AS ok_,
    CASE
      WHEN d IN {py} THEN replace(regexp_replace(py_[1], '\\.(final|candidate)\\.\\p{{Nd}}', '', 'g'), ' ', '')
      WHEN d IN {node} THEN split_part(replace(p, 'Node.js v', ''), ',', 1)
      WHEN d IN {go} THEN replace(p, 'go', '')
      WHEN d = {scala} THEN sp_[3]
      WHEN d IN {java} THEN sl_[3]
      WHEN d IN {ruby} THEN CASE WHEN mp_ THEN cm_[2] ELSE cm_[1] END
      WHEN d IN {perl} THEN replace(ws_[2], 'v', '')
    END AS lv_,
    CASE WHEN d = {scala} THEN sp_[5] END AS ls_,
    CASE
      WHEN d IN {py} THEN CASE WHEN len(py_) > 1 THEN replace(py_[2], ' ', '') END
      WHEN d IN {ruby} THEN CASE WHEN mp_ THEN cm_[1] END
      WHEN d IN {cs} THEN rtrim(regexp_extract(p, {cs_pat}, 0))
    END AS fr_,
    CASE WHEN d IN {cs} THEN split_part(regexp_replace(p, {cs_pat}, '', 'g'), ' ', 1) END AS fv_,
    CASE WHEN d IN {java} THEN sl_[2] END AS pv_
  FROM (
    SELECT *,
      string_split(p, '|') AS py_, string_split(p, '/') AS sl_, string_split_regex(p, '[/|]') AS sp_,
      string_split(p, ',') AS cm_, string_split(p, ' ') AS ws_, contains(p, '{"docuid"}') AS mp_
    FROM {source}
  )
)"""
