"""Order-insensitive comparison of Spark results with DuckDB results or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def assert_same_rows(left, right, label=""):
    a, b = Counter(left), Counter(right)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
            f"only in first: {only_a}; only in second: {only_b}"
        )


def assert_matches_sql(df, con, sql, label="", allow_empty=False):
    cols, left = rows_of_spark(df)
    right = rows_of_duck(con, sql, cols)
    assert left or allow_empty, f"{label}: empty result"
    assert_same_rows(left, right, label)
