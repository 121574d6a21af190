"""Row filters: time ranges, load-date ranges, driver and application lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import in_names, is_excluded_app
from connscope.functions.calendar import to_date, ts_literal


def time_range(df: DataFrame, start, end=None, col: str = "ts") -> DataFrame:
    """Half-open ``start <= col < end`` on 00:00 UTC bounds; no upper bound when ``end`` is None."""
    pred = F.col(col) >= ts_literal(to_date(start))
    if end is not None:
        pred = pred & (F.col(col) < ts_literal(to_date(end)))
    return df.where(pred)


def processed_range(df: DataFrame, start, end=None, col: str = "processed_date") -> DataFrame:
    """Closed ``start <= processed_date <= end`` compared as ``yyyy-MM-dd`` text.

    Comparing text keeps the predicate a plain string comparison on the
    partition column, so Parquet partition and row-group pruning apply.
    """
    pred = F.col(col) >= F.lit(to_date(start).isoformat())
    if end is not None:
        pred = pred & (F.col(col) <= F.lit(to_date(end).isoformat()))
    return df.where(pred)


def drivers(df: DataFrame, names=vocab.MONTHLY_DRIVERS, col: str = "d") -> DataFrame:
    """Exact allow-list on the driver name; NULL is dropped."""
    return df.where(in_names(F.col(col), names))


def customer_apps(df: DataFrame, col: str = "a") -> DataFrame:
    """Keep rows whose application is NULL or not an excluded tool."""
    return df.where(~is_excluded_app(F.col(col)))


def month_window(df: DataFrame, start: date, end: date) -> DataFrame:
    """The monthly reports' period filter: event time in ``[start, end)`` and a load
    date within ``[start, end]``, so rows loaded after the grace day are lost."""
    return processed_range(time_range(df, start, end), start, end)
