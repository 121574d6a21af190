"""Configuration rollups: one row per distinct client configuration and period.

Each is a single hash aggregation with map-side partial aggregation, so a
project that dominates the input is pre-combined before the shuffle.
NULL is an ordinary group value throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope import schemas
from connscope.functions.apps import is_internal_app


def with_day_parts(df: DataFrame, col: str = "ts") -> DataFrame:
    return df.withColumns(
        {"day": F.dayofmonth(col), "month": F.month(col), "year": F.year(col)}
    )


def with_month_parts(df: DataFrame, col: str = "ts") -> DataFrame:
    return df.withColumns({"m": F.month(col), "y": F.year(col)})


def last_seen(df: DataFrame, keys, count_col: str | None = None) -> DataFrame:
    """One row per distinct ``keys``, with the latest ``ts`` (and optionally a row count)."""
    aggs = [F.max("ts").alias("ts")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def daily_groups(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """Twelve-key daily groups (the eleven daily keys plus the application)."""
    keys = list(schemas.DAILY_INTERNAL_COLUMNS[:-1])
    return last_seen(with_day_parts(df), keys, count_col)


def split_internal(groups: DataFrame, col: str = "a") -> tuple[DataFrame, DataFrame]:
    """Partition daily groups into vendor-internal and customer-application groups.

    The two predicates are exact complements (a NULL application is
    external), so every group lands in exactly one side.
    """
    internal = is_internal_app(F.col(col))
    return groups.where(internal), groups.where(~internal)


def collapse_apps(groups: DataFrame, count_col: str | None = None) -> DataFrame:
    """Drop the application and merge groups equal in the eleven daily keys."""
    aggs = [F.max("ts").alias("ts")]
    if count_col:
        aggs.append(F.sum(count_col).alias(count_col))
    return groups.groupBy(*schemas.DAILY_KEYS).agg(*aggs)


def monthly_groups(df: DataFrame) -> DataFrame:
    """Ten-key monthly groups with the latest ``ts``."""
    return last_seen(with_month_parts(df), list(schemas.MONTHLY_KEYS))


def compact(df: DataFrame, keys) -> DataFrame:
    """Merge rows equal in ``keys`` (NULL equals NULL), keeping the latest ``ts``.

    Compacting an already compact table returns it unchanged.
    """
    return df.groupBy(*keys).agg(F.max("ts").alias("ts"))
