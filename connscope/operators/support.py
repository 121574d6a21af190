"""Driver releases against the server versions that they support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.versions import version_numbers


def releases_by_driver(support: DataFrame, names=vocab.MONTHLY_DRIVERS) -> DataFrame:
    """Per driver in ``names``: its releases, each with the oldest and newest server series it supports.

    A driver has tens of releases, so one array holds them and a handshake
    needs no join with a range condition.
    """
    release = F.struct(
        version_numbers(F.col("version")).alias("version"),
        version_numbers(F.col("oldest_server"), 2).alias("oldest"),
        version_numbers(F.col("newest_server"), 2).alias("newest"),
    )
    known = support.where(F.col("driver").isin(list(names)))
    return known.groupBy(F.col("driver").alias("d")).agg(F.collect_set(release).alias("releases"))


def newest_supporting(releases: Column, series: Column) -> Column:
    """The greatest version among ``releases`` that supports a server ``series``, or NULL.  An open bound is no limit."""

    def covers(r: Column) -> Column:
        return (r["oldest"].isNull() | (series >= r["oldest"])) & (r["newest"].isNull() | (series <= r["newest"]))

    return F.array_max(F.transform(F.filter(releases, covers), lambda r: r["version"]))


def driver_lag(rows: DataFrame, support: DataFrame) -> DataFrame:
    """Per month and driver, and per month over all drivers (``d`` NULL): projects with a comparable
    driver version, and those of them with one older than the newest that supports their server.

    ``rows`` has ``y, m, d, dv, sv, gid``; a project counts once however many rows it has.
    """
    distinct = rows.where(F.col("gid").isNotNull()).select("y", "m", "d", "dv", "sv", "gid").distinct()
    # Columns of their own, so that a row's texts are parsed once and not for every release.
    numbered = distinct.select("y", "m", "d", "gid", version_numbers(F.col("dv")).alias("own"), version_numbers(F.col("sv"), 2).alias("series"))
    numbered = numbered.where(F.col("own").isNotNull() & F.col("series").isNotNull())
    best = newest_supporting(F.col("releases"), F.col("series"))
    compared = numbered.join(releases_by_driver(support), "d").select("y", "m", "d", "gid", (F.col("own") < best).alias("lags"))
    # Each row counts for its driver and for the total.
    both = compared.withColumn("d", F.explode(F.array(F.col("d"), F.lit(None))))
    projects = both.groupBy("y", "m", "d", "gid").agg(F.bool_or("lags").alias("lags"))
    counts = projects.where(F.col("lags").isNotNull()).groupBy("y", "m", "d").agg(F.count(F.lit(1)).alias("projects"), F.count_if("lags").alias("lagging"))
    return counts.select("y", "m", "d", "projects", "lagging", (F.col("lagging") / F.col("projects")).alias("share"))
