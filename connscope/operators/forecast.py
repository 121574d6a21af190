"""Forecasts of weekly series, with the method chosen by its errors in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks that the trend is fitted on, and those whose mean is carried on; the mean of one week is that week's value.
TREND_WEEKS = 16
MEANS = {"last_week": 1, "mean_of_4": 4, "mean_of_8": 8}


def weekly_forecast(series: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast ``series(family, week, value)`` for the ``horizon`` weeks after its last.

    Each family's past is replayed: from every week, each method forecasts the
    weeks that followed, and the one with the least mean error makes the
    family's forecast.  ``error`` is that mean error, ``last_week_error`` that
    of carrying on the last value.  Weeks without a row count as 0 from a
    family's first week on.  A family seen in a single week has no past to
    replay; its value is carried on, with NULL errors.
    """
    number = (F.unix_date(F.to_date("week")) / 7).cast("int")  # weeks since 1970
    own = series.select("family", number.alias("at"), F.col("value").cast("double").alias("value"), F.to_date("week").alias("week"))
    last = own.agg(F.max("at").alias("last"), F.max("week").alias("last_week"))
    spine = own.groupBy("family").agg(F.min("at").alias("first")).crossJoin(F.broadcast(last))
    weeks = spine.select("family", "last", "last_week", F.explode(F.sequence("first", "last")).alias("at"))
    filled = weeks.join(own.drop("week"), ["family", "at"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))

    past = lambda n: Window.partitionBy("family").orderBy("at").rowsBetween(1 - n, 0)
    slope, start = (f("value", "at").over(past(TREND_WEEKS)) for f in (F.regr_slope, F.regr_intercept))
    methods = [F.struct(F.lit(m).alias("method"), F.avg("value").over(past(n)).alias("level"), F.lit(0.0).alias("slope")) for m, n in MEANS.items()]
    methods.append(F.struct(F.lit("trend").alias("method"), (start + slope * F.col("at")).alias("level"), slope.alias("slope")))
    origins = filled.select("family", "last", "last_week", F.col("at").alias("origin"), F.array(*methods).alias("methods"))
    made = (
        origins.select("family", "last", "last_week", "origin", F.explode("methods").alias("m"))
        .where(F.col("m.level").isNotNull())
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
        .select("family", "last", "last_week", "origin", "ahead", (F.col("origin") + F.col("ahead")).alias("at"), "m.method",
                F.greatest(F.col("m.level") + F.col("m.slope") * F.col("ahead"), F.lit(0.0)).alias("forecast"))
    )
    errors = made.join(filled.select("family", "at", "value"), ["family", "at"]).groupBy("family", "method").agg(
        F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("error")
    )
    best = errors.groupBy("family").agg(
        F.min(F.struct("error", "method")).alias("best"), F.max(F.when(F.col("method") == "last_week", F.col("error"))).alias("last_week_error")
    )
    chosen = made.where(F.col("origin") == F.col("last")).join(best, "family", "left")
    return chosen.where(F.col("method") == F.coalesce("best.method", F.lit("last_week"))).select(
        "family", F.expr("date_add(last_week, 7 * ahead)").alias("week"), "forecast", "method", F.col("best.error").alias("error"), "last_week_error"
    )
