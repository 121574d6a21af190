"""Revenue: positive daily revenue, trailing thirty-day sums and paid status."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.functions.apps import revenue_category
from connscope.functions.calendar import add_months, to_date

TRAILING_DAYS = 30


def positive_lines(billing: DataFrame) -> DataFrame:
    """Billing lines with a positive amount, with organisation and category.

    Zero, negative and NULL amounts are dropped before any sum, so credits
    never offset revenue.
    """
    return billing.where(F.col("daily_net_revenue") > 0).select(
        "usage_date",
        F.col("org_id.oid").alias("org_id"),
        revenue_category(F.col("sku_name")).alias("infra_or_support"),
        "daily_net_revenue",
    )


def daily_revenue(billing: DataFrame) -> DataFrame:
    """Positive revenue per day, organisation and category (a NULL org is its own group)."""
    return (
        positive_lines(billing)
        .groupBy("usage_date", "org_id", "infra_or_support")
        .agg(F.sum("daily_net_revenue").cast("decimal(28,2)").alias("daily_net_revenue"))
    )


def month_end_window(month) -> tuple:
    """``(S, E, window_start)``: first and last day of the month and the first day
    of its trailing window, ``max(S, E - 29 days)``."""
    s = add_months(to_date(month), 0)
    e = add_months(s, 1) - timedelta(days=1)
    return s, e, max(s, e - timedelta(days=TRAILING_DAYS - 1))


def revenue_at_month_end(billing: DataFrame, month) -> DataFrame:
    """Trailing thirty-day positive revenue per organisation on the month's last day.

    One row per organisation with a positive line on or after the month's
    first day; ``last_30_days`` sums its lines in the trailing window
    (both categories), 0 when none.  This equals the last day of the
    gap-filled trailing series, computed with one aggregation.
    """
    s, e, w = month_end_window(month)
    lines = positive_lines(billing).where((F.col("usage_date") >= F.lit(s)) & F.col("org_id").isNotNull())
    in_window = (F.col("usage_date") >= F.lit(w)) & (F.col("usage_date") <= F.lit(e))
    total = F.sum(F.when(in_window, F.col("daily_net_revenue")).otherwise(F.lit(0)))
    return lines.groupBy("org_id").agg(total.cast("decimal(38,2)").alias("last_30_days")).select(
        "org_id", F.lit(e).alias("usage_date"), "last_30_days"
    )


def trailing_revenue_series(billing: DataFrame, month) -> DataFrame:
    """Gap-filled daily series per (organisation, category) over the month's spine.

    The spine runs from the month's first day to the next month's first
    day, both included.  Each pair gets every spine day (a generated
    sequence, not a join), missing days are 0, and the trailing sum covers
    the pair's spine days from 29 days before through the day.
    """
    s = add_months(to_date(month), 0)
    n = add_months(s, 1)
    daily = daily_revenue(billing).where((F.col("usage_date") >= F.lit(s)) & F.col("org_id").isNotNull())
    pairs = daily.select("org_id", "infra_or_support").distinct()
    spine = pairs.select(
        "org_id", "infra_or_support",
        F.explode(F.sequence(F.lit(s), F.lit(n), F.expr("INTERVAL 1 DAY"))).alias("usage_date"),
    )
    filled = spine.join(daily, ["org_id", "infra_or_support", "usage_date"], "left").withColumn(
        "daily_net_revenue", F.coalesce(F.col("daily_net_revenue"), F.lit(0)).cast("decimal(28,2)")
    )
    w = Window.partitionBy("org_id", "infra_or_support").orderBy("usage_date").rowsBetween(-(TRAILING_DAYS - 1), 0)
    return filled.select(
        "org_id", "infra_or_support", "usage_date", "daily_net_revenue",
        F.sum("daily_net_revenue").over(w).cast("decimal(38,2)").alias("trailing_30_usage"),
    )


def revenue_by_month_end(billing: DataFrame, first_month, last_month) -> DataFrame:
    """``revenue_at_month_end`` for every month of a range, in one pass.

    A line counts toward the month it falls in when it lies in that month's
    trailing window; an organisation has a row for a month when it has a
    positive line on or after the month's first day.  Returns ``org_id,
    period, usage_date, last_30_days``.
    """
    first = add_months(to_date(first_month), 0)
    last = add_months(to_date(last_month), 0)
    lines = positive_lines(billing).where((F.col("usage_date") >= F.lit(first)) & F.col("org_id").isNotNull())
    month = F.trunc("usage_date", "month")
    in_window = F.col("usage_date") >= F.greatest(month, F.date_sub(F.last_day("usage_date"), TRAILING_DAYS - 1))
    sums = (
        lines.where(in_window)
        .groupBy("org_id", month.alias("period"))
        .agg(F.sum("daily_net_revenue").alias("s"))
    )
    reach = lines.groupBy("org_id").agg(F.max("usage_date").alias("latest"))
    months = reach.select(
        "org_id",
        F.explode(
            F.sequence(F.lit(first), F.least(F.lit(last), F.trunc("latest", "month")), F.expr("INTERVAL 1 MONTH"))
        ).alias("period"),
    )
    return months.join(sums, ["org_id", "period"], "left").select(
        "org_id", "period", F.last_day("period").alias("usage_date"),
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(38,2)").alias("last_30_days"),
    )
