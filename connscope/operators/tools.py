"""Developer-tool use among paying and free customer organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.functions.calendar import add_months, to_date, ts_literal
from connscope.operators import filters


def customer_projects(projects: DataFrame) -> DataFrame:
    """Projects whose internal flag is False (NULL flags excluded), with their org."""
    return projects.where(F.col("group_internal_flag") == F.lit(False)).select(
        F.col("group_id.oid").alias("gid"), F.col("group_org_id.oid").alias("org_id")
    )


def active_project_tools(rows: DataFrame, month, tools: dict) -> DataFrame:
    """One row per project active in the month, with one flag per tool.

    Active means a handshake with event time in the month and a load date
    no later than the next month's first day.  The aggregation combines a
    hot project's rows map-side before the shuffle.
    """
    s = add_months(to_date(month), 0)
    n = add_months(s, 1)
    window = filters.processed_range(filters.time_range(rows, s, n), s, n)
    flags = [
        F.max(F.coalesce(F.col("a").contains(sub), F.lit(False))).alias(f"uses_{tool}") for tool, sub in tools.items()
    ]
    return window.where(F.col("gid").isNotNull()).groupBy("gid").agg(*flags)


def org_status(active: DataFrame, projects: DataFrame, month_end_revenue: DataFrame, tools: dict) -> DataFrame:
    """Per organisation of an active customer project: paid flag and tool flags.

    Also carries, per tool, whether any active customer project used it
    (organisations with a NULL id keep that flag but are never counted).
    """
    joined = active.join(customer_projects(projects), "gid")
    per_org = joined.groupBy("org_id").agg(*[F.max(f"uses_{t}").alias(f"uses_{t}") for t in tools])
    rev = month_end_revenue.select("org_id", "last_30_days")
    return per_org.join(rev, "org_id", "left").withColumn(
        "paid", F.coalesce(F.col("last_30_days"), F.lit(0)) > 0
    )


COUNTS = ("num_paid_orgs_tool_usage", "num_free_orgs_tool_usage", "num_paid_orgs_total", "num_free_orgs_total")


def free_paid_wide(status: DataFrame, month, tool_names, by: str | None = None) -> DataFrame:
    """Every tool's paid and free counts in one aggregation over the organisations.

    With ``by`` the counts are per value of that column (a month), and the
    report month is taken from it; otherwise one row for ``month``.
    """
    known = F.col("org_id").isNotNull()
    paid = F.col("paid")
    month_value = F.col(by).cast("timestamp") if by else ts_literal(add_months(to_date(month), 0))
    aggs = [F.count_if(known & paid).alias("num_paid_orgs_total"), F.count_if(known & ~paid).alias("num_free_orgs_total")]
    for t in tool_names:
        used = F.col(f"uses_{t}")
        aggs += [
            F.max(used).alias(f"{t}__any"),
            F.count_if(known & paid & used).alias(f"{t}__num_paid_orgs_tool_usage"),
            F.count_if(known & ~paid & used).alias(f"{t}__num_free_orgs_tool_usage"),
        ]
    grouped = status.groupBy(by) if by else status.groupBy()
    return grouped.agg(*aggs).withColumn("_month", month_value)


def tool_columns(wide: DataFrame, tool: str) -> DataFrame:
    """One tool's report row from the wide counts: ``month`` is set only when the tool was used."""
    return wide.select(
        F.when(F.coalesce(F.col(f"{tool}__any"), F.lit(False)), F.col("_month")).alias("month"),
        *[F.coalesce(F.col(f"{tool}__{c}" if "tool_usage" in c else c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
    )


def stack_tools(wide: DataFrame, tool_names, keep) -> DataFrame:
    """Wide per-tool counts as one row per tool (a projection, no join or shuffle)."""
    rows = F.array(*[
        F.struct(F.lit(t).alias("tool"), *[c.alias(n) for c, n in zip(
            [F.when(F.coalesce(F.col(f"{t}__any"), F.lit(False)), F.col("_month"))]
            + [F.col(f"{t}__{c}" if "tool_usage" in c else c) for c in COUNTS],
            ("month",) + COUNTS)])
        for t in tool_names
    ])
    return wide.select(*keep, F.explode(rows).alias("r")).select(*keep, "r.*")
