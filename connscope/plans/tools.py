"""Developer-tool and revenue reports: who pays, who is free, who uses which tool."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from connscope import vocab
from connscope.functions.apps import in_names
from connscope.functions.calendar import add_months, last_complete_months, to_date, week_start
from connscope.operators import filters, revenue, tools
from connscope.plans import defaults
from connscope.sinks import Store
from connscope.sources import canonical_from_flat, read_billing, read_handshakes, read_projects, table_path


def _inputs(spark: SparkSession, data_dir: str, handshakes: DataFrame | None = None):
    rows = canonical_from_flat(read_handshakes(spark, table_path(data_dir, "handshakes")) if handshakes is None else handshakes)
    return rows, read_projects(spark, table_path(data_dir, "projects")), read_billing(spark, table_path(data_dir, "billing"))


def _last_month(as_of):
    return last_complete_months(as_of, 1)[0]


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive revenue per day, organisation and revenue category."""
    return revenue.daily_revenue(read_billing(spark, table_path(data_dir, "billing")))


def revenue_at_month_end(spark: SparkSession, data_dir: str, month=None, as_of=defaults.AS_OF) -> DataFrame:
    """Per organisation, trailing thirty-day positive revenue at the end of the month."""
    m = month or _last_month(as_of)
    return revenue.revenue_at_month_end(read_billing(spark, table_path(data_dir, "billing")), m)


def trailing_revenue_series(spark: SparkSession, data_dir: str, month=None, as_of=defaults.AS_OF) -> DataFrame:
    """Gap-filled daily revenue with a trailing thirty-day sum, over one month's spine."""
    m = month or _last_month(as_of)
    return revenue.trailing_revenue_series(read_billing(spark, table_path(data_dir, "billing")), m)


def free_paid_reports(spark: SparkSession, data_dir: str, month, tool_names=None, handshakes: DataFrame | None = None) -> dict[str, DataFrame]:
    """The one-row free-versus-paid report of each tool for ``month``.

    Activity, organisations and revenue are computed once, and one
    aggregation produces every tool's counts; each tool's report selects
    its columns from that single row.
    """
    tool_map = {t: vocab.TOOLS[t] for t in (tool_names or vocab.TOOLS)}
    rows, projects, billing = _inputs(spark, data_dir, handshakes)
    active = tools.active_project_tools(rows, month, tool_map)
    status = tools.org_status(active, projects, revenue.revenue_at_month_end(billing, month), tool_map)
    wide = tools.free_paid_wide(status, month, list(tool_map))
    return {t: tools.tool_columns(wide, t) for t in tool_map}


def _one_tool(spark, data_dir, tool, as_of, month=None):
    return free_paid_reports(spark, data_dir, month or _last_month(as_of), [tool])[tool]


def compass_free_paid(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last month's paying and free organisations, in total and among desktop GUI users."""
    return _one_tool(spark, data_dir, "compass", as_of)


def vscode_free_paid(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last month's paying and free organisations, in total and among editor-extension users."""
    return _one_tool(spark, data_dir, "vscode", as_of)


def shell_free_paid(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Last month's paying and free organisations, in total and among new-shell users."""
    return _one_tool(spark, data_dir, "shell", as_of)


REPORT_COLUMNS = ("month", "num_paid_orgs_tool_usage", "num_free_orgs_tool_usage", "num_paid_orgs_total",
                  "num_free_orgs_total")
TOOL_TABLES = {"compass": "compass_monthly_free_paid", "vscode": "vscode_monthly_free_paid",
               "shell": "new_shell_monthly_free_paid"}


def stacked_reports(reports: dict[str, DataFrame], period) -> DataFrame:
    p = add_months(to_date(period), 0)
    parts = [df.select(F.lit(t).alias("tool"), F.lit(p).alias("period"), *REPORT_COLUMNS) for t, df in reports.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_tool_tables(spark: SparkSession, data_dir: str, root: str, as_of=defaults.AS_OF, handshakes: DataFrame | None = None) -> None:
    """Write the month before ``as_of`` into each tool's table, replacing that period's row in all three at once.

    Each table is partitioned by the requested period (not by the report's
    ``month`` column, which can be NULL), so a rerun replaces its row.
    """
    month = _last_month(as_of)
    reports = stacked_reports(free_paid_reports(spark, data_dir, month, handshakes=handshakes), month)
    # One row a tool, computed once for all three tables.
    rows = reports.collect()
    store, written = Store(root), {}
    for tool, name in TOOL_TABLES.items():
        out = spark.createDataFrame([r for r in rows if r["tool"] == tool], reports.schema).drop("tool")
        written |= store.write(out, name, ["period"])
    store.commit(spark, written)


def read_tool_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three tool tables stacked, with a ``tool`` column."""
    store = Store(root)
    schema = StructType([StructField("period", DateType()), StructField("month", TimestampType()), *(StructField(c, LongType()) for c in REPORT_COLUMNS[1:])])
    parts = [store.read(spark, name, schema).select(F.lit(tool).alias("tool"), "*") for tool, name in TOOL_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def tools_refresh(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, root: str | None = None) -> DataFrame:
    """Monthly entry point adding one row per tool to its table (a new folder by default)."""
    from connscope.session import fresh_dir

    root = root or fresh_dir(spark, "tool_tables")
    refresh_tool_tables(spark, data_dir, root, as_of)
    return read_tool_tables(spark, root)


def tool_free_paid_history(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, months: int = 6) -> DataFrame:
    """The three tool reports for each of the last ``months`` complete months.

    One pass over each input: activity is flagged per (project, month) with
    each row checked against its own month's load-date bound, and revenue
    at each month end comes from one aggregation.
    """
    first, end = last_complete_months(as_of, months)
    last = add_months(end, -1)
    rows, projects, billing = _inputs(spark, data_dir)
    tool_map = dict(vocab.TOOLS)
    window = filters.processed_range(filters.time_range(rows, first, end), first, end)
    own = F.trunc("ts", "month")
    window = window.where(
        (F.col("processed_date") >= F.date_format(own, "yyyy-MM-dd"))
        & (F.col("processed_date") <= F.date_format(F.add_months(own, 1), "yyyy-MM-dd"))
        & F.col("gid").isNotNull()
    )
    flags = [F.max(F.coalesce(F.col("a").contains(s), F.lit(False))).alias(f"uses_{t}") for t, s in tool_map.items()]
    active = window.groupBy("gid", own.alias("period")).agg(*flags)
    joined = active.join(tools.customer_projects(projects), "gid")
    per_org = joined.groupBy("period", "org_id").agg(*[F.max(f"uses_{t}").alias(f"uses_{t}") for t in tool_map])
    rev = revenue.revenue_by_month_end(billing, first, last).select("org_id", "period", "last_30_days")
    status = per_org.join(rev, ["org_id", "period"], "left").withColumn(
        "paid", F.coalesce(F.col("last_30_days"), F.lit(0)) > 0
    )
    wide = tools.free_paid_wide(status, None, list(tool_map), by="period")
    long = tools.stack_tools(wide, list(tool_map), keep=["period"])
    # Months without any active customer project still report one row of zeros.
    spine = spark.createDataFrame(
        [(t, m) for t in tool_map for m in _months(first, last)], "tool string, period date"
    )
    out = spine.join(long, ["tool", "period"], "left")
    return out.select(
        "tool", "period", "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORT_COLUMNS[1:]],
    )


def _months(first, last):
    from connscope.functions.calendar import month_range

    return month_range(first, last)


def tool_weekly_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct customer organisations and projects using each developer tool."""
    rows, projects, _ = _inputs(spark, data_dir)
    flags = [F.max(F.coalesce(F.col("a").contains(s), F.lit(False))).alias(t) for t, s in vocab.TOOLS.items()]
    any_tool = reduce(Column.__or__, [F.col("a").contains(s) for s in vocab.TOOLS.values()])
    weekly = rows.where(F.col("gid").isNotNull() & any_tool).groupBy("gid", week_start(F.col("ts")).alias("week")).agg(*flags)
    joined = weekly.join(tools.customer_projects(projects), "gid")
    used = F.array(*[F.when(F.col(t), F.lit(t)) for t in vocab.TOOLS])
    exploded = joined.select("gid", "org_id", "week", F.explode(F.array_compact(used)).alias("tool"))
    # Each project has one organisation, so projects per org add up; counting
    # in two levels needs no row expansion for two distinct counts.
    per_org = exploded.groupBy("tool", "week", "org_id").agg(F.count(F.lit(1)).alias("projects"))
    return per_org.groupBy("tool", "week").agg(
        F.sum("projects").cast("long").alias("projects"), F.count("org_id").alias("orgs")
    )


def connector_adoption_by_plan(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Spark and Kafka connector projects last month, by whether their organisation pays."""
    month = _last_month(as_of)
    s, n = month, add_months(month, 1)
    rows, projects, billing = _inputs(spark, data_dir)
    window = filters.processed_range(filters.time_range(rows, s, n), s, n)
    connector = F.when(in_names(F.col("d"), vocab.SPARK), "spark").when(in_names(F.col("d"), vocab.KAFKA), "kafka")
    used = window.select("gid", connector.alias("connector")).where(F.col("connector").isNotNull()).distinct()
    joined = used.join(tools.customer_projects(projects), "gid").where(F.col("org_id").isNotNull())
    rev = revenue.revenue_at_month_end(billing, month).select("org_id", "last_30_days")
    plan = F.when(F.coalesce(F.col("last_30_days"), F.lit(0)) > 0, "paid").otherwise("free")
    per_org = (
        joined.join(rev, "org_id", "left")
        .withColumn("plan", plan)
        .groupBy("connector", "plan", "org_id")
        .agg(F.count(F.lit(1)).alias("projects"))
    )
    return per_org.groupBy("connector", "plan").agg(
        F.sum("projects").cast("long").alias("projects"), F.count("org_id").alias("orgs")
    )


def paid_org_counts(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                    last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Paying organisations and their revenue per month, by the trailing thirty-day rule."""
    billing = read_billing(spark, table_path(data_dir, "billing"))
    rev = revenue.revenue_by_month_end(billing, first_month, last_month)
    return rev.groupBy("period").agg(
        F.count(F.lit(1)).alias("orgs_with_revenue"),
        F.count_if(F.col("last_30_days") > 0).alias("paid_orgs"),
        F.sum("last_30_days").cast("decimal(38,2)").alias("paid_revenue"),
    )
