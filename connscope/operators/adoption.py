"""Connector adoption: active projects per period and new-versus-existing cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.functions.calendar import month_index, month_of_index, to_date, ts_literal, week_start


def active_by_period(rows: DataFrame, bucket_cols) -> DataFrame:
    """Distinct non-NULL ids with the earliest and latest event per bucket."""
    return rows.groupBy(*bucket_cols).agg(
        F.countDistinct("gid").alias("groups_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def weekly_active(rows: DataFrame, since) -> DataFrame:
    """Per ISO week (Monday 00:00 UTC) from ``since`` on, with no upper bound."""
    recent = rows.where(F.col("ts") >= ts_literal(to_date(since)))
    out = active_by_period(recent.withColumn("week", week_start(F.col("ts"))), ["week"])
    return out.select("groups_count", "max_ts", "min_ts", "week").orderBy(F.col("week").asc_nulls_last())


def new_vs_existing(rows: DataFrame, start, end) -> DataFrame:
    """New and existing projects per month of ``[start, end)``.

    A month's first sighting of a project counts only rows loaded by the
    grace day; the project's all-time first sighting has no date filter.
    The project is existing in a month when that month's first sighting is
    later than its all-time first one, else new.  One scan: per (project,
    month) both minima are taken, and the all-time one is then the minimum
    over the project's months (a window of at most one row per month).
    """
    s, e = to_date(start), to_date(end)
    in_window = (
        (F.to_date("ts") >= F.lit(s))
        & (F.to_date("ts") < F.lit(e))
        & (F.col("processed_date") >= F.lit(s.isoformat()))
        & (F.col("processed_date") <= F.lit(e.isoformat()))
    )
    per_month = (
        rows.where(F.col("gid").isNotNull())
        .groupBy("gid", F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.min("ts").alias("any_first"), F.min(F.when(in_window, F.col("ts"))).alias("first"))
    )
    ever = F.min("any_first").over(Window.partitionBy("gid"))
    pairs = per_month.withColumn("ever", ever).where(F.col("first").isNotNull())
    existing = F.col("first") > F.col("ever")
    return pairs.groupBy("year", "month").agg(
        F.count_if(~existing).alias("new_projects"),
        F.count_if(existing).alias("existing_projects"),
        F.countDistinct("gid").alias("count_projects"),
        F.min("first").alias("ts"),
    ).select(
        "new_projects", "existing_projects", "count_projects", "ts",
        F.col("month").cast("int").alias("month"), F.col("year").cast("int").alias("year"),
    )


def clusters_with_bi_connector(history: DataFrame, since) -> DataFrame:
    """Clusters with the BI connector on per stored week, Monday and instance size.

    A group whose clusters never have it on reports 0.
    """
    rows = history.where(F.col("date") >= F.lit(to_date(since)))
    monday = F.trunc("date", "week").cast("timestamp")
    out = rows.groupBy("week", monday.alias("date"), F.col("ca_instance_size").alias("instance_size")).agg(
        F.countDistinct(F.when(F.col("bi_connector"), F.col("cluster_id"))).alias("clusters_with_bi_connector")
    )
    return out.select("week", "clusters_with_bi_connector", "date", "instance_size").orderBy(
        F.col("week").asc_nulls_last(), F.col("date").asc_nulls_last(), F.col("instance_size").asc_nulls_last()
    )


def bi_connector_toggles(history: DataFrame) -> DataFrame:
    """Days on which a cluster's BI connector differs from its previous known day.

    Rows with an unknown state are ignored and repeated snapshots count
    once, so each cluster's window holds at most one row per day.
    """
    days = history.where(F.col("bi_connector").isNotNull()).select("cluster_id", "date", "bi_connector").distinct()
    prev = F.lag("bi_connector").over(Window.partitionBy("cluster_id").orderBy("date"))
    return (
        days.withColumn("prev", prev)
        .where(F.col("prev").isNotNull() & (F.col("prev") != F.col("bi_connector")))
        .select("cluster_id", "date", F.col("bi_connector").alias("enabled"))
    )


def connector_retention(used: DataFrame, first_month, last_month, horizons: int = 3) -> DataFrame:
    """Monthly cohorts of connector adopters and how many keep using it.

    ``used`` holds one row per (connector, gid, ts) use.  A project's cohort
    for a connector is the first month it is seen using it, over all rows up
    to ``last_month`` (earlier months included, so a project already using
    the connector before ``first_month`` is not new).  For cohorts from
    ``first_month`` to ``last_month``: the cohort size and, for each offset
    k in 1..``horizons``, the cohort's projects that use the connector in
    month cohort + k; null where that month lies after ``last_month``.

    One pass: uses are reduced to distinct (connector, project, month), the
    cohort is a minimum over one project's months (a window of at most one
    row per month), and a single aggregation counts every offset.
    """
    first_idx, last_idx = month_index(first_month), month_index(last_month)
    mi = F.year("ts") * 12 + F.month("ts") - 1
    months = (
        used.where(F.col("gid").isNotNull() & F.col("connector").isNotNull() & F.col("ts").isNotNull())
        .select("connector", "gid", mi.alias("mi"))
        .where(F.col("mi") <= F.lit(last_idx))
        .distinct()
    )
    with_cohort = months.withColumn("cohort", F.min("mi").over(Window.partitionBy("connector", "gid")))
    offset = F.col("mi") - F.col("cohort")
    counts = (
        with_cohort.where(F.col("cohort") >= F.lit(first_idx))
        .groupBy("connector", "cohort")
        .agg(*[F.count_if(offset == k).alias(f"k{k}") for k in range(horizons + 1)])
    )
    observable = [
        F.when(F.col("cohort") + k <= F.lit(last_idx), F.col(f"k{k}").cast("long")).alias(f"retained_{k}")
        for k in range(1, horizons + 1)
    ]
    return counts.select(
        "connector", month_of_index(F.col("cohort")).alias("cohort"), F.col("k0").cast("long").alias("cohort_size"), *observable
    )


def version_upgrade_lag(rows: DataFrame) -> DataFrame:
    """How fast projects take up each driver version.

    Per (driver ``d``, version ``dv``): ``first_seen``, the version's first
    handshake from any project; ``projects`` that ever used it; how many of
    them first used it within 30 and within 90 days of ``first_seen``, NULL
    while the rows don't reach that far yet; and the mean and largest lag in
    UTC calendar days.

    Rows are first reduced to each project's first use of a version.  The
    version's first sighting is a separate aggregation with one row per
    version, joined back, so a version used by most projects is never
    gathered into one window partition.
    """
    firsts = (
        rows.where(F.col("gid").isNotNull() & F.col("d").isNotNull() & F.col("dv").isNotNull() & F.col("ts").isNotNull())
        .groupBy("d", "dv", "gid")
        .agg(F.min("ts").alias("first_use"), F.max("ts").alias("last_use"))
    )
    versions = firsts.groupBy("d", "dv").agg(F.min("first_use").alias("first_seen"), F.max("last_use").alias("last_use"))
    # One row per version, so the last day of all is a window over a small table.
    observed = F.datediff(F.to_date(F.max("last_use").over(Window.partitionBy())), F.to_date("first_seen"))
    versions = versions.select("d", "dv", "first_seen", observed.alias("observed"))
    lag = F.datediff(F.to_date("first_use"), F.to_date("first_seen"))
    return (
        firsts.join(versions, ["d", "dv"])
        .withColumn("lag", lag)
        .groupBy("d", "dv", "first_seen", "observed")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.count_if(F.col("lag") <= 30).alias("within_30_days"),
            F.count_if(F.col("lag") <= 90).alias("within_90_days"),
            F.avg("lag").cast("double").alias("mean_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .withColumns({f"within_{n}_days": F.when(F.col("observed") >= n, F.col(f"within_{n}_days")) for n in (30, 90)})
        .drop("observed")
    )


def connector_overlap(used: DataFrame) -> DataFrame:
    """Per month, projects that use two or more connectors, by combination.

    ``used`` holds one row per (connector, gid, ts) use.  Each project's
    connectors in a month form a sorted set (at most one entry per
    connector), and ``connectors`` is that set joined with ``+``.
    """
    per_project = (
        used.where(F.col("gid").isNotNull() & F.col("connector").isNotNull() & F.col("ts").isNotNull())
        .groupBy("gid", F.trunc("ts", "month").alias("period"))
        .agg(F.array_sort(F.collect_set("connector")).alias("set"))
    )
    return (
        per_project.where(F.size("set") >= 2)
        .groupBy("period", F.array_join("set", "+").alias("connectors"))
        .agg(F.count(F.lit(1)).alias("projects"))
    )
