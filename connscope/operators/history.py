"""Reports over the monthly history (one row per configuration, project and month).

The history is already a rollup, so these are small aggregations; every
distinct count is exact.  Month-over-month logic works on one row per
(project, month), whose windows hold at most one row per month for a
project however much traffic it has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope.functions.apps import driver_family
from connscope.functions.calendar import add_months, month_index, month_of_index, month_range, to_date


def _month_index(y="y", m="m"):
    return F.col(y) * 12 + F.col(m) - 1


def active_projects(history: DataFrame) -> DataFrame:
    """Per (y, m): distinct projects, configuration rows and distinct driver names."""
    return history.groupBy("y", "m").agg(
        F.countDistinct("gid").alias("active_projects"),
        F.count(F.lit(1)).alias("configurations"),
        F.countDistinct("d").alias("drivers"),
    )


def driver_version_adoption(history: DataFrame) -> DataFrame:
    """Share of each driver's monthly projects that run each driver version.

    One pass: after reducing to distinct (month, driver, version, project),
    each project's smallest version marks it once per driver, so the
    driver's distinct projects are a sum of markers.  The windows run over
    one project's versions, then over one driver's version rows.
    """
    pairs = history.where(F.col("gid").isNotNull()).select("y", "m", "d", "dv", "gid").distinct()
    first = F.row_number().over(Window.partitionBy("y", "m", "d", "gid").orderBy(F.col("dv").asc_nulls_first())) == 1
    per_version = pairs.withColumn("first", first.cast("long")).groupBy("y", "m", "d", "dv").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("first").alias("firsts")
    )
    driver_projects = F.sum("firsts").over(Window.partitionBy("y", "m", "d"))
    return per_version.select(
        "y", "m", "d", "dv", "projects", driver_projects.cast("long").alias("driver_projects"),
    ).withColumn("share", (F.col("projects") / F.col("driver_projects")).cast("double"))


def language_versions(history: DataFrame) -> DataFrame:
    """Distinct projects per driver family and language version per month."""
    h = history.where(F.col("gid").isNotNull() & F.col("lver").isNotNull())
    return (
        h.withColumn("family", driver_family(F.col("d")))
        .groupBy("y", "m", "family", "lver")
        .agg(F.countDistinct("gid").alias("projects"))
    )


def framework_usage(history: DataFrame) -> DataFrame:
    """Distinct projects and framework versions per driver and framework per month."""
    h = history.where(F.col("gid").isNotNull() & F.col("fr").isNotNull())
    return h.groupBy("y", "m", "d", "fr").agg(
        F.countDistinct("gid").alias("projects"), F.countDistinct("fr_version").alias("versions")
    )


def os_distribution(history: DataFrame) -> DataFrame:
    """Distinct projects and configurations per OS name and architecture per month."""
    return history.groupBy("y", "m", "os", "osa").agg(
        F.countDistinct("gid").alias("projects"), F.count(F.lit(1)).alias("configurations")
    )


def os_version_spread(history: DataFrame) -> DataFrame:
    """Per OS name and month: distinct client OS ``versions``, ``projects``
    reporting a version, and the most common version (most projects; the
    smallest version on a tie) with its share of those projects.

    One pass over distinct (month, OS, version, project): each project's
    smallest version marks it once per OS, so an OS's distinct projects are a
    sum of markers, and the most common version is a minimum of one struct per
    version.  The window runs over one project's versions.
    """
    pairs = history.where(F.col("gid").isNotNull() & F.col("os").isNotNull() & F.col("osv").isNotNull()).select(
        "y", "m", "os", "osv", "gid"
    ).distinct()
    first = F.row_number().over(Window.partitionBy("y", "m", "os", "gid").orderBy("osv")) == 1
    per_version = pairs.withColumn("first", first.cast("long")).groupBy("y", "m", "os", "osv").agg(
        F.count(F.lit(1)).alias("p"), F.sum("first").alias("firsts")
    )
    per_os = per_version.groupBy("y", "m", "os").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct((-F.col("p")).alias("neg"), F.col("osv").alias("osv"))).alias("top"),
        F.sum("firsts").alias("projects"),
    )
    return per_os.select(
        "y", "m", "os", F.col("versions").cast("long").alias("versions"), F.col("projects").cast("long").alias("projects"),
        F.col("top.osv").alias("top_version"),
        (-F.col("top.neg") / F.col("projects")).cast("double").alias("top_version_share"),
    )


def server_driver_matrix(history: DataFrame) -> DataFrame:
    """Distinct projects per driver family and server version per month."""
    return (
        history.withColumn("family", driver_family(F.col("d")))
        .groupBy("y", "m", "family", "sv")
        .agg(F.countDistinct("gid").alias("projects"))
    )


def project_months(history: DataFrame) -> DataFrame:
    """Distinct (gid, month index) pairs of the history; NULL ids dropped."""
    return history.where(F.col("gid").isNotNull()).select("gid", _month_index().alias("mi")).distinct()


def driver_family_switches(history: DataFrame) -> DataFrame:
    """Projects that change driver family between two of their active months.

    For each project and each of its active months after its first, compared
    with its previous active month: ``from_families``, the families it no
    longer uses, and ``to_families``, the ones it newly uses, both sorted.
    A row is a switch only when both are non-empty.  A project-month's set
    holds at most one entry per driver family, and the window runs over
    one row per project and month.
    """
    h = history.where(F.col("gid").isNotNull() & F.col("d").isNotNull())
    sets = h.groupBy("gid", _month_index().alias("mi")).agg(
        F.array_sort(F.collect_set(driver_family(F.col("d")))).alias("families")
    )
    w = Window.partitionBy("gid").orderBy("mi")
    paired = sets.select(
        "gid", "mi", "families", F.lag("mi").over(w).alias("prev_mi"), F.lag("families").over(w).alias("prev")
    ).where(F.col("prev").isNotNull())
    changes = paired.select(
        "gid", "mi", "prev_mi",
        F.array_sort(F.array_except("prev", "families")).alias("from_families"),
        F.array_sort(F.array_except("families", "prev")).alias("to_families"),
    )
    return changes.where((F.size("from_families") > 0) & (F.size("to_families") > 0)).select(
        "gid",
        month_of_index(F.col("prev_mi")).alias("previous_period"),
        month_of_index(F.col("mi")).alias("period"),
        "from_families", "to_families",
    )


def version_key(dv: F.Column) -> F.Column:
    """A driver version as an integer array of its leading dotted digits
    ("4.11.1-rc0" gives [4, 11, 1]), compared element by element; NULL
    when the version does not start with a digit."""
    lead = F.regexp_extract(dv, r"^([0-9]+(\.[0-9]+)*)", 1)
    return F.when(lead != "", F.transform(F.split(lead, r"\."), lambda x: x.try_cast("long")))


def driver_version_currency(history: DataFrame) -> DataFrame:
    """Per driver and month: the newest version seen up to that month (by
    ``version_key``) and the share of the driver's projects running it.

    Projects count when they report a version that starts with a digit.  A
    project runs the newest version if its own highest one is that, so
    projects are first counted by their highest version; the running maximum
    is then a window over one row per driver, month and version.
    """
    keyed = history.where(F.col("gid").isNotNull() & F.col("d").isNotNull()).select(
        "d", _month_index().alias("mi"), "gid", version_key(F.col("dv")).alias("key")
    ).where(F.col("key").isNotNull()).distinct()
    highest = keyed.groupBy("d", "mi", "gid").agg(F.max("key").alias("key"))
    per_version = highest.groupBy("d", "mi", "key").agg(F.count(F.lit(1)).alias("projects"))
    newest = F.max("key").over(Window.partitionBy("d").orderBy("mi"))  # all versions of the month and of those before
    counts = per_version.withColumn("newest", newest).groupBy("d", "mi", "newest").agg(
        F.sum("projects").alias("projects"),
        F.sum(F.when(F.col("key") == F.col("newest"), F.col("projects")).otherwise(0)).alias("on_newest"),
    )
    return counts.select(
        "d", month_of_index(F.col("mi")).alias("period"),
        F.array_join(F.transform("newest", lambda x: x.cast("string")), ".").alias("newest_version"),
        F.col("projects").cast("long").alias("projects"), F.col("on_newest").cast("long").alias("on_newest"),
        (F.col("on_newest") / F.col("projects")).cast("double").alias("share"),
    )


def _month_spine(spark, first: date, last: date) -> DataFrame:
    # One row per reporting month: its size is set by the parameters, not the data.
    idx = [(month_index(m),) for m in month_range(first, last)]
    return spark.createDataFrame(idx, "mi int")


def churn(history: DataFrame, first_month, last_month) -> DataFrame:
    """Monthly new, returning, retained and churned projects.

    One row per month after the first: a project active this month is
    retained (also active last month), returning (active some earlier month
    but not last month) or new; churned counts last month's projects that
    are not active this month.  One pass: each (project, month) emits its
    status for that month and, when the project skips the next month, a
    churn event for it; one aggregation counts both.
    """
    first, last = to_date(first_month), to_date(last_month)
    pm = project_months(history)
    w = Window.partitionBy("gid").orderBy("mi")
    flagged = pm.select("mi", F.lag("mi").over(w).alias("prev"), F.lead("mi").over(w).alias("next"))
    prev, nxt = F.col("prev"), F.col("next")
    status = (
        F.when(prev.isNull(), "new").when(prev == F.col("mi") - 1, "retained").otherwise("returning")
    )
    churn_event = F.when(
        nxt.isNull() | (nxt != F.col("mi") + 1), F.struct((F.col("mi") + 1).alias("mi"), F.lit("churned").alias("kind"))
    )
    events = flagged.select(
        F.explode(F.array_compact(F.array(F.struct(F.col("mi"), status.alias("kind")), churn_event))).alias("e")
    ).select("e.mi", "e.kind")
    counts = events.groupBy("mi").agg(
        F.count_if(F.col("kind") != "churned").alias("active"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("new", "returning", "retained", "churned")],
    )
    spark = history.sparkSession
    spine = _month_spine(spark, add_months(first, 1), last)
    out = spine.join(counts, "mi", "left")
    return out.select(
        month_of_index(F.col("mi")).alias("period"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active", "new", "returning", "retained", "churned")],
    )


def retention_cohorts(history: DataFrame, last_month) -> DataFrame:
    """Cohort retention: of the projects first seen in a month, how many are
    active at each later offset up to ``last_month`` (zero counts included).

    One pass: counts per (cohort, offset) are gathered into one map per
    cohort, which holds at most one entry per month of the range, and the
    offsets are then generated from it.
    """
    last_idx = month_index(last_month)
    pm = project_months(history)
    with_cohort = pm.withColumn("cohort", F.min("mi").over(Window.partitionBy("gid")))
    retained = (
        with_cohort.select("cohort", (F.col("mi") - F.col("cohort")).alias("k"))
        .groupBy("cohort", "k")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_cohort = retained.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("by_k"))
    grid = per_cohort.select(
        "cohort", "by_k", F.explode(F.sequence(F.lit(0), F.lit(last_idx) - F.col("cohort"))).alias("month_offset")
    )
    return grid.select(
        month_of_index(F.col("cohort")).alias("cohort"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("by_k")[F.lit(0)].cast("long").alias("cohort_size"),
        F.coalesce(F.col("by_k")[F.col("month_offset")], F.lit(0)).cast("long").alias("retained"),
    )
