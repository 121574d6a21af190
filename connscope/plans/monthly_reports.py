"""Reports on customer-application usage over the months: most from the monthly
history of configurations, and the version upgrade lag from the handshakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import driver_family, in_names, is_internal_app
from connscope.functions.calendar import add_months, to_date
from connscope.functions.ids import normalized_gid
from connscope.operators import adoption, filters, support
from connscope.operators import history as hist
from connscope.operators.enrich import enrich_platform
from connscope.operators.rollups import with_month_parts
from connscope.plans import defaults
from connscope.plans.monthly import monthly_history, monthly_projects
from connscope.sources import canonical_from_batches, canonical_from_flat, read_batches, read_driver_support, read_handshakes, table_path


def _h(spark, data_dir, first, last) -> DataFrame:
    return monthly_history(spark, data_dir, first, last)


def _platforms(spark, data_dir, first, last) -> DataFrame:
    """Each month's projects with the fields of their platform texts, every text parsed once a project."""
    return enrich_platform(monthly_projects(spark, data_dir, first, last, "d", "p").distinct(), "monthly")


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumns({"y": F.col("y").cast("int"), "m": F.col("m").cast("int")})


def monthly_active_projects(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Active customer projects, configurations and driver names per month."""
    out = hist.active_projects(_h(spark, data_dir, first_month, last_month))
    return _ym(out).select("y", "m", "active_projects", "configurations", "drivers")


def driver_version_adoption(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Share of each driver's monthly projects running each driver version."""
    return _ym(hist.driver_version_adoption(monthly_projects(spark, data_dir, first_month, last_month, "d", "dv")))


def language_version_monthly(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                             last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Distinct projects per driver family and language runtime version per month."""
    return _ym(hist.language_versions(_platforms(spark, data_dir, first_month, last_month)))


def framework_usage_monthly(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Distinct projects per driver and application framework per month."""
    return _ym(hist.framework_usage(_platforms(spark, data_dir, first_month, last_month)))


def os_distribution_monthly(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Distinct projects per client OS and architecture per month."""
    return _ym(hist.os_distribution(_h(spark, data_dir, first_month, last_month)))


def server_driver_matrix(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                         last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Distinct projects per driver family and server version per month."""
    return _ym(hist.server_driver_matrix(monthly_projects(spark, data_dir, first_month, last_month, "d", "sv")))


def project_churn_monthly(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                          last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Monthly new, returning, retained and churned customer projects."""
    return hist.churn(monthly_projects(spark, data_dir, first_month, last_month), first_month, last_month)


def retention_cohorts(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                      last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Cohort retention matrix over the monthly history."""
    return hist.retention_cohorts(monthly_projects(spark, data_dir, first_month, last_month), last_month)


def driver_upgrade_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and version of the product's drivers: when it first appeared
    among customer applications and how many days projects took to start using it."""
    rows = canonical_from_flat(read_handshakes(spark, table_path(data_dir, "handshakes")))
    rows = filters.customer_apps(filters.drivers(rows)).withColumn("gid", normalized_gid(F.col("gid")))
    return adoption.version_upgrade_lag(rows)


def project_driver_switches(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Customer projects that move from one driver family to another between
    consecutive active months, with the families dropped and taken up."""
    return hist.driver_family_switches(monthly_projects(spark, data_dir, first_month, last_month, "d"))


def os_version_drift(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                     last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """How spread out client OS versions are per OS name and month, and how
    much of the OS's projects its most common version holds."""
    return _ym(hist.os_version_spread(monthly_projects(spark, data_dir, first_month, last_month, "os", "osv")))


def driver_version_currency(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                            last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """How current each driver's installed base is: per month, the share of
    its customer projects on the newest version seen so far."""
    return hist.driver_version_currency(monthly_projects(spark, data_dir, first_month, last_month, "d", "dv"))


def server_driver_lag(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                      last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Per month, in total and per driver: customer projects with a driver older than
    the newest release that supports the server they connect to."""
    releases = read_driver_support(spark, table_path(data_dir, "driver_support"))
    return _ym(support.driver_lag(monthly_projects(spark, data_dir, first_month, last_month, "d", "dv", "sv"), releases))


def daily_monthly_reconciliation(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                                 last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Per month and driver family: customer projects that the nested documents, the flat handshakes or both know of.

    The rows are those of the external daily tables and of the monthly history,
    for the drivers that both cover.  Each source marks its projects, so one
    aggregation compares them without a join.
    """
    docs = filters.time_range(read_batches(spark, table_path(data_dir, "handshake_batches")), to_date(first_month), add_months(to_date(last_month), 1), col="rt")
    daily = canonical_from_batches(docs).where(in_names(F.col("d"), vocab.DAILY_DRIVERS) & ~is_internal_app(F.col("a")))
    daily = with_month_parts(daily).select("y", "m", normalized_gid(F.col("gid")).alias("gid"), "d", F.lit(True).alias("is_daily"))
    monthly = monthly_projects(spark, data_dir, first_month, last_month, "d").where(in_names(F.col("d"), vocab.DAILY_DRIVERS))
    both = daily.unionByName(monthly.withColumn("is_daily", F.lit(False))).where(F.col("gid").isNotNull())
    seen = both.groupBy("y", "m", driver_family(F.col("d")).alias("family"), "gid").agg(
        F.bool_or("is_daily").alias("daily"), F.bool_or(~F.col("is_daily")).alias("monthly")
    )
    return _ym(seen.groupBy("y", "m", "family").agg(
        F.count_if(F.col("daily") & F.col("monthly")).alias("in_both"),
        F.count_if(~F.col("monthly")).alias("daily_only"),
        F.count_if(~F.col("daily")).alias("monthly_only"),
    ))
