"""Data-quality and summary jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from connscope import schemas, vocab
from connscope.functions.apps import driver_family, in_names
from connscope.functions.calendar import add_months, to_date, week_start
from connscope.operators import quality
from connscope.operators.enrich import enrich_platform as enrich
from connscope.operators.enrich import platform_errors as errors
from connscope.operators.sessions import sessions
from connscope.plans import defaults
from connscope.session import fresh_dir
from connscope.sinks import Store, publish, read_published
from connscope.sources import read_batches, read_billing, read_handshakes, read_projects, table_path

FLAT = list(schemas.FLAT_COLUMNS)
DRIVER, PLATFORM, APP = "entries__raw__driver__name", "entries__raw__platform", "entries__raw__application__name"


def _hs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_handshakes(spark, table_path(data_dir, "handshakes"))


def enrich_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every handshake with its platform text parsed (monthly profile)."""
    return enrich(_hs(spark, data_dir), "monthly", d=DRIVER, p=PLATFORM)


def platform_errors(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish, and return, the handshakes whose platform text fails to parse."""
    target = target or fresh_dir(spark, "platform_errors")
    publish(errors(_hs(spark, data_dir), "monthly", d=DRIVER, p=PLATFORM), target, skip_empty=False)
    return read_published(spark, target).select(*FLAT, "reason")


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw project id text, its canonical form and row count."""
    return quality.normalize_ids(_hs(spark, data_dir))


def unknown_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver names outside the known allow-list."""
    return quality.unknown_drivers(_hs(spark, data_dir))


def validate_handshakes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split handshakes into clean rows and quarantined rows with reasons.

    The parts are tables ``clean`` and ``quarantine`` of a store under ``root``,
    replaced in one step.  Each is written by a pass of its own, since one pass
    into two folders would have to sort all rows.  Returns the quarantined rows.
    """
    root = root or fresh_dir(spark, "validated")
    store, rows, reason = Store(root), _hs(spark, data_dir), quality.quarantine_reason()
    clean = store.write(rows.where(reason.isNull()), "clean")
    store.commit(spark, clean | store.write(rows.withColumn("reason", reason).where(F.col("reason").isNotNull()), "quarantine"))
    return read_validated(spark, root, "quarantine")


def read_validated(spark: SparkSession, root: str, status: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` part of the published validation tables."""
    reason = [StructField("reason", StringType())] if status == "quarantine" else []
    return Store(root).read(spark, status, StructType(schemas.HANDSHAKES.fields + reason)).select(*FLAT, *(f.name for f in reason))


def dedupe_handshakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated handshakes collapsed into one row with their number of copies."""
    return quality.copies(_hs(spark, data_dir), FLAT)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: on-time, late and early rows and the worst lateness."""
    return quality.late_arrivals(_hs(spark, data_dir))


def late_rows_lost(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                   last_month=defaults.HISTORY_LAST_MONTH) -> DataFrame:
    """Per event month, rows the monthly reports lose to late loading."""
    first = to_date(first_month)
    return quality.late_rows_lost(_hs(spark, data_dir), add_months(first, 0), add_months(to_date(last_month), 1))


def orphan_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ids seen in handshakes but missing from the projects table."""
    return quality.orphan_projects(_hs(spark, data_dir), read_projects(spark, table_path(data_dir, "projects")))


def project_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime summary per project."""
    return quality.first_last_seen(_hs(spark, data_dir), read_projects(spark, table_path(data_dir, "projects")))


def latest_driver_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recently seen driver version per project and driver."""
    return quality.latest_driver_version(_hs(spark, data_dir))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shape checks of the nested handshake documents."""
    return quality.batch_quality(read_batches(spark, table_path(data_dir, "handshake_batches")))


def billing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly checks of the billing lines."""
    return quality.billing_checks(read_billing(spark, table_path(data_dir, "billing")))


def connection_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of handshakes per project, driver and application."""
    rows = quality.with_valid_gid(_hs(spark, data_dir)).select(
        "gid", F.col(DRIVER).alias("d"), F.col(APP).alias("a"), F.col("rt").alias("ts")
    )
    return sessions(rows, ["gid", "d", "a"], "ts", gap_minutes).select(
        "gid", "d", "a", "session_start", "session_end", "handshakes"
    )


def approx_weekly_active_projects(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active projects per week and driver family (HyperLogLog++)."""
    rows = quality.with_valid_gid(_hs(spark, data_dir)).where(in_names(F.col(DRIVER), vocab.MONTHLY_DRIVERS))
    return rows.groupBy(week_start(F.col("rt")).alias("week"), driver_family(F.col(DRIVER)).alias("family")).agg(
        F.approx_count_distinct("gid", rsd).cast("double").alias("projects_estimate")
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail load lateness per event month."""
    rows = _hs(spark, data_dir).withColumn("lag", quality.lag_days())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy(F.trunc("rt", "month").alias("period")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "period", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def app_name_variant_groups(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Application names grouped with their spelling variants."""
    from connscope.operators.variants import variant_groups

    return variant_groups(_hs(spark, data_dir).select(F.col(APP).alias("name")), min_length)
