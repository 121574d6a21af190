"""Monthly usage: the flagship configuration report and the history built from it.

``monthly_usage`` keeps one month of customer-application handshakes
(event time in the month, loaded no later than the first day of the next
month), groups them into distinct client configurations per project and
parses the platform text.  ``monthly_history`` produces the same rows for
a run of months in a single pass: the load-date bound is evaluated per row
against the row's own month, so the result equals the union of the
month-by-month runs without scanning the table once per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from connscope import schemas, vocab
from connscope.functions.calendar import add_months, last_complete_months, to_date, ts_literal
from connscope.functions.ids import normalized_gid
from connscope.operators import filters
from connscope.operators.enrich import enrich_platform
from connscope.operators.rollups import monthly_groups, with_month_parts
from connscope.plans import defaults
from connscope.session import fresh_dir
from connscope.sinks import Store, publish, read_published
from connscope.sources import canonical_from_flat, read_handshakes, table_path


def test_client_signature(mode: str = "or") -> Column:
    """Rows of a known test client: a Java driver, a 018/019 version, a 3T OS version.

    ``mode='and'`` needs the version to start with both prefixes, which no
    text does, so it matches nothing; ``mode='or'`` is the corrected form.
    NULL fields never match.
    """
    dv = F.col("dv")
    if mode == "and":
        version = dv.startswith("018") & dv.startswith("019")
    else:
        version = dv.startswith("018") | dv.startswith("019")
    sig = F.col("d").contains("java") & version & F.col("osv").startswith("3T")
    return F.coalesce(sig, F.lit(False))


def filtered_month_rows(handshakes: DataFrame, start: date, end: date, names=vocab.MONTHLY_DRIVERS) -> DataFrame:
    """Canonical rows of the period that pass the time, load-date, driver and application filters."""
    rows = filters.month_window(canonical_from_flat(handshakes), start, end)
    return filters.customer_apps(filters.drivers(rows, names))


def _configurations(rows: DataFrame, exclude_signature: str | None) -> DataFrame:
    if exclude_signature:
        # A set difference followed by grouping equals filtering before grouping.
        rows = rows.where(~test_client_signature(exclude_signature))
    rows = rows.withColumn("gid", normalized_gid(F.col("gid")))
    return enrich_platform(monthly_groups(rows), "monthly").select(*schemas.MONTHLY_COLUMNS)


def monthly_usage_frame(
    handshakes: DataFrame,
    start: date,
    end: date,
    names=vocab.MONTHLY_DRIVERS,
    exclude_signature: str | None = None,
) -> DataFrame:
    """Monthly configurations over flat ``handshakes`` for ``[start, end)``.

    ``exclude_signature`` ('and' or 'or') removes the test-client rows first;
    the default keeps them all, as the 'and' form would.
    """
    return _configurations(filtered_month_rows(handshakes, start, end, names), exclude_signature)


def monthly_usage(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    as_of=defaults.AS_OF,
    exclude_signature: str | None = None,
) -> DataFrame:
    """Monthly distinct client configurations of customer applications per project.

    Defaults to the last complete month before ``as_of``.
    """
    if start is None or end is None:
        start, end = last_complete_months(as_of, 1)
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    return monthly_usage_frame(hs, to_date(start), to_date(end), exclude_signature=exclude_signature)


def history_rows(handshakes: DataFrame, first_month, last_month, names=vocab.MONTHLY_DRIVERS) -> DataFrame:
    """Canonical rows from ``first_month`` to ``last_month`` that pass the filters of their own month."""
    start = add_months(to_date(first_month), 0)
    end = add_months(to_date(last_month), 1)
    rows = canonical_from_flat(handshakes)
    rows = filters.time_range(rows, start, end)
    # Coarse bound on the load date first: it prunes files and row groups.
    rows = filters.processed_range(rows, start, end)
    own_month = F.trunc("ts", "month")
    rows = rows.where(
        (F.col("processed_date") >= F.date_format(own_month, "yyyy-MM-dd"))
        & (F.col("processed_date") <= F.date_format(F.add_months(own_month, 1), "yyyy-MM-dd"))
    )
    return filters.customer_apps(filters.drivers(rows, names))


def monthly_history_frame(
    handshakes: DataFrame,
    first_month,
    last_month,
    names=vocab.MONTHLY_DRIVERS,
    exclude_signature: str | None = None,
) -> DataFrame:
    """Union of ``monthly_usage`` for every month from ``first_month`` to ``last_month``, in one pass."""
    return _configurations(history_rows(handshakes, first_month, last_month, names), exclude_signature)


def monthly_history(
    spark: SparkSession,
    data_dir: str,
    first_month=defaults.HISTORY_FIRST_MONTH,
    last_month=defaults.HISTORY_LAST_MONTH,
) -> DataFrame:
    """The monthly history: monthly usage for each month of the range."""
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    return monthly_history_frame(hs, first_month, last_month)


def monthly_projects(spark: SparkSession, data_dir: str, first_month, last_month, *columns: str) -> DataFrame:
    """``y``, ``m``, ``gid`` and the named columns of the history's handshakes, repeats included.

    Reports that count distinct projects drop repeats themselves, so they
    needn't group the rows into whole configurations first.
    """
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    rows = with_month_parts(history_rows(hs, first_month, last_month))
    return rows.select("y", "m", normalized_gid(F.col("gid")).alias("gid"), *columns)


def trends_frame(history: DataFrame, start) -> DataFrame:
    """Distinct active projects per driver family and month, over history rows
    with ``ts >= start - 6 months`` (no upper bound, so normally seven months).

    NULL ids count only for ``ts``, so a family can report 0 projects.
    """
    from connscope.functions.apps import driver_family

    since = add_months(to_date(start), -6)
    rows = history.where(F.col("ts") >= ts_literal(since)).withColumn("family", driver_family(F.col("d")))
    return (
        rows.groupBy("y", "m", "family")
        .agg(F.countDistinct("gid").alias("gid_count"), F.min("ts").alias("ts"))
        .select(
            F.col("m").cast("int").alias("m"),
            F.col("y").cast("int").alias("y"),
            F.col("family").alias("d"),
            "gid_count",
            "ts",
        )
    )


def monthly_trends(spark: SparkSession, data_dir: str, start=date(2024, 8, 1), target: str | None = None) -> DataFrame:
    """Trends over the seven stored months that end with ``start``'s month.

    Replaces the table at ``target`` (a new folder by default) and returns it read back.
    """
    s = to_date(start)
    history = monthly_history(spark, data_dir, add_months(s, -6), s)
    target = target or fresh_dir(spark, "drivers_monthly_trends")
    publish(trends_frame(history, s), target, skip_empty=False)
    return read_published(spark, target)


def except_clients(spark: SparkSession, data_dir: str, start=None, end=None, as_of=defaults.AS_OF) -> DataFrame:
    """A month's filtered handshakes minus the test-client rows, as a distinct set.

    Uses the corrected 'or' signature.  The output keeps the warehouse
    columns unchanged (ids not normalised); repeats collapse.
    """
    if start is None or end is None:
        start, end = last_complete_months(as_of, 1)
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    rows = filtered_month_rows(hs, to_date(start), to_date(end))
    kept = rows.where(~test_client_signature("or"))
    # Distinct via aggregation on all columns: partial aggregation removes
    # repeats map-side before the shuffle.
    return kept.select(
        F.col("ts").alias("rt"),
        F.col("gid").alias("gid__oid"),
        F.col("sv").alias("mv"),
        "processed_date",
        F.col("d").alias("entries__raw__driver__name"),
        F.col("dv").alias("entries__raw__driver__version"),
        F.col("os").alias("entries__raw__os__name"),
        F.col("osa").alias("entries__raw__os__architecture"),
        F.col("osv").alias("entries__raw__os__version"),
        F.col("a").alias("entries__raw__application__name"),
        F.col("p").alias("entries__raw__platform"),
    ).distinct()


# ---------------------------------------------------------------------------
# Publishing: the history table (partitioned by year and month), the
# latest-month table and the trends table.

HISTORY, LATEST, TRENDS = "drivers_monthly", "drivers_latest_month", "drivers_monthly_trends_new"
MONTH_PARTITIONS = ["y", "m"]


class MonthlyTables:
    """The monthly history, latest-month and trends tables, which change in one step."""

    schema = schemas.result_schema(schemas.MONTHLY_COLUMNS)
    trends_schema = StructType([
        StructField("m", IntegerType()), StructField("y", IntegerType()), StructField("d", StringType()),
        StructField("gid_count", LongType()), StructField("ts", TimestampType()),
    ])

    def __init__(self, root: str):
        self.store = Store(root)

    def read_history(self, spark: SparkSession) -> DataFrame | None:
        """The history, or None before the first month with rows."""
        return self.store.read(spark, HISTORY, self.schema) if self.store.holds(spark, HISTORY) else None

    def read_latest(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, LATEST, self.schema)

    def read_trends(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, TRENDS, self.trends_schema)


def write_months(usage: DataFrame, tables: MonthlyTables, latest_month, trends_start) -> dict:
    """Write the months that ``usage`` holds, the latest-month table sorted by driver, and the trends
    over the history as it will be.  Nobody sees them before the returned parts are committed."""
    spark, store = usage.sparkSession, tables.store
    months = store.write(usage, HISTORY, MONTH_PARTITIONS)
    lm = to_date(latest_month)
    latest = usage.where((F.col("y") == lm.year) & (F.col("m") == lm.month))
    # Ranges over more than the driver spread a dominant one over several files.
    latest = latest.repartitionByRange("d", "gid", "dv", "p").sortWithinPartitions("d")
    history = store.read(spark, HISTORY, tables.schema, store.parts(spark) | months)
    return months | store.write(latest, LATEST) | store.write(trends_frame(history, trends_start), TRENDS)


def publish_months(usage: DataFrame, tables: MonthlyTables, latest_month, trends_start) -> bool:
    """Replace the months ``usage`` holds in the history, the whole latest-month table
    and the trends, in one step.

    An empty ``usage`` changes nothing.  Returns whether anything was published.
    """
    usage = usage.persist()
    try:
        if usage.isEmpty():
            return False
        tables.store.commit(usage.sparkSession, write_months(usage, tables, latest_month, trends_start))
        return True
    finally:
        usage.unpersist()


def refresh_month(spark: SparkSession, data_dir: str, tables: MonthlyTables, month, handshakes: DataFrame | None = None) -> bool:
    """Monthly entry point for one month: publish its usage, then rebuild the trends.

    Rerunning a month replaces it, never duplicating it.  ``handshakes``, flat
    rows from anywhere, take the place of the folder's table.
    """
    start = add_months(to_date(month), 0)
    hs = read_handshakes(spark, table_path(data_dir, "handshakes")) if handshakes is None else handshakes
    return publish_months(monthly_usage_frame(hs, start, add_months(start, 1)), tables, start, start)


def backfill_months(spark: SparkSession, data_dir: str, tables: MonthlyTables, first_month, last_month) -> bool:
    """Rebuild the history for a range of months in one pass.

    Each month's partition is replaced, so a rerun after a stop (from the
    first unfinished month or from the start) leaves every month once.  The
    latest-month table ends with the last month and the trends start there.
    """
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    last = add_months(to_date(last_month), 0)
    return publish_months(monthly_history_frame(hs, first_month, last), tables, last, last)
