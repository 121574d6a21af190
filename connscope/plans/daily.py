"""Daily configuration tables built from nested handshake documents.

Each list element of a document is one handshake.  Handshakes of allowed
drivers are grouped per day into distinct client configurations (twelve
keys including the application).  Groups whose application is a
vendor-internal tool form the internal table; the rest, with the
application dropped and merged, form the external table, enriched with the
parsed platform fields.  Both sides come from the same grouping, so they
partition it exactly.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope import schemas, vocab
from connscope.functions.calendar import to_date
from connscope.operators import filters
from connscope.operators.enrich import enrich_platform
from connscope.operators.rollups import collapse_apps, compact, daily_groups, split_internal
from connscope.plans import defaults
from connscope.session import fresh_dir
from connscope.sinks import Store, publish, read_published
from connscope.sources import canonical_from_batches, flatten_batches, read_batches, table_path

DAY_PARTITIONS = ["year", "month", "day"]


def daily_group_frame(batches: DataFrame, start, end, names=vocab.DAILY_DRIVERS, count_col: str | None = None) -> DataFrame:
    """Twelve-key daily groups of the documents with ``start <= rt < end``."""
    docs = filters.time_range(batches, start, end, col="rt")
    rows = filters.drivers(canonical_from_batches(docs), names)
    return daily_groups(rows, count_col)


def internal_frame(groups: DataFrame) -> DataFrame:
    return split_internal(groups)[0].select(*schemas.DAILY_INTERNAL_COLUMNS)


def external_frame(groups: DataFrame, count_col: str | None = None) -> DataFrame:
    merged = collapse_apps(split_internal(groups)[1], count_col)
    if count_col:
        return merged.select(*schemas.DAILY_KEYS, count_col, "ts")
    return enrich_platform(merged, "daily").select(*schemas.DAILY_EXTERNAL_COLUMNS)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(spark, table_path(data_dir, "handshake_batches"))


def _published(df: DataFrame, target: str) -> DataFrame:
    publish(df, target, skip_empty=False)
    return read_published(df.sparkSession, target)


def daily_internal(spark: SparkSession, data_dir: str, start=defaults.DAILY_START, end=defaults.DAILY_END,
                   target: str | None = None) -> DataFrame:
    """Daily distinct client configurations of vendor-internal tools per project.

    Publishes the table at ``target`` (a new folder by default) and returns it read back.
    """
    rows = internal_frame(daily_group_frame(_batches(spark, data_dir), start, end))
    return _published(rows, target or fresh_dir(spark, "internal_daily"))


def daily_external(spark: SparkSession, data_dir: str, start=defaults.DAILY_START, end=defaults.DAILY_END,
                   target: str | None = None) -> DataFrame:
    """Daily distinct client configurations of customer applications, enriched.

    Publishes the table at ``target`` (a new folder by default) and returns it read back.
    """
    rows = external_frame(daily_group_frame(_batches(spark, data_dir), start, end))
    return _published(rows, target or fresh_dir(spark, "external_daily"))


def daily_connection_count(spark: SparkSession, data_dir: str, start=defaults.DAILY_START,
                           end=defaults.DAILY_END) -> DataFrame:
    """External daily configurations with ``c``, the number of handshakes behind each."""
    groups = daily_group_frame(_batches(spark, data_dir), start, end, count_col="c")
    return external_frame(groups, count_col="c")


def flatten_batches_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert nested documents to flat warehouse rows and publish them.

    Returns the published flat table read back.
    """
    target = target or fresh_dir(spark, "flat_handshakes")
    publish(flatten_batches(_batches(spark, data_dir)), target, skip_empty=False)
    return read_published(spark, target, schemas.FLAT_FROM_BATCHES)


def compact_external(df: DataFrame) -> DataFrame:
    """Merge an external daily table whose days were appended more than once."""
    keys = list(schemas.DAILY_KEYS) + list(schemas.PLATFORM_FIELDS)
    return compact(df, keys).select(*schemas.DAILY_KEYS, *schemas.PLATFORM_FIELDS, "ts")


# ---------------------------------------------------------------------------
# Loading the daily tables: both change in one step, so a load can stop anywhere.


def day_folder(day: date) -> str:
    return f"year={day.year}/month={day.month}/day={day.day}"


class DailyTables:
    """The internal and external daily tables, kept by day in one store."""

    layouts = {
        "internal": schemas.result_schema(schemas.DAILY_INTERNAL_COLUMNS),
        "external": schemas.result_schema(schemas.DAILY_EXTERNAL_COLUMNS),
    }

    def __init__(self, root: str):
        self.store = Store(root)

    def read(self, spark: SparkSession, which: str) -> DataFrame | None:
        """The ``internal`` or ``external`` table; None before the first load."""
        parts = self.store.parts(spark)
        return self.store.read(spark, f"{which}_daily", self.layouts[which], parts) if parts else None


def high_water_mark(spark: SparkSession, tables: DailyTables) -> datetime | None:
    """Newest ``ts`` stored in the external table, or None when it is empty.

    The day partitions are taken from ``ts``, so only the newest day with rows is read.
    """
    days = {at: load for at, load in tables.store.parts(spark).items() if at[0] == "external_daily"}
    if not days:
        return None
    newest = max(days, key=lambda at: [int(n.split("=")[1]) for n in at[1].split("/")])
    return tables.store.read(spark, "external_daily", tables.layouts["external"], {newest: days[newest]}).agg(F.max("ts")).first()[0]


def pending_days(spark: SparkSession, tables: DailyTables, as_of, initial_start) -> tuple[date, date]:
    """``[start, end)``: from the day after the high-water mark (or ``initial_start``)
    up to but excluding ``as_of``'s day."""
    mark = high_water_mark(spark, tables)
    return (mark.date() + timedelta(days=1) if mark else to_date(initial_start)), to_date(as_of)


def write_days(spark: SparkSession, data_dir: str, tables: DailyTables, start: date, end: date) -> dict:
    """Write both tables' rows of ``[start, end)``, which show once the returned parts are committed.

    Those name every day of the range, so that a day without rows is empty afterwards.
    """
    groups = daily_group_frame(_batches(spark, data_dir), start, end).persist()
    days = [day_folder(start + timedelta(days=k)) for k in range((end - start).days)]
    parts = {(f"{which}_daily", day): None for which in tables.layouts for day in days}
    try:
        for which, rows in (("internal", internal_frame(groups)), ("external", external_frame(groups))):
            parts |= tables.store.write(rows, f"{which}_daily", DAY_PARTITIONS)
    finally:
        groups.unpersist()
    return parts


def load_days(spark: SparkSession, data_dir: str, tables: DailyTables, start, end) -> None:
    """Compute both daily tables for ``[start, end)`` and replace exactly those days.

    A day without rows in the source is empty afterwards.
    """
    start, end = to_date(start), to_date(end)
    if start < end:
        tables.store.commit(spark, write_days(spark, data_dir, tables, start, end))


def incremental_load(spark: SparkSession, data_dir: str, tables: DailyTables, as_of, initial_start=defaults.DAILY_START) -> tuple[date, date]:
    """Resumable daily load of every pending day; a run with nothing pending changes nothing."""
    start, end = pending_days(spark, tables, as_of, initial_start)
    load_days(spark, data_dir, tables, start, end)
    return start, end


def backfill(spark: SparkSession, data_dir: str, tables: DailyTables, start, end) -> None:
    """Recompute an explicit range of days and replace them in both tables."""
    load_days(spark, data_dir, tables, start, end)
