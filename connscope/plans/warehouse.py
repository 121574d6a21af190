"""The warehouse: stored handshakes by load date, brought up to date, purged and closed month by month."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from connscope import schemas
from connscope.functions.apps import is_internal_app
from connscope.functions.calendar import last_complete_months, to_date, ts_literal
from connscope.plans import connectors, monthly, tools
from connscope.session import fresh_dir, shared_dir
from connscope.sinks import DOOMED, Store, append_batch, read_appended
from connscope.sources import read_handshakes, table_path

HANDSHAKES, LOAD_DATE = "handshakes", ["processed_date"]
LOG = StructType([StructField("run", IntegerType()), StructField("as_of", DateType()), StructField("table_name", StringType()), StructField("rows", LongType())])


def read_warehouse(spark: SparkSession, store: Store) -> DataFrame:
    return store.read(spark, HANDSHAKES, schemas.HANDSHAKES)


def ingest_handshakes(spark: SparkSession, data_dir: str, target: str | None = None, source: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Load flat handshake files into the warehouse table partitioned by load date.

    Reading uses the declared schema; loading a load date again replaces its
    partition.  Returns the warehouse table read back.
    """
    store = Store(target or fresh_dir(spark, "warehouse"))
    store.replace(read_handshakes(spark, source or table_path(data_dir, "handshakes"), fmt), HANDSHAKES, LOAD_DATE)
    return read_warehouse(spark, store)


def load_new_dates(spark: SparkSession, handshakes: DataFrame, store: Store, as_of) -> None:
    """Add the load dates before ``as_of`` that the warehouse doesn't hold yet.

    A load date's handshakes arrive together, so one that is stored is complete.
    """
    stored = [unquote(part.split("=", 1)[1]) for name, part in store.parts(spark) if name == HANDSHAKES]
    new = (F.col("processed_date") < to_date(as_of).isoformat()) & ~F.col("processed_date").isin(stored)
    store.replace(handshakes.where(new), HANDSHAKES, LOAD_DATE)


# ---------------------------------------------------------------------------
# Deleting rows: only the partitions that hold some are written again.


def _where(condition: Column) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.withColumn(DOOMED, condition)


def _purge(spark: SparkSession, data_dir: str, target: str | None, condition: Column) -> DataFrame:
    store = Store(target or fresh_dir(spark, "warehouse"))
    if not store.holds(spark, HANDSHAKES):
        store.replace(read_handshakes(spark, table_path(data_dir, "handshakes")), HANDSHAKES, LOAD_DATE)
    store.commit(spark, store.delete(spark, HANDSHAKES, schemas.HANDSHAKES, LOAD_DATE, _where(condition))[0])
    return read_warehouse(spark, store)


def _in_range(start, end) -> Column:
    return (F.col("rt") >= ts_literal(to_date(start))) & (F.col("rt") < ts_literal(to_date(end)))


def delete_range(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-04-01", target: str | None = None) -> DataFrame:
    """Remove the handshakes of ``[start, end)`` from the warehouse at ``target``, and return what is left.

    A warehouse without handshakes gets those of the folder first.
    """
    return _purge(spark, data_dir, target, _in_range(start, end))


def delete_external_range(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-04-01",
                          target: str | None = None) -> DataFrame:
    """``delete_range`` for customer applications only; rows of vendor-internal tools stay."""
    return _purge(spark, data_dir, target, _in_range(start, end) & ~is_internal_app(F.col("entries__raw__application__name")))


#: Stored tables with an organisation's data: partition columns, and the column with a project's or its own id.
DAY, MONTH = ["year", "month", "day"], ["y", "m"]
ORGANISATION_TABLES = {
    "handshakes": (schemas.HANDSHAKES, LOAD_DATE, "gid__oid", None),
    "handshake_batches": (schemas.HANDSHAKE_BATCHES, [], "gid", None),
    "projects": (schemas.PROJECTS, [], "group_id.oid", "group_org_id.oid"),
    "billing": (schemas.BILLING, [], None, "org_id.oid"),
    "internal_daily": (schemas.result_schema(schemas.DAILY_INTERNAL_COLUMNS), DAY, "gid", None),
    "external_daily": (schemas.result_schema(schemas.DAILY_EXTERNAL_COLUMNS), DAY, "gid", None),
    "monthly_history": (schemas.result_schema(schemas.MONTHLY_COLUMNS), MONTH, "gid", None),
}


def _same_id(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def erase_organisation(spark: SparkSession, store: Store, organisation: str) -> DataFrame:
    """Erase an organisation's projects, handshakes and billing from every stored table, in one step.

    Ids match whatever their case and surrounding spaces.  A stop before the end
    changes nothing, so the request can simply be repeated; repeating one that
    is done removes nothing.  Returns each table's rows before and the rows erased.
    """
    shared_dir(spark)
    owner = F.lower(F.trim(F.lit(organisation)))
    projects = store.read(spark, "projects", schemas.PROJECTS).where(_same_id("group_org_id.oid") == owner)
    # Computed once: each table is joined to them twice, to find its partitions and to write them.
    owned = projects.select(_same_id("group_id.oid").alias("__owned")).where(F.col("__owned").isNotNull()).distinct().checkpoint()
    changes, report = {}, []
    for name, (schema, partition_by, project, org) in ORGANISATION_TABLES.items():

        def mark(rows: DataFrame) -> DataFrame:
            own = F.lit(False) if org is None else F.coalesce(_same_id(org) == owner, F.lit(False))
            if project is None:
                return rows.withColumn(DOOMED, own)
            return rows.join(owned, _same_id(project) == F.col("__owned"), "left").withColumn(DOOMED, own | F.col("__owned").isNotNull())

        before = store.read(spark, name, schema).count()
        parts, erased = store.delete(spark, name, schema, partition_by, mark)
        changes |= parts
        report.append((name, before, erased))
    store.commit(spark, changes)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint")


# ---------------------------------------------------------------------------
# The month-end run.


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each run and published table."""
    return read_appended(spark, f"{root.rstrip('/')}/log", "runs", LOG)


def monthly_close(spark: SparkSession, data_dir: str, root: str, as_of) -> DataFrame:
    """Bring the warehouse up to ``as_of`` and publish every monthly table and report from it.

    The tables are those of the last complete month.  Each has a row in the run
    log, to which a run only adds.  A run that was stopped can start again:
    what it had published is replaced by the same rows, and it logs once.
    Returns the log.
    """
    root, as_of = root.rstrip("/"), to_date(as_of)
    warehouse = Store(f"{root}/warehouse")
    load_new_dates(spark, read_handshakes(spark, table_path(data_dir, "handshakes")), warehouse, as_of)
    rows = read_warehouse(spark, warehouse)
    published = monthly.MonthlyTables(f"{root}/monthly")
    monthly.refresh_month(spark, data_dir, published, last_complete_months(as_of)[0], rows)
    reports = connectors.refresh_connector_tables(spark, data_dir, f"{root}/connectors", as_of, rows)
    tools.refresh_tool_tables(spark, data_dir, f"{root}/tools", as_of, rows)
    counts = [(r["table_name"], r["rows"]) for r in reports.collect()]
    for name, schema in ((monthly.HISTORY, published.schema), (monthly.LATEST, published.schema), (monthly.TRENDS, published.trends_schema)):
        counts.append((name, published.store.read(spark, name, schema).count()))
    by_tool = {r["tool"]: r["count"] for r in tools.read_tool_tables(spark, f"{root}/tools").groupBy("tool").count().collect()}
    counts += [(name, by_tool.get(tool, 0)) for tool, name in tools.TOOL_TABLES.items()]
    run = (read_log(spark, root).agg(F.max("run")).first()[0] or 0) + 1
    append_batch({"runs": spark.createDataFrame([(run, as_of, *c) for c in sorted(counts)], LOG).coalesce(1)}, f"{root}/log", run - 1)
    return read_log(spark, root)
