"""Connector reports: Spark, Kafka and BI connector use, and their publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import connector_tags, in_names
from connscope.functions.calendar import last_complete_months, recent_weeks_start
from connscope.operators import adoption, clusters, filters
from connscope.plans import defaults
from connscope.session import fresh_dir, shared_dir
from connscope.sinks import publish, row_count
from connscope.sources import canonical_from_flat, read_cluster_history, read_handshakes, table_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_from_flat(read_handshakes(spark, table_path(data_dir, "handshakes")))


def new_vs_existing_report(spark: SparkSession, data_dir: str, names, as_of=defaults.AS_OF, months: int = 6,
                           rows: DataFrame | None = None) -> DataFrame:
    start, end = last_complete_months(as_of, months)
    rows = filters.drivers(_rows(spark, data_dir) if rows is None else rows, names)
    return adoption.new_vs_existing(rows, start, end)


def spark_new_vs_existing(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """New versus existing Spark-connector projects in each of the last six complete months."""
    return new_vs_existing_report(spark, data_dir, vocab.SPARK, as_of, rows=rows)


def kafka_new_vs_existing(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """New versus existing Kafka-connector projects in each of the last six complete months."""
    return new_vs_existing_report(spark, data_dir, vocab.KAFKA, as_of, rows=rows)


def weekly_report(spark: SparkSession, data_dir: str, names=None, apps=None, as_of=defaults.AS_OF,
                  rows: DataFrame | None = None) -> DataFrame:
    """Distinct projects per week for eight full weeks and the current one (no upper bound)."""
    rows = _rows(spark, data_dir) if rows is None else rows
    if names is not None:
        rows = rows.where(in_names(F.col("d"), names))
    if apps is not None:
        rows = rows.where(in_names(F.col("a"), apps))
    return adoption.weekly_active(rows, recent_weeks_start(as_of))


def spark_weekly(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Weekly distinct projects using the Spark connector."""
    return weekly_report(spark, data_dir, names=vocab.SPARK, as_of=as_of, rows=rows)


def kafka_weekly(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Weekly distinct projects using the Kafka connector."""
    return weekly_report(spark, data_dir, names=vocab.KAFKA, as_of=as_of, rows=rows)


def bic_weekly(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Weekly distinct projects using the BI connector, found by application name."""
    return weekly_report(spark, data_dir, apps=vocab.BIC_APPS, as_of=as_of, rows=rows)


def bic_clusters(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Clusters with the BI connector enabled per week and instance size."""
    hist = read_cluster_history(spark, table_path(data_dir, "cluster_history"))
    return adoption.clusters_with_bi_connector(hist, recent_weeks_start(as_of))


def bi_connector_toggles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cluster switched its BI connector on or off."""
    hist = read_cluster_history(spark, table_path(data_dir, "cluster_history"))
    return adoption.bi_connector_toggles(hist)


def cluster_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated periods of unchanged instance size and BI connector setting, from the daily snapshots."""
    return clusters.state_periods(read_cluster_history(spark, table_path(data_dir, "cluster_history")))


def kafka_sink_source_monthly(spark: SparkSession, data_dir: str, since=defaults.KAFKA_NAMES_SINCE,
                              rows: DataFrame | None = None) -> DataFrame:
    """Distinct projects per month for each Kafka connector name."""
    rows = filters.drivers(_rows(spark, data_dir) if rows is None else rows, vocab.KAFKA)
    rows = filters.processed_range(filters.time_range(rows, since), since)
    out = adoption.active_by_period(
        rows, [F.col("d").alias("driver_name"), F.year("ts").alias("year"), F.month("ts").alias("month")]
    )
    return out.select(
        F.col("groups_count").alias("count_groups"),
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
        "min_ts", "max_ts", "driver_name",
    ).orderBy("year", "month")


def connector_uses(rows: DataFrame) -> DataFrame:
    """One row per (connector, handshake)."""
    return rows.select("gid", "ts", F.explode(connector_tags(F.col("d"), F.col("a"))).alias("connector"))


def connector_retention(spark: SparkSession, data_dir: str, first_month=defaults.HISTORY_FIRST_MONTH,
                        last_month=defaults.HISTORY_LAST_MONTH, horizons: int = 3) -> DataFrame:
    """Of the projects that start using each connector in a month, how many still
    use it one, two and three months later."""
    uses = connector_uses(_rows(spark, data_dir))
    return adoption.connector_retention(uses, first_month, last_month, horizons)


def connector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, projects using more than one connector, by combination."""
    return adoption.connector_overlap(connector_uses(_rows(spark, data_dir)))


# Published table name -> report of (spark, data_dir, as_of, connector rows).
CONNECTOR_TABLES = (
    ("spark_monthly_new_vs_existing", lambda spark, data_dir, as_of, rows: spark_new_vs_existing(spark, data_dir, as_of, rows)),
    ("kafka_monthly_new_vs_existing", lambda spark, data_dir, as_of, rows: kafka_new_vs_existing(spark, data_dir, as_of, rows)),
    ("bic_active_clusters", lambda spark, data_dir, as_of, rows: bic_clusters(spark, data_dir, as_of)),
    ("bic_usage_weekly", lambda spark, data_dir, as_of, rows: bic_weekly(spark, data_dir, as_of, rows)),
    ("kafka_weekly", lambda spark, data_dir, as_of, rows: kafka_weekly(spark, data_dir, as_of, rows)),
    ("spark_weekly", lambda spark, data_dir, as_of, rows: spark_weekly(spark, data_dir, as_of, rows)),
    ("kafka_sink_source_monthly", lambda spark, data_dir, as_of, rows: kafka_sink_source_monthly(spark, data_dir, rows=rows)),
)


def refresh_connector_tables(spark: SparkSession, data_dir: str, root: str, as_of=defaults.AS_OF,
                             handshakes: DataFrame | None = None) -> DataFrame:
    """Publish the seven connector tables under ``root``.

    The handshakes are scanned once: the connector rows, a small share of
    all handshakes, are cut to a reliable checkpoint in the shared folder
    and every handshake-based table is computed from that slice.  Each
    table is swapped whole; an empty report leaves its table as it was; a
    failed write keeps the old copy and raises.  Returns one row per table
    with its row count afterwards.
    """
    shared_dir(spark)
    rows = _rows(spark, data_dir) if handshakes is None else canonical_from_flat(handshakes)
    connector_rows = (
        rows.where(F.size(connector_tags(F.col("d"), F.col("a"))) > 0)
        .select("ts", "d", "a", "gid", "processed_date")
        .checkpoint()
    )
    counts = []
    for name, report in CONNECTOR_TABLES:
        publish(report(spark, data_dir, as_of, connector_rows), f"{root.rstrip('/')}/{name}")
        counts.append((name, row_count(spark, f"{root.rstrip('/')}/{name}")))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def connectors_refresh(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, root: str | None = None) -> DataFrame:
    """Entry point publishing the connector report tables (into a new folder by default)."""
    return refresh_connector_tables(spark, data_dir, root or fresh_dir(spark, "connector_tables"), as_of)
