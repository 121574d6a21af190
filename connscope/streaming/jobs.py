"""Streaming jobs.

Each reads a table as a file stream with a declared schema, keeps its
checkpoint in a folder of its own, and merges every micro-batch into a
result table.  ``trigger(availableNow=True)`` drains what is there and
stops, which is how a scheduled run or a test uses them; the same queries
run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from connscope import schemas, vocab
from connscope.functions.apps import connector_tags, driver_family, in_names, is_internal_app
from connscope.functions.calendar import week_start
from connscope.functions.ids import is_object_id, normalized_gid
from connscope.operators.enrich import enrich_platform
from connscope.operators.rollups import with_day_parts
from connscope.session import fresh_dir, prepare
from connscope.sinks import Store, append_batch, read_appended
from connscope.sources import canonical_from_batches, flatten_batches, table_path
from connscope.streaming.merge import merge_into, stream_source_path

DAY = ["year", "month", "day"]
EXTERNAL_GROUPS = schemas.result_schema((*schemas.DAILY_KEYS, "ts"))


def _stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None, fmt: str = "parquet") -> DataFrame:
    """The files at ``path`` as a stream; without a limit a run takes all that is there in one batch."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.format(fmt).load(stream_source_path(spark, path))


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Documents appended to the warehouse as flat handshakes, exactly once.

QUARANTINE = StructType([*schemas.HANDSHAKE_BATCHES.fields, StructField("reason", StringType())])


def stream_append_into(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                       trigger: dict | None = None, fmt: str = "parquet"):
    """Append every document with a valid project id to the ``handshakes`` table under
    ``root``, flattened, and every other one whole to ``quarantine`` with the reason.

    ``fmt`` is ``parquet`` or ``json``, with the same fields.  Both tables take a
    micro-batch in one step and know which batches they hold, so a replayed one
    repeats nothing.
    """
    base = root.rstrip("/")

    def append(batch: DataFrame, epoch: int) -> None:
        valid = F.coalesce(is_object_id(F.col("gid")), F.lit(False))
        reason = F.when(F.col("gid").isNull(), "null_gid").otherwise("bad_gid")
        append_batch({"handshakes": flatten_batches(batch.where(valid)), "quarantine": batch.where(~valid).withColumn("reason", reason)}, base, epoch)

    stream = _stream(spark, source, schemas.HANDSHAKE_BATCHES, files_per_trigger, fmt)
    return _run(stream, append, f"{base}/_checkpoints/append", trigger=trigger)


def stream_append_handshakes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the nested documents into the warehouse; return its flat handshakes."""
    root = root or fresh_dir(spark, "stream_append")
    stream_append_into(spark, table_path(data_dir, "handshake_batches"), root)
    return read_appended(spark, root, "handshakes", schemas.FLAT_FROM_BATCHES)


# ---------------------------------------------------------------------------
# Daily external configurations, upserted per day.

def external_daily_updates(batch: DataFrame) -> DataFrame:
    """The 11-key external groups of one batch of documents (latest ``ts``)."""
    rows = canonical_from_batches(batch)
    rows = rows.where(in_names(F.col("d"), vocab.DAILY_DRIVERS) & ~is_internal_app(F.col("a")))
    return with_day_parts(rows).groupBy(*schemas.DAILY_KEYS).agg(F.max("ts").alias("ts"))


def stream_daily_external_into(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                               trigger: dict | None = None):
    """Keep the ``external_daily`` table under ``root`` equal to the daily external table of every
    document seen so far.  A document for a day already written adds groups
    or raises ``ts``; no document is dropped for being late."""
    store = Store(root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_into(external_daily_updates(batch), store, "external_daily", EXTERNAL_GROUPS, {"ts": "max"}, DAY)

    stream = _stream(spark, source, schemas.HANDSHAKE_BATCHES, files_per_trigger)
    return _run(stream, upsert, f"{root.rstrip('/')}/_checkpoints/external_daily", trigger=trigger)


def read_stream_daily_external(spark: SparkSession, root: str) -> DataFrame:
    """The streamed daily table with its platform fields (parsed from its keys)."""
    return enrich_platform(Store(root).read(spark, "external_daily", EXTERNAL_GROUPS), "daily").select(*schemas.DAILY_EXTERNAL_COLUMNS)


def stream_daily_external(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the nested documents through the streaming upsert; return the table."""
    root = root or fresh_dir(spark, "stream_daily_external")
    stream_daily_external_into(spark, table_path(data_dir, "handshake_batches"), root)
    return read_stream_daily_external(spark, root)


# ---------------------------------------------------------------------------
# First sighting of each (project, driver family).

FIRST_SEEN_BUCKETS = 64
FIRST_SEEN = StructType([
    StructField("gid", StringType()), StructField("family", StringType()), StructField("bucket", LongType()),
    StructField("first_ts", TimestampType()), StructField("epoch", LongType()),
])


def first_seen_updates(batch: DataFrame) -> DataFrame:
    gid = normalized_gid(F.col("gid__oid"))
    rows = batch.where(in_names(F.col("entries__raw__driver__name"), vocab.MONTHLY_DRIVERS)).select(
        gid.alias("gid"), driver_family(F.col("entries__raw__driver__name")).alias("family"), "rt"
    ).where(F.col("gid").isNotNull())
    return rows.groupBy("gid", "family").agg(F.min("rt").alias("first_ts")).withColumn(
        "bucket", F.pmod(F.xxhash64("gid"), F.lit(FIRST_SEEN_BUCKETS))
    )


def stream_first_seen_into(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                           trigger: dict | None = None):
    """Keep one row per (project, family) with its earliest handshake.

    New pairs are appended to an alert log once, in the batch that first
    sees them; a later batch with an earlier time corrects the pair's row
    in the table instead of announcing it again.  The table is bucketed by
    project id, so a batch rewrites only the buckets it touches.
    """
    base = root.rstrip("/")
    store, alerts = Store(base), f"{base}/first_seen_alerts"

    def upsert(batch: DataFrame, epoch: int) -> None:
        updates = first_seen_updates(batch).persist()
        try:
            # Pairs that this very epoch has merged before a failure are still its own to announce,
            # so a replay writes the same alerts into the epoch's folder.
            known = store.read(spark, "first_seen", FIRST_SEEN).where(F.col("epoch") < epoch)
            new_pairs = updates.join(known, ["gid", "family"], "left_anti")
            new_pairs.select("gid", "family", "first_ts").write.mode("overwrite").parquet(f"{alerts}/epoch={epoch}")
            merge_into(updates.withColumn("epoch", F.lit(epoch).cast("long")), store, "first_seen", FIRST_SEEN, {"first_ts": "min", "epoch": "min"}, ["bucket"])
        finally:
            updates.unpersist()

    stream = _stream(spark, source, schemas.HANDSHAKES, files_per_trigger)
    return _run(stream, upsert, f"{base}/_checkpoints/first_seen", trigger=trigger)


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return Store(root).read(spark, "first_seen", FIRST_SEEN).select("gid", "family", "first_ts")


def stream_first_seen_projects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_first_seen")
    stream_first_seen_into(spark, table_path(data_dir, "handshakes"), root)
    return read_first_seen(spark, root)


# ---------------------------------------------------------------------------
# Hourly active projects per driver family.

def too_late(rt: str = "rt", processed: str = "processed_date") -> F.Column:
    """Loaded more than one day after the UTC date of the event."""
    return F.datediff(F.try_to_date(F.col(processed), "yyyy-MM-dd"), F.to_date(F.col(rt))) > 1


def stream_hourly_into(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                       trigger: dict | None = None):
    """Per micro-batch, partial handshake counts per (hour, family, project).

    Rows beyond the lateness bound are dropped by a column rule, so the
    result does not depend on arrival order.  Each batch's partial counts
    go to a folder named by its epoch, overwritten if the epoch is replayed
    after a failure, so every batch counts exactly once; the hourly report
    sums the partials.  No state store and no table rewrite per batch.
    """
    base = root.rstrip("/")

    def append(batch: DataFrame, epoch: int) -> None:
        kept = batch.where(in_names(F.col("entries__raw__driver__name"), vocab.MONTHLY_DRIVERS) & ~too_late())
        partial = kept.groupBy(
            F.date_trunc("hour", F.col("rt")).alias("window_start"),
            driver_family(F.col("entries__raw__driver__name")).alias("family"),
            F.col("gid__oid").alias("gid"),
        ).agg(F.count(F.lit(1)).alias("handshakes"))
        partial.write.mode("overwrite").parquet(f"{base}/hourly/epoch={epoch}")

    stream = _stream(spark, source, schemas.HANDSHAKES, files_per_trigger)
    return _run(stream, append, f"{base}/_checkpoints/hourly", trigger=trigger)


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    per_gid = spark.read.parquet(f"{root.rstrip('/')}/hourly")
    return per_gid.groupBy("window_start", "family").agg(
        F.countDistinct("gid").alias("projects"), F.sum("handshakes").cast("long").alias("handshakes")
    )


def stream_hourly_active_projects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_hourly")
    stream_hourly_into(spark, table_path(data_dir, "handshakes"), root)
    return read_hourly(spark, root)


# ---------------------------------------------------------------------------
# Weekly connector use.

CONNECTOR_WEEKS = StructType([
    StructField("connector", StringType()), StructField("week", TimestampType()), StructField("gid", StringType()),
    StructField("min_ts", TimestampType()), StructField("max_ts", TimestampType()), StructField("week_date", DateType()),
])


def connector_rows(batch: DataFrame) -> DataFrame:
    """One row per (connector, handshake): a handshake can belong to two connectors."""
    tags = connector_tags(F.col("entries__raw__driver__name"), F.col("entries__raw__application__name"))
    return batch.select(F.explode(tags).alias("connector"), F.col("gid__oid").alias("gid"), "rt")


def stream_connector_weekly_into(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                                 trigger: dict | None = None):
    """Keep per (connector, week, project) the earliest and latest handshake,
    updated in place per week; the weekly rows aggregate it."""
    base, store = root.rstrip("/"), Store(root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        per = connector_rows(batch).groupBy("connector", week_start(F.col("rt")).alias("week"), "gid").agg(
            F.min("rt").alias("min_ts"), F.max("rt").alias("max_ts")
        ).withColumn("week_date", F.to_date("week"))
        merge_into(per, store, "connector_weekly", CONNECTOR_WEEKS, {"min_ts": "min", "max_ts": "max"}, ["week_date"])

    stream = _stream(spark, source, schemas.HANDSHAKES, files_per_trigger)
    return _run(stream, upsert, f"{base}/_checkpoints/connector_weekly", trigger=trigger)


def read_connector_weekly(spark: SparkSession, root: str) -> DataFrame:
    per_gid = Store(root).read(spark, "connector_weekly", CONNECTOR_WEEKS)
    return per_gid.groupBy("connector", "week").agg(
        F.countDistinct("gid").alias("groups_count"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")
    )


def stream_connector_weekly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream_connector_weekly")
    stream_connector_weekly_into(spark, table_path(data_dir, "handshakes"), root)
    return read_connector_weekly(spark, root)
