"""Sessionisation of handshakes: runs of events no more than a gap apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sessions(rows: DataFrame, keys, ts: str = "ts", gap_minutes: int = 30) -> DataFrame:
    """One row per session of ``keys``: start, end and number of events.

    A session is a maximal run in which each event is at most the gap after
    the previous one (exactly the gap continues it).  The events of a key in a
    time slot of one gap's length always belong together, so they are first
    aggregated per slot, which combines before the shuffle and spreads a busy
    key over its slots; the slots of each key are then chained across their
    edges with a lag window.
    """
    keys = list(keys)
    slot = F.floor(F.unix_seconds(F.col(ts)) / F.lit(60 * gap_minutes))
    slot_level = rows.groupBy(*keys, slot.alias("_slot")).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("handshakes")
    )
    w = Window.partitionBy(*keys).orderBy("session_start")
    prev_end = F.lag("session_end").over(w)
    starts = F.when(
        prev_end.isNull() | (F.col("session_start") > prev_end + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1
    ).otherwise(0)
    numbered = slot_level.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(w))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("handshakes").cast("long").alias("handshakes"),
    ).drop("_sid")
