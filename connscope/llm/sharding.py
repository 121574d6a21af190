"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a 64-bit key: the CRC-32 of the text, then a hash of
the id.  Equal texts are neighbours in that order, and even one text that
makes up a third of the table is spread over many keys.  Size-weighted
samples of the keys give quantile boundaries that cut the order into ranges
of similar bytes; the exact bytes of each range then say where in the order
each shard begins, and a range that reaches over such a point is subdivided
there.  Everything is native Spark expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscope.llm.common import Workspace, settled, text_or_empty

#: Keys drawn for each range boundary, which bounds the sample on the driver.
SAMPLES_PER_RANGE = 24


def _below(splitters: list[int], key: Column) -> Column:
    """How many of the sorted ``splitters`` are at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    bounds = F.array(*[F.lit(s) for s in splitters])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(splitters)) & (F.get(bounds, F.least(at + step, F.lit(len(splitters))) - 1) <= key), at + step
        ).otherwise(at),
    )


def shard(docs: DataFrame, shards: int = 24, ranges_per_shard: int = 32, overhead: int = 8, seed: int = 5) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text has none
    and the CRC of an empty one.  Shards differ by about one record's size, and
    a shard's slots count from 0 without gaps.  Rows that are equal in id and
    text take neighbouring slots in an order that doesn't matter, since they
    are the same.  Extra columns are ignored; an empty table gives no rows.
    """
    text = text_or_empty()
    crc = F.crc32(F.encode(text, "UTF-8"))
    records = settled(
        docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), crc.alias("text_crc32"))
        # Shifted by half the CRC's span, the signed key has the order of the unsigned CRC.
        .withColumn("key", F.shiftleft(F.col("text_crc32") - 2**31, 32) + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**32)))
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    wanted = ranges * SAMPLES_PER_RANGE
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "doc_id", "text_crc32"), 11) / F.lit(float(2**53))
    sample = records.where(luck * total < F.col("size") * wanted)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", quantiles, wanted).alias("q")).first()["q"] or []
    splitters = sorted(set(found))
    # Read back from a table, since the optimiser would else carry the search over to the other side of the join below.
    tables = Workspace(docs.sparkSession, "ranges")
    ranged = tables.keep(records.withColumn("range", _below(splitters, F.col("key"))))
    # One row a range, so the running sums over all of them are small whatever the table's size.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row")
    )
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("first_byte") + F.sum("size").over(running) - F.col("size") / 2
    placed = settled(
        ranged.join(F.broadcast(starts), "range")
        .withColumn("shard", F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("first_row") + F.row_number().over(inside) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    tables.close()
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
