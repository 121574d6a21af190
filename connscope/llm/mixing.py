"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of the words by weight, at most ``max_repeat`` times
its own words.  A source whose target is r times its words takes every
document floor(r) times for certain; the rest of the target is a sample
without replacement in which every document has inclusion odds p / (1 - p),
p being the fractional part of r.  Documents are ranked by their random odds
u / (1 - u) divided by those inclusion odds, and taken in that order until
the source's remaining words are reached, which fixes the sample's size.

The rank of a document comes from a hash of its id, so reruns agree.  No
source is sorted as a whole: ranks are first counted in ``2 ** SLICE_BITS``
slices, and only the slice in which a source's target is reached is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscope.llm.common import WORD, free_name, settled, text_or_empty

SLICE_BITS = 16


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: float = 3.0) -> DataFrame:
    """``(source, source_size)`` with ``target``: the words each source gives.

    Weights repeat over the sources in code-point order, null last.  The
    targets add up to all words; a source that would pass ``max_repeat`` times
    its words stops there and the others share the excess by weight.  That is
    the level L at which min(limit, weight * L) adds up to the total, found by
    one running sum over the sources in the order in which they fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    s = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    s = (
        s.withColumn("words", F.sum("source_size").over(everything).cast("double"))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("full_weight", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("words") - F.col("full")) / (F.col("all_weight") - F.col("full_weight")))
    )
    # The sources that fill up come first; the first that doesn't has the level of all that follow.
    open_level = F.min(F.when(F.col("weight") * F.col("level") <= F.col("limit"), F.struct("full", "level"))).over(everything)["level"]
    return s.select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * open_level, F.col("limit"))).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, source, text)``.

    One row per input row: ``doc_id, source, size`` (words), ``source_size``,
    ``target`` and ``copies`` (whole times taken).  A null text has no words; a
    null source is a source of its own.  Equal ids are told apart by nothing
    but their rank, so repeated rows are taken together.  Extra columns are
    ignored; an empty table gives no rows.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11).cast("double") + 0.5) / F.lit(float(2**53))
    sized = settled(docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"), unit.alias("u")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A hair below a whole number is that number.
    whole = F.floor(ratio + 1e-9)
    targets = settled(
        targets.withColumn("whole", whole).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    )
    ranked = (
        sized.join(F.broadcast(targets) if _few(targets) else targets, sized.source.eqNullSafe(targets.source))
        .drop(targets.source)
        .withColumn("odds", F.when(F.col("p") > 0, (F.col("u") / (1 - F.col("u"))) / (F.col("p") / (1 - F.col("p")))))
        .withColumn("slice", F.when(F.col("p") > 0, F.floor(F.col("odds") / (1 + F.col("odds")) * 2**SLICE_BITS)).otherwise(0))
    )
    per_slice = ranked.where("p > 0").groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    up_to = Window.partitionBy("source").orderBy("slice")
    reached = (
        per_slice.withColumn("through", F.sum("words").over(up_to))
        .where(F.col("through") >= F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("slice", (F.col("through") - F.col("words")).alias("before"))).alias("edge"))
        .select(F.col("source").alias("edge_source"), F.col("edge.slice").alias("edge"), F.col("edge.before").alias("before"))
    )
    reached = settled(reached)
    placed = ranked.join(F.broadcast(reached) if _few(reached) else reached, F.col("source").eqNullSafe(F.col("edge_source")), "left").drop("edge_source")
    at_edge = (F.col("p") > 0) & (F.col("slice") == F.col("edge"))
    result = ["doc_id", "source", "size", "source_size", "target"]
    sure = placed.where(~F.coalesce(at_edge, F.lit(False))).select(
        *result, (F.col("whole") + ((F.col("p") > 0) & F.coalesce(F.col("slice") < F.col("edge"), F.lit(True))).cast("long")).alias("copies")
    )
    in_slice = Window.partitionBy("source").orderBy("odds", "doc_id")
    # The document that crosses the target is taken if that comes nearer to it.
    ordered = placed.where(at_edge).withColumn("upto", F.col("before") + F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    edge = ordered.select(*result, (F.col("whole") + (F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("long")).alias("copies"))
    return sure.unionByName(edge)


#: One row a source: up to so many are sent to every task, more are joined by a shuffle.
FEW_SOURCES = 100_000


def _few(sources: DataFrame) -> bool:
    return sources.count() <= FEW_SOURCES


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    Keeps all columns of ``docs``.  Works from the ids, so rows with equal ids are taken alike.
    """
    taken = mix(docs, **parameters).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    key, copy = free_name(docs, "__taken"), free_name(docs, "__copy")
    taken = taken.select(F.col("doc_id").alias(key), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key))).drop(key, copy)
