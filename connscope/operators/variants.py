"""Group application names that are spelling variants of one another.

Two names are linked when their normal forms (trimmed, lower-cased) are
equal, or both have at least ``min_length`` characters and are at edit
distance 1.  Groups are the connected components of the links.

No pairs are enumerated.  Edit distance 1 is found through exact blocking
keys, each the SHA-256 digest of a form with one character deleted:

* a substitution at position i: both strings with character i deleted are
  equal and have the same length, so the key (length, i, deletion) holds
  exactly the strings that differ only at i; each member of a key's block
  is linked to the block's smallest member (a star, linear in its size);
* an insertion: the longer string with one character deleted equals the
  shorter one, so it shares a digest with that string whole.

A form of thousands of characters has as many deletions, so only those are
made that can matter.  Each form is first cut into about as many stretches
as a stretch has characters.  Two forms one edit apart are equal outside the
stretch with the edit, so characters are deleted only in stretches outside of
which another form is equal.

Components come from iterative minimum-label propagation over those links,
cutting lineage with a reliable checkpoint each round.  Each round a
vertex takes the smallest of its own label, its neighbours' labels and its
label's own label (pointer jumping), so a long chain of variants converges
in about logarithmically many rounds of its length; the number of rounds
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stretches(norm: F.Column, longer: int) -> F.Column:
    """Array of (first and last position to delete, hash of all text outside) for each stretch of a form.

    With ``longer`` 1 the form is cut like one that lacks a character of it.
    """
    size = F.char_length(norm) - longer
    width = F.ceil(F.sqrt(size)).cast("int")

    def stretch(start):
        end = F.least(start + width, size)
        outside = F.concat(F.left(norm, start), F.right(norm, size - end))
        return F.struct((start + 1).alias("first"), (end + longer).alias("last"), F.xxhash64(size, start, outside).alias("outside"))

    return F.transform(F.sequence(F.lit(0), size - 1, width), stretch)


def _deletions(norm: F.Column, stretches: F.Column) -> F.Column:
    """Array of (position, digest of the string with that character deleted) for the positions in ``stretches``."""
    places = F.array_distinct(F.flatten(F.transform(stretches, lambda s: F.sequence(s["first"], s["last"]))))
    return F.transform(
        places,
        lambda i: F.struct(
            i.alias("pos"),
            F.sha2(F.concat(F.substring(norm, 1, i - 1), F.substr(norm, i + 1)), 256).alias("digest"),
        ),
    )


def variant_links(norms: DataFrame, min_length: int = 5) -> DataFrame:
    """Undirected links ``(src, dst)`` between the digests ``v`` of normal forms ``norm`` at edit distance 1.

    Rows are exploded from few long texts, which Spark takes for a small table.
    The merge hints and windows keep it from collecting them for a broadcast.
    """
    long_enough = norms.where(F.char_length("norm") >= max(min_length, 1))
    cut = F.concat(_stretches(F.col("norm"), 0), F.when(F.char_length("norm") > 1, _stretches(F.col("norm"), 1)).otherwise(F.array()))
    stretches = long_enough.select("v", F.inline(cut))
    shared = stretches.groupBy("outside").count().where(F.col("count") > 1)
    near = stretches.join(shared.hint("merge"), "outside", "left_semi").groupBy("v").agg(F.collect_set(F.struct("first", "last")).alias("near"))
    # Rows carry digests only, never texts; position 0 stands for the whole form.
    deletions = long_enough.join(near.hint("merge"), "v").select("v", F.char_length("norm").alias("n"), F.inline(_deletions(F.col("norm"), F.col("near"))))
    wholes = long_enough.select("v", F.char_length("norm").alias("n"), F.lit(0).alias("pos"), F.col("v").alias("digest"))
    hub = F.min("v").over(Window.partitionBy("digest", "n", "pos"))
    shorter = F.max(F.when(F.col("pos") == 0, F.col("v"))).over(Window.partitionBy("digest"))
    met = deletions.unionByName(wholes).select(F.col("v").alias("src"), hub.alias("hub"), shorter.alias("shorter"))
    one_way = met.select("src", F.explode(F.array("hub", "shorter")).alias("dst")).where(F.col("src") != F.col("dst"))
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_min_labels(vertices: DataFrame, links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(v, label)``: the smallest vertex of each vertex's connected component."""
    links = links.checkpoint()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    for _ in range(max_rounds):
        offered = links.join(labels, links.src == labels.v).select(F.col("dst").alias("v"), "label")
        parent = labels.select("v", F.col("label").alias("p")).join(
            labels.select(F.col("v").alias("p"), F.col("label").alias("label")), "p"
        ).select("v", "label")
        new = labels.unionByName(offered).unionByName(parent).groupBy("v").agg(F.min("label").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels
    raise RuntimeError("label propagation did not converge")


def variant_groups(app_names: DataFrame, min_length: int = 5) -> DataFrame:
    """One row per raw name: ``name``, ``group_name`` (smallest normal form of its
    group) and ``rows`` (handshakes carrying exactly that name)."""
    names = (
        app_names.where(F.col("name").isNotNull() & (F.trim("name") != ""))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("norm", F.lower(F.trim("name")))
        .withColumn("v", F.sha2("norm", 256))
        .checkpoint()
    )
    norms = names.select("norm", "v").distinct()
    grouped = names.join(connected_min_labels(norms, variant_links(norms, min_length)), "v")
    smallest = grouped.groupBy("label").agg(F.min("norm").alias("group_name"))
    return grouped.join(smallest, "label").select("name", "group_name", "rows")
