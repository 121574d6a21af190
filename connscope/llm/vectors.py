"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Centres come from spherical k-means on a bounded sample, with cells in
proportion to the table.  Every vector is indexed in its ``probes`` nearest
cells, so that two close vectors on either side of a border still meet.  A
cell of any size is cut into blocks, and each pair of blocks is one group of
bounded size for a matrix product in double precision.  A pair that shares
several cells counts in the first of them only.  Equal vectors are compared
once, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import connected_components, settled
from connscope.llm.simhash import _local_components

#: Distinct vectors for each cell, vectors in a block, and most vectors that the centres are fitted on.
CELL_VECTORS = 1_000
BLOCK = 1_024
SAMPLE = 50_000
MOST_CELLS = 4_096


def _units(vectors) -> np.ndarray:
    m = np.array(list(vectors), np.float64)
    m /= np.abs(m).max(1, keepdims=True)  # keeps the squares of very large or small numbers finite
    return m / np.sqrt((m * m).sum(1, keepdims=True))


def fit_centres(units: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Unit centres of spherical k-means; empty cells keep their centre."""
    random = np.random.default_rng(seed)
    centres = units[random.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(units[a : a + 4096] @ centres.T).argmax(1) for a in range(0, len(units), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _block_links(threshold: float):
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, first, second = key
        rows = rows.sort_values("id", ignore_index=True)
        units, cells = _units(rows["embedding"]), np.array(list(rows["cells"]))
        ids, copies, block = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        count, lowest = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for at in range(0, len(rows), 256):
            a, b = np.nonzero(units[at : at + 256] @ units.T >= threshold)
            a += at
            wanted = (a != b) & ((block[a] != block[b]) | (first == second))
            a, b = a[wanted], b[wanted]
            # The first cell that both are in decides where the pair counts.
            both = (cells[a][:, :, None] == cells[b][:, None, :]).any(2) & (cells[a] >= 0)
            shared = np.where(both, cells[a], 2**31 - 1).min(1)
            a, b = a[shared == cell], b[shared == cell]
            np.add.at(count, a, copies[b])
            if len(a):
                # The links so far go on as one link from each vector to the lowest it is connected with.
                lowest = _local_components(np.append(a, np.arange(len(rows))), np.append(b, lowest), len(rows))
        linked = np.nonzero(count)[0]
        return pd.DataFrame({"id": ids[linked], "links": count[linked], "low": ids[lowest[linked]]})

    return links


def near_vectors(vectors: DataFrame, threshold: float = 0.9, probes: int = 3) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more,
    equal vectors included; ``component_id`` is the smallest id that links
    reach, and the row with that id is kept.  Null vectors, empty or zero
    ones, and those with null or non-finite numbers link with nothing.  Only
    vectors of one length are compared.  Extra columns are ignored; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = settled(
        rows.where(sound & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    lengths = {r["n"]: r["rows"] for r in distinct.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    centres, first_cell = {}, 0
    for length, count in sorted(lengths.items()):
        share = min(1.0, SAMPLE / count)
        sample = distinct.where((F.size("embedding") == length) & (F.pmod(F.xxhash64("id"), F.lit(10**6)) < share * 10**6)).select("embedding").limit(2 * SAMPLE)
        units = _units([r[0] for r in sample.toLocalIterator()] or [[1.0] * length])
        centres[length] = first_cell, fit_centres(units, min(MOST_CELLS, -(-count // CELL_VECTORS)))
        first_cell += len(centres[length][1])
    shared = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def nearest(embeddings: pd.Series) -> pd.Series:
        out = [None] * len(embeddings)
        sizes = embeddings.map(len).to_numpy()
        for length in np.unique(sizes):
            start, table = shared.value[int(length)]
            places = np.nonzero(sizes == length)[0]
            like = _units(embeddings.iloc[places]) @ table.T
            width = min(probes, len(table))
            for place, cells in zip(places, np.argpartition(-like, width - 1, 1)[:, :width] + start):
                # Always ``probes`` long, so that a group's cells form a table.
                out[place] = [*map(int, cells), *[-1 - k for k in range(probes - width)]]
        return pd.Series(out)

    celled = settled(distinct.withColumn("cells", nearest("embedding")))
    indexed = celled.withColumn("cell", F.explode("cells")).where("cell >= 0")
    blocks = indexed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocked = indexed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "id", "copies", "cells", "embedding"
    )
    links = settled(paired.groupBy("cell", "first", "second").applyInPandas(_block_links(threshold), "id long, links long, low long"))
    components = connected_components(links.where("id != low").select(F.col("id").alias("src"), F.col("low").alias("dst")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(counted, "id", "left").join(components, "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
