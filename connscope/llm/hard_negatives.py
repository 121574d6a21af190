"""Hard negatives: rows of another label that score a little below an anchor's positives.

The table is cut into blocks by range, and each block is packed into an R-tree
by sort-tile-recursive: rows are sorted into slabs by one coordinate, each slab
by the next, until a tile fills a leaf.  The bounding boxes above the leaves
give, coordinate by coordinate, the interval in which the inner products of an
anchor with all rows inside must lie.  A queue visits the most promising box
first and passes over those that lie outside every score window asked for, or
strictly below the worst score still among the best.

Two searches make a result: one for the best rows of an anchor's own label, and
one for the best rows of other labels in the windows that those set.  Scores
are inner products of whole numbers, so results are exact.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscope.llm.common import settled

#: Rows in a block and anchors in a batch, about; each pair of them is one group of a task.
BLOCK_ROWS = 10_000
BATCH_ANCHORS = 2_000
LEAF, FANOUT, TOGETHER = 64, 8, 64  # rows in a leaf, boxes in a box, anchors that share a queue
NONE = np.iinfo(np.int64).min // 4

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _tiles(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of the rows in sort-tile-recursive order, in tiles of ``size`` rows at most."""
    out, todo = [], [(np.arange(len(points)), 0)]
    while todo:
        part, axis = todo.pop()
        tiles = -(-len(part) // size)
        if tiles <= 1:
            out.append(part)
            continue
        left = points.shape[1] - axis
        slabs = max(2, int(np.ceil(tiles ** (1 / left)))) if left > 1 else tiles
        if left > 0:
            part = part[np.argsort(points[part, axis], kind="stable")]
        step = -(-tiles // slabs) * size
        todo += [(part[at : at + step], axis + 1) for at in range(0, len(part), step)]
    return out


class RTree:
    """Boxes over packed rows; ``levels[0]`` bounds the leaves, the last one everything."""

    def __init__(self, points: np.ndarray):
        tiles = _tiles(points, LEAF)
        self.order = np.concatenate(tiles)
        self.points = points[self.order]
        self.edges = np.cumsum([0, *map(len, tiles)])
        low, high = (f.reduceat(self.points, self.edges[:-1]) for f in (np.minimum, np.maximum))
        self.levels = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def leaves(self, anchors: np.ndarray, wanted):
        """Leaves with the anchors that need them, the most promising first.

        ``wanted(low, high)`` says which anchors can still use a row whose score
        lies in that interval; it is asked again when a box's turn comes.
        """
        plus, minus, queue = np.maximum(anchors, 0), np.minimum(anchors, 0), []

        def add(level: int, first: int, last: int) -> None:
            low, high = (x[first:last].T for x in self.levels[level])
            least, most = plus @ low + minus @ high, plus @ high + minus @ low
            for k in range(most.shape[1]):
                heappush(queue, (-most[:, k].max(), level, first + k, least[:, k], most[:, k]))

        add(len(self.levels) - 1, 0, 1)
        while queue:
            _, level, node, least, most = heappop(queue)
            use = np.nonzero(wanted(least, most))[0]
            if len(use) and level:
                add(level - 1, node * FANOUT, (node + 1) * FANOUT)
            elif len(use):
                yield use, slice(self.edges[node], self.edges[node + 1])


def _best_in_windows(tree: RTree, ids, labels, anchors, own_ids, own_labels, low, high, same: bool, most: int):
    """The ``most`` best rows for each anchor and window: (anchor, window, row, score), all as arrays.

    ``low`` and ``high`` hold a row of windows for each anchor; a window with
    ``low > high`` is empty.
    """
    worst = np.full(low.shape, NONE)  # of the best so far, once there are enough
    best = np.full((*low.shape, most), NONE)
    found = []

    def wanted(least, top):
        return ((top[:, None] >= np.maximum(low, worst)) & (least[:, None] <= high) & (low <= high)).any(1)

    for use, rows in tree.leaves(anchors, wanted):
        scores = (anchors[use] @ tree.points[rows].T).astype(np.int64)
        fits = (labels[rows] == own_labels[use, None]) == same
        fits &= ids[rows] != own_ids[use, None]
        inside = fits[:, None, :] & (scores[:, None, :] >= np.maximum(low, worst)[use, :, None]) & (scores[:, None, :] <= high[use, :, None])
        a, w, r = np.nonzero(inside)
        if len(a):
            found.append(np.stack((use[a], w, r + rows.start, scores[a, r])))
            both = np.concatenate((best[use], np.where(inside, scores[:, None, :], NONE)), 2)
            best[use] = np.partition(both, both.shape[2] - most, 2)[:, :, -most:]
            worst[use] = best[use].min(2)
    if not found:
        return np.zeros((4, 0), np.int64)
    a, w, r, s = np.concatenate(found, 1)
    good = s >= worst[a, w]
    a, w, r, s = a[good], w[good], r[good], s[good]
    order = np.lexsort((ids[r], -s, w, a))
    a, w, r, s = a[order], w[order], r[order], s[order]
    first = np.concatenate(([True], (a[1:] != a[:-1]) | (w[1:] != w[:-1])))[: len(a)]
    starts = np.nonzero(first)[0]
    rank = np.arange(len(a)) - np.repeat(starts, np.diff(np.append(starts, len(a))))
    return np.stack((a, w, r, s))[:, rank < most]


def _search(same: bool, most: int, low: int, high: int):
    def search(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = []
        for length in set(rows["point"].map(len)) & set(asks["point"].map(len)):
            some, askers = (x[x["point"].map(len) == length].reset_index(drop=True) for x in (rows, asks))
            points, anchors = (np.array(x["point"].tolist(), np.int64).reshape(len(x), length) for x in (some, askers))
            # Products of floats are fast, and exact as long as no sum can pass 53 bits.
            if length * float(np.abs(points).max(initial=0)) * float(np.abs(anchors).max(initial=0)) < 2**53:
                points, anchors = points.astype(float), anchors.astype(float)
            tree = RTree(points)
            ids, labels = (some[c].to_numpy()[tree.order] for c in ("id", "label"))
            for part in _tiles(anchors, TOGETHER):
                own = askers.iloc[part]
                width = max(map(len, own["positives"]))
                given = np.full((len(own), width, 2), NONE)
                for k, positives in enumerate(own["positives"]):
                    given[k, : len(positives)] = [(p["id"], p["score"]) for p in positives]
                base = given[:, :, 1]
                # The first search has one window without a score, which takes everything.
                floor, ceiling = (np.where(base == NONE, NONE, -(-low * base // 100)), np.where(base == NONE, -NONE, high * base // 100))
                if not same:
                    ceiling[base == NONE] = 2 * NONE
                a, w, r, s = _best_in_windows(
                    tree, ids, labels, anchors[part], own["id"].to_numpy(), own["label"].to_numpy(), floor, ceiling, same, most
                )
                out.append(pd.DataFrame({
                    "anchor_id": own["id"].to_numpy()[a], "positive_id": given[a, w, 0], "positive_score": given[a, w, 1], "id": ids[r], "score": s
                }))
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in FOUND.split(", ")})

    return search


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors(vec_id, embedding, label)`` are searched for each row that
    ``anchors``, a condition on ``vec_id``, picks.  Components count as
    ``floor(scale * x)``, and a score is an inner product of those.  An anchor's
    positives are the ``positives`` best other rows of its label; for each of
    them come the ``negatives`` best rows of other labels whose score is
    between ``low`` and ``high`` percent of the positive's.  Equal scores are
    ordered by ``vec_id``.

    Rows with a null id, label, vector or component, a component that isn't
    finite or one beyond 31 bits after scaling take no part.  Of rows that share
    an id, the one with the smallest label and vector counts.  Only vectors of
    one length are compared.  Extra columns are ignored; an empty table gives no
    rows.
    """
    point = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < 2**31))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), point.alias("point"))).alias("row"))
        .select("id", "row.label", "row.point")
    )
    rows = settled(rows)
    # New names keep the anchors' columns apart from those of the rows that they are searched in.
    asked = rows.withColumn("vec_id", F.col("id")).where(anchors).toDF("a", "l", "p", "vec_id").toDF("id", "label", "point", "vec_id").drop("vec_id")
    n, asks = rows.count(), asked.count()
    # Ranges over the first coordinates are the outermost slabs; ids split runs of equal vectors.
    keys = [F.get("point", F.lit(k)) for k in (0, 1)]
    rows = settled(rows.repartitionByRange(max(1, -(-n // BLOCK_ROWS)), *keys, "id").withColumn("block", F.spark_partition_id()))
    blocks = (rows.agg(F.max("block")).first()[0] or 0) + 1
    batches = max(1, -(-asks // BATCH_ANCHORS))

    def best(asking: DataFrame, same: bool, most: int) -> DataFrame:
        each = asking.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
        each = each.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        all_rows = rows.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        found = all_rows.groupBy("block", "batch").cogroup(each.groupBy("block", "batch")).applyInPandas(_search(same, most, low, high), FOUND)
        by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)

    everything = F.array(F.struct(F.lit(NONE).alias("id"), F.lit(NONE).alias("score")))
    asked = asked.withColumn("positives", everything)
    near = settled(best(asked, True, positives)).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return best(asked.drop("positives").join(near, "id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
