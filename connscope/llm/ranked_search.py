"""The best documents for each of a set of items, by a whole-number BM25 score.

The search walks two trees at once.  One groups the items, the other the
documents of a block, each with its like.  Every node holds the largest value
that anything below it has for each term.  The product of two nodes' maxima
bounds the scores of all their pairs, so a pair of nodes is dropped when it lies
below the weakest score that still counts for any of its items: the lowest of
the best ``most`` found so far.  Results are exact, since a dropped pair could
change nothing.

A first search over a fixed share of the documents sets those weakest scores, so
that tasks begin with tight bounds and each returns little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.llm.common import batches_of, text_or_empty

#: Distinct terms of the items of one pass, about.  More items take more passes over the documents.
PASS_TERMS = 20_000
BLOCK_CELLS = 2_500_000  # documents times terms that a task holds at once
ITEM_LEAF, DOC_LEAF, FANOUT = 8, 8, 4
SAMPLED = 16  # one document in so many sets the first bounds
HELD = 500_000  # results that a task holds before it drops what can't count any more

#: ASCII letters and digits and all bytes of other characters make up terms; A-Z become a-z, the rest spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str) -> list[bytes]:
    return text.encode(errors="replace").translate(TERM_BYTES).split()


@dataclass
class Items:
    """The items of a pass in the order of their tree, and the documents' statistics."""

    ids: np.ndarray
    places: dict[bytes, int]  # of every term
    leaves: list[tuple[np.ndarray, np.ndarray]]  # terms of each leaf, and their weights by item
    levels: list[np.ndarray]  # largest weight by node and term, leaves first
    common: np.ndarray  # terms that most documents hold, to sort documents by
    documents: int
    words: int
    floor: np.ndarray  # the least score that counts for each item


def _levels(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    levels = [np.maximum.reduceat(rows, np.arange(0, len(rows), leaf))]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


def _by_likeness(held: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same common terms side by side."""
    return np.lexsort(held[:, ::-1].T)


def _arrange(items: list[tuple[int, list[bytes]]], found: dict[int, int], places: dict[bytes, int], documents: int, words: int) -> Items:
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(k, 0) + 1))) for k in range(len(places))], float)
    common = np.argsort([-found.get(k, 0) for k in range(len(places))], kind="stable")[:24]
    own = [np.array(sorted({places[t] for t in words_}), int) for _, words_ in items]
    order = _by_likeness(np.array([np.isin(common, o) for o in own]))
    leaves, top = [], []
    for at in range(0, len(order), ITEM_LEAF):
        part = [own[k] for k in order[at : at + ITEM_LEAF]]
        columns = np.unique(np.concatenate(part))
        leaves.append((columns, np.stack([np.isin(columns, o) for o in part], 1) * weight[columns, None]))
        top.append(np.zeros(len(places)))
        top[-1][columns] = weight[columns]
    return Items(np.array([items[k][0] for k in order], np.int64), places, leaves, _levels(np.array(top), 1), common, documents, words, np.ones(len(order), np.int64))


def _count_terms(places: dict[bytes, int]):
    """For each task: how many texts hold each term, how many have terms (-1), and how many terms they have (-2)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, words = np.zeros(len(places), np.int64), 0, 0
        for batch in batches:
            for part in batches_of(batch, 500):
                for text in part.column("text").to_pylist():
                    own = terms(text)
                    texts, words = texts + bool(own), words + len(own)
                    held[[places[t] for t in places.keys() & own]] += 1
        some = np.nonzero(held)[0]
        yield pa.record_batch([pa.array([*some, -1, -2], pa.int64()), pa.array([*held[some], texts, words], pa.int64())], ["term", "n"])

    return count


def _values(texts: list[str], items: Items) -> np.ndarray:
    """What one weight of each term is worth in each text."""
    own, width = [terms(t) for t in texts], len(items.places) + 1
    cells = np.concatenate([np.fromiter(map(items.places.get, t, repeat(width - 1)), np.int64, len(t)) + k * width for k, t in enumerate(own)])
    times = np.bincount(cells, minlength=len(texts) * width)
    times[width - 1 :: width] = 0  # all terms that no item has
    cells = np.nonzero(times)[0]
    times = times[cells]
    # Python's whole numbers, since the product can pass 64 bits on a very large corpus.
    length = np.array([50 + 50 * len(t) * items.documents // max(items.words, 1) for t in own])
    values = np.zeros((len(texts), width))
    values.ravel()[cells] = 10**9 * times // (1000 * times + 20 * length[cells // width])
    return values[:, :-1]


def _pairs(items: Items, values: np.ndarray, weakest: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves of items with the rows of ``values`` that may reach their weakest scores."""
    docs, alive = _levels(values, DOC_LEAF), np.ones((1, 1), bool)
    at = len(items.levels) - 1, len(docs) - 1
    least = [np.minimum.reduceat(weakest, np.arange(0, len(weakest), ITEM_LEAF))]
    while len(least) < len(items.levels):
        least.append(np.minimum.reduceat(least[-1], np.arange(0, len(least[-1]), FANOUT)))
    while True:
        i, d = np.nonzero(alive.any(1))[0], np.nonzero(alive.any(0))[0]
        alive[np.ix_(i, d)] &= items.levels[at[0]][i] @ docs[at[1]][d].T >= least[at[0]][i, None]
        if at == (0, 0) or not alive.any():
            break
        for axis, levels in enumerate((items.levels, docs)):
            if at[axis]:
                alive = np.repeat(alive, FANOUT, axis).take(range(len(levels[at[axis] - 1])), axis)
        at = max(at[0] - 1, 0), max(at[1] - 1, 0)
    if alive.any():
        for leaf in np.nonzero(alive.any(1))[0]:
            yield leaf, np.nonzero(np.repeat(alive[leaf], DOC_LEAF)[: len(values)])[0]


def _best(found: list[np.ndarray], most: int) -> np.ndarray:
    """The ``most`` best (item, doc, score) columns of each item, smaller ids first among equals."""
    item, doc, score = np.concatenate(found, 1)
    order = np.lexsort((doc, -score, item))
    starts = np.searchsorted(item[order], item[order])
    return np.stack((item, doc, score))[:, order[np.arange(len(order)) - starts < most]]


def _search(shared, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        weakest, found, held = items.floor.copy(), [np.zeros((3, 0), np.int64)], 0
        for batch in batches:
            for part in batches_of(batch, max(1, min(1024, BLOCK_CELLS // (len(items.places) + 1)))):
                ids, values = part.column("doc_id").to_numpy(), _values(part.column("text").to_pylist(), items)
                order = _by_likeness(values[:, items.common] > 0)
                ids, values = ids[order], values[order]
                for leaf, rows in _pairs(items, values, weakest):
                    columns, weights = items.leaves[leaf]
                    first = leaf * ITEM_LEAF
                    scores = (values[np.ix_(rows, columns)] @ weights).astype(np.int64)
                    d, i = np.nonzero(scores >= weakest[first : first + weights.shape[1]])
                    found.append(np.stack((i + first, ids[rows[d]], scores[d, i])))
                    held += len(d)
                if held > HELD or len(found) > 5_000:
                    found, held = [_best(found, most)], 0
                    item, _, score = found[0]
                    full = np.bincount(item, minlength=len(weakest)) >= most
                    lowest = np.full(len(weakest), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, item, score)
                    weakest[full] = np.maximum(weakest, lowest)[full]
        item, doc, score = _best(found, most)
        yield pa.record_batch([pa.array(c) for c in (item, items.ids[item], doc, score)], ["item", "item_id", "doc_id", "score"])

    return search


def _passes(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items with their terms, as many at a time as one pass takes."""
    held, own = [], set()
    for item, text in items.toLocalIterator():
        words = terms(text)
        if words:
            held.append((item, words))
            own.update(words)
        if len(own) >= PASS_TERMS:
            yield held
            held, own = [], set()
    if held:
        yield held


def best_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased.  Each term of an item counts once, rare ones
    for more, and a document's terms for less the longer it is.  Documents
    without a common term aren't returned; equal scores come by ``doc_id``.

    Null texts have no terms, and rows without an id are left out.  Documents that
    repeat are ranked each on their own.  Items that share an id are one item with
    the terms of all.  Extra columns are ignored; an empty table of either kind
    gives no rows.
    """
    spark, results = docs.sparkSession, []
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    asked = items.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")))
    for part in _passes(asked.orderBy("item_id")):
        places = {t: k for k, t in enumerate(sorted({t for _, own in part for t in own}))}
        counts = rows.select("text").mapInArrow(_count_terms(places), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        found = {r["term"]: r["n"] for r in counts.collect()}
        arranged = _arrange(part, found, places, found.get(-1, 0), found.get(-2, 0))

        def search(some: DataFrame) -> DataFrame:
            shared = spark.sparkContext.broadcast(arranged)
            hits = some.mapInArrow(_search(shared, most), "item long, item_id long, doc_id long, score long")
            return hits.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= most)

        for r in search(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)).where(F.col("rank") == most).collect():
            arranged.floor[r["item"]] = max(1, r["score"])
        results.append(search(rows).select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
