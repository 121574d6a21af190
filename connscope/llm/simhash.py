"""Near-duplicate texts by SimHash and an inverted index of byte positions.

A fingerprint is eight bytes.  Two that differ in at most d < 8 bits differ in
at most d bytes, so they share at least 8 - d bytes at the same positions:
the guaranteed count.  The index lists fingerprints under every choice of that
many positions with their bytes; pairs that meet there have their shared
positional bytes tallied, those that reach the count are verified by their
differing bits, and a pair is reported only where its first shared positions
are listed.

Equal fingerprints enter the index once.  A posting list too long for pairs
is linked through midpoints instead: two fingerprints differ in at most d
bits exactly if some value lies within ceil(d / 2) bits of one and floor(d / 2)
of the other, which takes work in proportion to the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import connected_components, free_name, settled, text_or_empty

#: Posting lists up to this length are compared in pairs, longer ones through midpoints.
PAIRED = 2_000
#: Midpoints held at once by a task.
MIDPOINTS = 8_000_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """64-bit SimHash of the text's word shingles, as an unsigned number."""
    import xxhash

    words = text.encode().lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = min(shingle, len(words))
    stops = (ends[last - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(stops), 65_536):
        part = stops[at : at + 65_536]
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[at : at + len(part)], part)), np.dtype(">u8"), len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", signed(text_or_empty()).alias("fp"))


def _byte_masks(count: int) -> list[int]:
    """The 64-bit masks of every choice of ``count`` of the eight bytes."""
    return [sum(0xFF << 8 * p for p in positions) for positions in combinations(range(8), count)]


def _local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _midpoint_links(values: np.ndarray, mask: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join ``values`` (equal under ``mask``) just as all pairs within ``bits`` would."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    near = lambda most: np.array([sum(c) for k in range(most + 1) for c in combinations(free, k)], np.uint64)
    wide, narrow = near(bits - bits // 2), near(bits // 2)
    even = len(wide) == len(narrow)
    passes = -(-len(values) * len(wide) * (1 if even else 2) // MIDPOINTS)
    a, b = [], []
    for turn in range(passes):
        found, owner, side = [], [], []
        for flips, which in ((wide, 0),) if even else ((wide, 0), (narrow, 1)):
            for at in range(0, len(values), 4096):
                points = values[at : at + 4096, None] ^ flips
                rows, columns = np.nonzero((points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == turn)
                found.append(points[rows, columns])
                owner.append(rows + at)
                side.append(np.full(len(rows), which, np.int8))
        found, owner, side = map(np.concatenate, (found, owner, side))
        order = np.lexsort((side, found))
        found, owner, side = found[order], owner[order], side[order]
        same = found[1:] == found[:-1]
        if even:
            a.append(owner[1:][same])
            b.append(owner[:-1][same])
        else:
            # A link needs one end on the narrow side: join every member of a point to its last narrow one.
            last = np.append(np.nonzero(~same)[0], len(found) - 1)
            group = np.concatenate(([0], np.cumsum(~same)))
            hub = owner[last][group]
            linked = (side[last] == 1)[group]
            a.append(owner[linked])
            b.append(hub[linked])
    return np.concatenate(a), np.concatenate(b)


def _paired_links(values: np.ndarray, run: np.ndarray, masks: np.ndarray, longest: int, bits: int, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of verified pairs within each run, each pair where its first ``count`` shared bytes are listed."""
    place = np.uint8(1) << np.arange(8, dtype=np.uint8)
    for step in range(1, longest):
        left = np.nonzero(run[step:] == run[:-step])[0]
        if not len(left):
            return
        differ = values[left] ^ values[left + step]
        shared = differ.view(np.uint8).reshape(-1, 8) == 0
        reached = shared.sum(1) >= count
        reached &= np.bitwise_count(differ) <= bits
        left, shared = left[reached], shared[reached]
        first = (shared & (np.cumsum(shared, 1) <= count)) @ place
        listed = (masks[left].view(np.uint8).reshape(-1, 8) != 0) @ place
        left = left[first == listed]
        yield left, left + step


def _index_links(bits: int, count: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(values, a, b):
            # What is connected stays so with one link for each fingerprint, however many pairs there are.
            lowest = _local_components(a, b, len(values))
            linked = np.nonzero(lowest != np.arange(len(values)))[0]
            ends = values[linked], values[lowest[linked]]
            return pa.record_batch([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

        def solve(masks, keys, values):
            starts = np.concatenate(([0], np.nonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1]))[0] + 1, [len(keys)]))
            lengths = np.diff(starts)
            run = np.repeat(np.arange(len(lengths)), lengths)
            listed = np.repeat(lengths, lengths)
            short = (listed > 1) & (listed <= PAIRED)
            if short.any():
                pairs = list(_paired_links(values[short], run[short], masks[short], int(listed[short].max()), bits, count))
                yield tree(values[short], *map(np.concatenate, zip(*pairs)))
            for k in np.nonzero(lengths > PAIRED)[0]:
                own = values[starts[k] : starts[k + 1]]
                yield tree(own, *_midpoint_links(own, int(masks[starts[k]]), bits))

        rest = None
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("mask", "key", "fp")]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            masks, keys, _ = columns
            # The last list may go on in the next batch.
            open_from = int(np.nonzero((masks != masks[-1]) | (keys != keys[-1]))[0][-1]) + 1 if len(keys) and ((masks != masks[-1]) | (keys != keys[-1])).any() else 0
            if open_from:
                yield from solve(*(c[:open_from] for c in columns))
            rest = [c[open_from:] for c in columns]
        if rest is not None and len(rest[0]):
            yield from solve(*rest)

    return links


def linked_fingerprints(distinct: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect the column ``fp`` just as all pairs within ``bits`` differing bits."""
    if not 0 < bits < 8:
        raise ValueError("bits must be from 1 to 7")
    count = 8 - bits
    masks = [m - 2**64 if m >= 2**63 else m for m in _byte_masks(count)]
    index = distinct.select("fp", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask")).select(
        "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"
    )
    return index.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(_index_links(bits, count), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``bits`` bits.  Texts with fewer words than a shingle are one
    shingle; texts without words, null ones too, have fingerprint 0 and are
    linked like any other.  Rows that repeat an id are one document.  Extra
    columns are ignored; an empty table gives no rows.
    """
    marked = settled(fingerprints(docs, shingle))
    lowest = settled(marked.groupBy("fp").agg(F.min("doc_id").alias("low")))
    links = linked_fingerprints(lowest.select("fp"), bits)
    named = (
        links.join(lowest.select(F.col("fp").alias("a"), F.col("low").alias("src")), "a")
        .join(lowest.select(F.col("fp").alias("b"), F.col("low").alias("dst")), "b")
        .where("src is not null and dst is not null")
    )
    components = connected_components(named)
    groups = lowest.join(components, F.col("low") == F.col("id"), "left").select("fp", F.coalesce("component", "low").alias("component_id"))
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with all its columns, less every row but the smallest id of each group that near duplicates link.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    key = free_name(docs, "__dropped")
    dropped = near_duplicates(docs, shingle, bits).where("doc_id > component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col(key), "left_anti")
