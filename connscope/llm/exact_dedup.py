"""Exact duplicates by Patricia-trie owners.

Texts are equal when they agree after every run of white space becomes one
space.  Each map task first inserts its texts into a small trie, so of many
copies one leaves the task.  Texts then meet in partitions by length and
content hash, where a task inserts the full byte strings into a compressed
radix trie; each terminal node holds the smallest id and the number of rows.
A trie that outgrows its memory moves whole subtrees to the task's temporary
file and finishes them one after another.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import batches_of, free_name, text_or_empty

#: Bytes of text that one task's trie holds before it writes subtrees out.
TRIE_BYTES = 96 << 20
NODE_BYTES = 250  # Python's own memory for a node


def normalised(text: Column) -> Column:
    # A single space already is what it should become, so only other runs are replaced.
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the prefix that ``a`` shares with ``b[start:]``."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Compressed radix trie from byte strings to (smallest id, count).

    A node is ``[label, children by first byte, entry or None]``.
    """

    def __init__(self, most_bytes: int = TRIE_BYTES):
        self.most_bytes, self.bytes = most_bytes, 0
        self.root = [b"", {}, None]
        self.spilled: dict[bytes, object] = {}

    def add(self, key: bytes, low: int | None, count: int) -> None:
        for prefix, file in self.spilled.items():
            if key.startswith(prefix):
                pickle.dump((key, low, count), file)
                return
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                self.bytes += len(key) - at + NODE_BYTES
            elif not key.startswith(child[0], at):
                shared = _common(child[0], key, at)
                fork = node[1][key[at]] = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                self.bytes += NODE_BYTES
                child = fork
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = [low, count]
        else:
            known = node[2][0]
            node[2] = [low if known is None else known if low is None else min(known, low), node[2][1] + count]

    def full(self) -> bool:
        return self.bytes > self.most_bytes

    @staticmethod
    def _walk(node: list, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        waiting = [(node, prefix)]
        while waiting:
            node, prefix = waiting.pop()
            key = prefix + node[0]
            if node[2] is not None:
                yield key, *node[2]
            waiting += [(child, key) for child in node[1].values()]

    def spill(self) -> None:
        """Move the heaviest subtree below the first fork to a file of this task."""
        node, prefix = self.root, b""
        while len(node[1]) == 1 and node[2] is None:
            node = next(iter(node[1].values()))
            prefix += node[0]
        weight = {b: sum(len(n[0]) + NODE_BYTES for n in self._nodes(child)) for b, child in node[1].items()}
        if len(weight) + (node[2] is not None) < 2:
            self.most_bytes *= 2  # one single text: there is nothing to split
            return
        heaviest = max(weight, key=weight.get)
        file = tempfile.TemporaryFile()
        for entry in self._walk(node[1].pop(heaviest), prefix):
            pickle.dump(entry, file)
        self.spilled[prefix + bytes([heaviest])] = file
        self.bytes -= weight[heaviest]

    @staticmethod
    def _nodes(node: list) -> Iterator[list]:
        waiting = [node]
        while waiting:
            yield (node := waiting.pop())
            waiting += node[1].values()

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every string with its entry; empties the trie, then finishes each spilled subtree."""
        yield from self._walk(self.root, b"")
        self.root, self.bytes = [b"", {}, None], 0
        for file in self.spilled.values():
            part = Trie(self.most_bytes)
            file.seek(0)
            while True:
                try:
                    entry = pickle.load(file)
                except EOFError:
                    break
                part.add(*entry)
                if part.full():
                    part.spill()
            file.close()
            yield from part.items()
        self.spilled = {}


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int | None, int]]:
    for part in batches_of(batch, 256):
        yield from zip(*(part.column(c).to_pylist() for c in ("content", "low", "rows")))


def _flushed(trie: Trie, emit) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for entry in trie.items():
        held.append(entry)
        size += len(entry[0])
        if size > 8 << 20 or len(held) >= 10_000:
            yield emit(held)
            held, size = [], 0
    if held:
        yield emit(held)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(entries):
        content, low, rows = zip(*entries)
        return pa.record_batch([pa.array(content, pa.binary()), pa.array(low, pa.int64()), pa.array(rows, pa.int64())], ["content", "low", "rows"])

    trie = Trie(TRIE_BYTES // 4)
    for batch in batches:
        for entry in _rows(batch):
            trie.add(*entry)
            if trie.full():
                yield from _flushed(trie, emit)
    yield from _flushed(trie, emit)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(entries):
        digests = [hashlib.sha256(content).hexdigest() for content, _, _ in entries]
        return pa.record_batch(
            [pa.array(digests), pa.array([e[1] for e in entries], pa.int64()), pa.array([e[2] for e in entries], pa.int64())],
            ["text_sha256", "keep_id", "group_size"],
        )

    trie = Trie()
    for batch in batches:
        for entry in _rows(batch):
            trie.add(*entry)
            if trie.full():
                trie.spill()
    yield from _flushed(trie, emit)


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``keep_id``, ``group_size``."""
    contents = docs.select(
        F.encode(normalised(text_or_empty()), "UTF-8").alias("content"), F.col("doc_id").cast("long").alias("low"), F.lit(1).cast("long").alias("rows")
    )
    combined = contents.mapInArrow(_combine, "content binary, low long, rows long")
    return combined.repartition(F.octet_length("content"), F.xxhash64("content")).mapInArrow(
        _own, "text_sha256 string, keep_id long, group_size long"
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text)``.

    The row with the smallest id of each group of equal texts stays.  A null
    text equals an empty one.  Null ids never win over others; rows that repeat
    an id within a group stay or go together.  Extra columns are ignored; an
    empty table gives no rows.
    """
    # Most texts stand alone, so only repeated ones take part in the join.
    repeated = text_owners(docs).where("group_size > 1")
    digests = docs.select("doc_id", F.sha2(F.encode(normalised(text_or_empty()), "UTF-8"), 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(repeated, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the rows whose text a smaller id also has."""
    key, of_text = free_name(docs, "__dropped"), free_name(docs, "__digest")
    dropped = exact_groups(docs).where("not kept").select(F.col("doc_id").alias(key), F.col("text_sha256").alias(of_text)).distinct()
    # An id can stand for several texts, of which only the copies go.
    digest = F.sha2(F.encode(normalised(text_or_empty()), "UTF-8"), 256)
    return docs.join(dropped, (F.col("doc_id") == F.col(key)) & (digest == F.col(of_text)), "left_anti")
