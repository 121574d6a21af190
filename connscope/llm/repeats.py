"""Remove byte strings that occur more than once, by depth-limited radix passes.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else.  Sorting all suffixes would settle that, but only their first
``length`` bytes matter, and most suffixes differ from all others early on.
So suffixes are ordered most significant part first, and only groups of equals
go on to the next pass:

1. Every window of ``length`` bytes holds an anchor, the ``GRAM`` bytes with
   the smallest hash in it.  Equal windows have equal anchors at equal places,
   so a window whose anchor occurs once is unique.  An anchor stands for all
   windows that hold it; if their joint bytes occur twice, so do they all.
2. The windows of the other repeated anchors are split into bands by the
   anchor's place.  A band whose common bytes are unique is done; one whose
   joint bytes occur twice is repeated.
3. The bands that are left are split again, down to single windows.

Each pass is one shuffle of places and digests, sorted so that equals are
neighbours and a task needs only the row before to tell.  Of a string that a
task meets more than twice, as in groups of copies, two rows are compared and
the others are known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import Workspace, batches_of, settled, text_or_empty

GRAM = 64
#: Windows in a band, pass by pass.
BANDS = (192, 48, 12, 3, 1)
#: Strings whose number of rows a task remembers.
REMEMBERED = 300_000
KEY = ["doc", "text_key"]
KEY_SCHEMA = "doc long, text_key long"
#: Window starts hashed at once; their places fit into the hash's low bits.
CHUNK = 1 << 19


def _windows_low(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows of ``length`` bytes."""
    width, places, hashes = length - GRAM + 1, [], []
    for start in range(0, len(data) - length + 1, CHUNK):
        part = data[start : start + CHUNK + length - 1]
        n = len(part) - GRAM + 1
        hashed = np.zeros(n, np.uint64)
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
        factor = 0x9E3779B97F4A7C15
        for k in range(0, GRAM, 8):
            hashed = (hashed ^ words[k : k + n]) * np.uint64(factor)
            hashed ^= hashed >> np.uint64(29)
        # The place in the low bits makes the leftmost of equals the smallest.
        placed = (hashed & ~np.uint64(2**21 - 1)) | np.arange(n, dtype=np.uint64)
        own = np.unique((_windows_low(placed, width) & np.uint64(2**21 - 1)).astype(np.int64))
        places.append(own + start)
        hashes.append(hashed[own])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def _band(place: int, size: int, length: int, low: int, high: int) -> tuple[int, int]:
    """Of the windows that start ``low`` to ``high`` bytes before ``place``, those inside the text."""
    return max(low, place + length - size), min(high, place)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    pack = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        for part in batches_of(batch, 1000):
            texts = pa.array([pack(x.as_py()) for x in part.column("content")], pa.binary())
            yield pa.record_batch([*(part.column(c) for c in (*KEY, "doc_id")), texts], [*KEY, "doc_id", "packed"])


def _per_text(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    """(text, key, other columns) of every document once; rows with equal keys share a partition."""
    import zstandard

    unpack, seen = zstandard.ZstdDecompressor().decompress, set()
    for batch in batches:
        for part in batches_of(batch, 500):
            for row in zip(*(part.column(c).to_pylist() for c in ("packed", *KEY, *columns))):
                if row[1:3] not in seen:
                    seen.add(row[1:3])
                    yield unpack(row[0]), *row[1:]


ROWS = pa.schema([
    ("doc", pa.int64()), ("text_key", pa.int64()), ("place", pa.int32()), ("low", pa.int32()), ("high", pa.int32()),
    ("common", pa.binary()), ("joint", pa.binary()), ("known", pa.bool_()),
])
ROWS_SQL = f"{KEY_SCHEMA}, place int, low int, high int, common binary, joint binary, known boolean"


def _emitted(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows in batches, with whether two others of this task already have the same joint bytes."""
    held, met = [], {}
    for row in rows:
        before = met.get(row[-1], 0)
        met[row[-1]] = before + 1
        held.append((*row, before > 1))
        if len(held) == 20_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), ROWS)], schema=ROWS)
            held = []
            if len(met) > REMEMBERED:
                met = {}
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), ROWS)], schema=ROWS)


def _anchor_rows(length: int):
    def rows(batches):
        import xxhash

        for data, doc, key in _per_text(batches, ()):
            places, hashes = anchors(data, length)
            for place, hashed in zip(places.tolist(), hashes.tolist()):
                low, high = _band(place, len(data), length, 0, length - GRAM)
                yield doc, key, place, low, high, hashed.to_bytes(8, "little"), xxhash.xxh3_128_digest(data[place - high : place - low + length], low << 16 | high)

    return lambda batches: _emitted(rows(batches))


def _band_rows(length: int, step: int):
    def rows(batches):
        import xxhash

        for data, doc, key, bands in _per_text(batches, ("bands",)):
            for band in bands:
                place = band["place"]
                for first in range(band["low"] // step * step, band["high"] + 1, step):
                    last = min(first + step - 1, length - GRAM)
                    low, high = max(first, band["low"]), min(last, band["high"])
                    common = xxhash.xxh3_64_digest(data[place - first : place - last + length], first)
                    yield doc, key, place, low, high, common, xxhash.xxh3_128_digest(data[place - high : place - low + length], low << 16 | high)

    return lambda batches: _emitted(rows(batches))


REPEATED, UNDECIDED, BESIDE = range(3)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is known of each row, from rows in the order of their common and joint bytes.

    Rows whose joint bytes recur are ``REPEATED``.  Others are ``UNDECIDED`` if
    their common bytes recur, and then one row of each repeated joint string
    with the same common bytes goes on ``BESIDE`` them, since single windows of
    the others may equal one of its windows.  All other rows are unique.
    """
    names = ["doc", "text_key", "place", "low", "high", "kind"]
    out = []

    def emit():
        batch = pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], names)
        out.clear()
        return batch

    last = common = joint = None
    shared = opened = recurs = False  # of the last row: another has its common bytes; one of those is undecided; another has its joint bytes
    waiting: list[tuple] = []

    def settle():
        """Decide the last row, once it is known what follows it."""
        nonlocal opened
        if last is None or recurs:
            return
        if shared:
            if not opened:
                opened = True
                out.extend((*w, BESIDE) for w in waiting)
                waiting.clear()
            out.append((*last, UNDECIDED))

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("common", "joint", "known", *names[:-1])]
        for now_common, now_joint, known, *row in zip(*columns):
            if known:
                out.append((*row, REPEATED))
                continue
            if now_common != common:
                settle()
                waiting.clear()
                shared = opened = recurs = False
            elif now_joint == joint:
                if not recurs:
                    out.append((*last, REPEATED))
                    if opened:
                        out.append((*last, BESIDE))
                    else:
                        waiting.append(tuple(last))
                out.append((*row, REPEATED))
                shared = recurs = True
            else:
                shared = True
                settle()
                recurs = False
            last, common, joint = row, now_common, now_joint
        if len(out) > 20_000:
            yield emit()
    settle()
    if out:
        yield emit()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in batches_of(batch, 500):
            sizes, removed, kept = [], [], []
            for packed, spans in zip(part.column("packed").to_pylist(), part.column("spans").to_pylist()):
                data, joined, rest, at = unpack(packed), [], [], 0
                for s in sorted(spans or (), key=lambda s: s["start"]):
                    if joined and s["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                    else:
                        joined.append(s)
                for s in joined:
                    rest.append(data[at : s["start"]])
                    at = s["end"]
                sizes.append(len(data))
                removed.append(joined)
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _compared(rows: DataFrame) -> DataFrame:
    """``kind`` of each row that isn't unique; rows known to be repeated are spread over all tasks."""
    meeting = F.when(F.col("known"), F.xxhash64("doc", "place")).otherwise(F.xxhash64("common"))
    return rows.repartition(meeting).sortWithinPartitions("common", "joint").mapInArrow(
        _compare, f"{KEY_SCHEMA}, place long, low long, high long, kind long"
    )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists the maximal runs of bytes covered by strings of
    ``length`` bytes that also start elsewhere, in the same text or another;
    overlaps count.  ``kept`` holds the bytes that are left, which may not be
    whole characters at the cuts.  A null text is empty.  Rows equal in id and
    text are one document, not copies of each other.  Extra columns are
    ignored; an empty table gives no rows.
    """
    if not 2 * GRAM <= length < 2**16:
        raise ValueError(f"length must be from {2 * GRAM} to 65535")
    spark = docs.sparkSession
    content = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64(text_or_empty()).alias("text_key"),
        F.col("doc_id").cast("long").alias("doc_id"), F.encode(text_or_empty(), "UTF-8").alias("content"),
    )
    # Packed texts stay where their rows' keys put them, so that later passes move only places, never texts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = content.mapInArrow(_packed, f"{KEY_SCHEMA}, doc_id long, packed binary").repartition(parts, *KEY).persist(StorageLevel.DISK_ONLY)
    once = texts.select(*KEY, "packed")

    tables = Workspace(spark, "repeats")
    found = tables.keep(_compared(once.mapInArrow(_anchor_rows(length), ROWS_SQL)))
    repeated = found.where(F.col("kind") == REPEATED)
    for step in BANDS:
        bands = found.where(F.col("kind") != REPEATED).groupBy(*KEY).agg(F.collect_set(F.struct("place", "low", "high")).alias("bands"))
        found = tables.keep(_compared(once.join(bands, KEY).mapInArrow(_band_rows(length, step), ROWS_SQL)))
        repeated = repeated.unionByName(found.where(F.col("kind") == REPEATED))

    span = F.struct((F.col("place") - F.col("high")).cast("int").alias("start"), (F.col("place") - F.col("low") + length).cast("int").alias("end"))
    spans = settled(repeated.groupBy(*KEY).agg(F.collect_set(span).alias("spans")))
    tables.close()
    return texts.join(spans, KEY, "left").select("doc_id", "packed", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary"
    )
