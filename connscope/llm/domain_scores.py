"""Score documents by cross-entropy difference between two word n-gram models.

A target model learns from texts of the wanted kind and a background model
from all texts.  Both count every word and every pair of neighbouring words
over one vocabulary, the words of the corpus, with the same smoothing, and the
background's counts are scaled to the target's total so that smoothing weighs
alike in both.  A word costs the mean of its loss on its own and its loss after
the word before it.  A document's score is its background loss less its target
loss: above zero, it reads more like the target.

The counts grow with the corpus, so no task holds a whole model.  The losses of
frequent n-grams, of which there can only be so many, go to every task, which
adds them up where the texts are.  The rarer ones of each chunk of texts are
dealt over groups by their digest.  A group counts its n-grams in both models and
sends the counts back to the chunks, where each document's losses are added up.
So no group grows with the frequency of one word or phrase, and what is shuffled
grows with the texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import WORD, batches_of, settled, text_or_empty

#: Words that a task packs at once, and n-grams in a group, about.
CHUNK_WORDS = 1_000_000
GROUP_GRAMS = 3_000_000

#: An n-gram is frequent if it is at least one in so many words, which also bounds how many there are.
ONE_IN = 1_000_000
#: Frequent pairs are those of a sample, one document in so many, that occur there this often or more.
SAMPLED, TIMES = 64, 8

#: Digests of rarer n-grams have so many bits more than it takes to number all n-grams, which keeps them apart.
SPARE_BITS = 20

#: A row holds either a chunk's n-grams in one group, how often each occurs and in which documents, or the chunk's
#: documents with the losses of their frequent n-grams.
LISTS = "part int, chunk long, grams binary, runs binary, docs binary, ids array<long>, n_bytes binary, sums binary"
COUNTS = "chunk long, runs binary, docs binary, ids array<long>, n_bytes binary, sums binary, counts binary"
SCORES = "doc_id long, n_bytes long, target_bits double, background_bits double"
KINDS = dict(part=pa.int32(), chunk=pa.int64(), grams=pa.binary(), runs=pa.binary(), docs=pa.binary(), ids=pa.list_(pa.int64()), n_bytes=pa.binary(), sums=pa.binary())
WANTED = -1  # the chunk of all target texts


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, list, np.ndarray]]:
    """Digests of the words of many texts, the words in each text, the texts' ids and their bytes.

    Every text with words begins with the empty word, which stands for its border.
    """
    import xxhash

    digest = xxhash.xxh64_intdigest
    words, sizes, ids, n_bytes, held = [], [], [], [], 0
    for batch in batches:
        for part in batches_of(batch, 500):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                data = text.encode()
                own = data.split()  # bytes: ASCII white space only
                if own:
                    own.insert(0, b"")
                words.append(np.fromiter(map(digest, own), np.uint64, len(own)))
                sizes.append(len(own))
                ids.append(doc_id)
                n_bytes.append(len(data))
                held += len(own) + 1
                if held >= most:
                    yield np.concatenate(words), np.array(sizes), ids, np.array(n_bytes)
                    words, sizes, ids, n_bytes, held = [], [], [], [], 0
    if held:
        yield np.concatenate(words), np.array(sizes), ids, np.array(n_bytes)


def _grams(words: np.ndarray) -> np.ndarray:
    """Digests of all words, which are even, and then of the pairs that begin with each, which are odd."""
    # The last word's pair is with the next text's border, which is the same for all texts.
    pairs = words * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, -1) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate((words & ~np.uint64(1), pairs | np.uint64(1)))


def _count_grams(most: int, pairs: bool, among: np.ndarray | None = None):
    """How often each task's texts have each word, or each pair; with ``among``, each of those n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, *_ in _chunks(batches, most):
            grams = _grams(words)
            if among is None:
                grams = grams[len(words) :] if pairs else grams[: len(words)]
            else:
                grams = grams[among[np.searchsorted(among, grams) % len(among)] == grams]
            seen, times = np.unique(grams, return_counts=True)
            for at in range(0, len(seen), 50_000):
                yield pa.record_batch([pa.array(seen[at : at + 50_000].view(np.int64)), pa.array(times[at : at + 50_000])], ["gram", "times"])

    return count


def _table(counted: DataFrame) -> np.ndarray:
    """Collected n-grams, of which there is a bounded number, and how often each occurs."""
    rows = counted.toArrow()
    return np.stack((rows["gram"].to_numpy().view(np.uint64), rows["times"].to_numpy().astype(np.uint64)))


def _losses(word: np.ndarray, counts: np.ndarray, vocabulary: int, target: int, background: int, smoothing: float) -> np.ndarray:
    """What n-grams cost in the target and in the background model, from how often both have them.

    ``word`` tells words from pairs.
    """
    counts = counts * np.array([[1.0], [target / max(background, 1)]])
    # A pair's loss is that of both words together less that of the first, which its own entry takes off.
    own = -np.log2(counts + smoothing)
    own[:, word] += np.log2(target + smoothing * vocabulary) + np.log2(counts[:, word] + smoothing * vocabulary)
    return own / 2


def _packed(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, compressed."""
    import zstandard

    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _row(**values) -> pa.RecordBatch:
    return pa.record_batch([pa.array([values.get(name)], kind) for name, kind in KINDS.items()], list(KINDS))


def _list_grams(parts: int, bits: int, wanted: bool, most: int, frequent):
    """Each chunk's documents and, for each of ``parts`` ranges of ``bits``-bit digests, its rarer n-grams."""
    edges = np.array([k * 2**bits // parts for k in range(parts)], np.uint64)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, losses = frequent.value
        for k, (words, sizes, ids, n_bytes) in enumerate(_chunks(batches, most)):
            chunk = WANTED if wanted else (TaskContext.get().partitionId() << 32) + k
            grams, docs = _grams(words), np.tile(np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes), 2)
            sums = np.zeros((2, len(sizes)))
            if len(known):
                places = np.searchsorted(known, grams) % len(known)
                common = known[places] == grams
                sums = np.stack([np.bincount(docs[common], own[places[common]], len(sizes)) for own in losses])
                grams, docs = grams[~common], docs[~common]
                del places, common
            if not wanted:
                yield _row(part=chunk % parts, chunk=chunk, ids=ids, n_bytes=_packed(n_bytes), sums=_packed(sums.ravel()))
            grams = grams >> np.uint64(64 - bits) & ~np.uint64(1) | grams & np.uint64(1)
            order = np.argsort(grams)
            docs, grams = docs[order], grams[order]
            starts = np.append(np.nonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])[0], len(grams))
            grams = grams[starts[:-1]]
            cuts = np.append(np.searchsorted(grams, edges), len(grams))
            for part in np.nonzero(np.diff(cuts))[0]:
                a, b = cuts[part], cuts[part + 1]
                yield _row(
                    part=int(part), chunk=chunk, grams=_packed(np.diff(grams[a:b], prepend=np.uint64(0))),
                    runs=_packed(np.diff(starts[a : b + 1]).astype(np.uint32)),
                    docs=None if wanted else _packed(docs[starts[a] : starts[b]]),
                )

    return lists


def _count_lists(rows: pa.Table) -> pa.Table:
    """A group's rows with how often the target and the background have each n-gram; ``runs`` are odd for pairs then."""
    texts = rows.filter(pc.is_valid(rows["ids"]))
    rows = rows.filter(pc.is_null(rows["ids"]))
    lists = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in rows["grams"].to_pylist()]
    runs = [_unpacked(r, np.uint32) for r in rows["runs"].to_pylist()]
    grams, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]), return_inverse=True)
    places = np.split(places, np.cumsum([len(x) for x in lists])[:-1]) if lists else []
    wanted = [chunk == WANTED for chunk in rows["chunk"].to_pylist()]
    counts = np.zeros((2, len(grams)), np.uint32)
    for target, place, run in zip(wanted, places, runs):
        counts[0 if target else 1][place] += run  # a list has each n-gram once
    runs = [_packed(run * np.uint32(2) + (own & np.uint64(1)).astype(np.uint32)) for own, run in zip(lists, runs)]
    found = [None if target else _packed(counts[:, place].ravel()) for target, place in zip(wanted, places)]
    rows = rows.set_column(rows.column_names.index("runs"), "runs", pa.array(runs, pa.binary())).append_column("counts", pa.array(found, pa.binary()))
    texts = texts.append_column("counts", pa.nulls(len(texts), pa.binary()))
    return pa.concat_tables([texts, rows.filter(pc.is_valid(rows["counts"]))]).drop_columns(["part", "grams"])


def _sum_losses(*model):
    """The losses of a chunk's documents."""

    def losses(rows: pa.Table) -> pa.Table:
        texts = rows.filter(pc.is_valid(rows["ids"])).to_batches()[0]
        rows = rows.filter(pc.is_null(rows["ids"]))
        sums = _unpacked(texts["sums"][0].as_py(), float).reshape(2, -1)
        if len(rows):
            runs, docs = (np.concatenate([_unpacked(x, np.uint32) for x in rows[c].to_pylist()]) for c in ("runs", "docs"))
            counts = np.concatenate([_unpacked(x, np.uint32).reshape(2, -1) for x in rows["counts"].to_pylist()], 1)
            own = _losses(runs & 1 == 0, counts, *model)
            sums = np.stack([s + np.bincount(docs, np.repeat(o, runs >> 1), len(s)) for s, o in zip(sums, own)])
        columns = texts["ids"][0].values, pa.array(_unpacked(texts["n_bytes"][0].as_py(), np.int64)), *map(pa.array, sums)
        return pa.table(columns, ["doc_id", "n_bytes", "target_bits", "background_bits"])

    return losses


def score(docs: DataFrame, target: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``doc_id, n_bytes, target_loss, background_loss, score`` for every row of ``docs(doc_id, text)``.

    ``target(text)`` holds texts of the wanted kind; all of ``docs`` make up the
    background.  ``smoothing`` is added to the count of every n-gram.  Losses
    are bits a byte.  Null texts and those without words, and all texts if
    there is no target text, score 0.  Extra columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    wanted = settled(target.select(F.lit(0).cast("long").alias("doc_id"), text_or_empty().alias("text")))

    def count(some: DataFrame, pairs: bool = False, among: np.ndarray | None = None) -> DataFrame:
        found = some.mapInArrow(_count_grams(CHUNK_WORDS, pairs, among), "gram long, times long")
        return found.groupBy("gram").agg(F.sum("times").alias("times"))

    words = settled(count(texts))
    known, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    length = F.regexp_count("text", F.lit(WORD))
    learnt = wanted.where(length > 0).agg(F.coalesce(F.sum(length + 1), F.lit(0))).first()[0]  # a border counts as a word
    model = known + 1, learnt, total, smoothing  # words that only target texts have count as one more word

    common = count(texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)) == 0), pairs=True).where(
        (F.col("times") >= TIMES) & (F.col("times") * SAMPLED * ONE_IN >= total)
    )
    counts = [_table(words.where(F.col("times") * ONE_IN >= total)), _table(common)]
    counts[1] = _table(count(texts, among=np.sort(counts[1][0]))) if len(counts[1][0]) else counts[1]
    grams, times = np.concatenate(counts, 1)
    order = np.argsort(grams)
    grams, times = grams[order], np.stack((np.zeros(len(grams)), times[order]))
    if len(grams):
        held, often = _table(count(wanted, among=grams))
        times[0, np.searchsorted(grams, held)] = often
    frequent = spark.sparkContext.broadcast((grams, _losses(grams & np.uint64(1) == 0, times, *model)))

    parts = max(1, -(-2 * total // GROUP_GRAMS))
    bits = min(64, (2 * total).bit_length() + SPARE_BITS)
    lists = texts.mapInArrow(_list_grams(parts, bits, False, CHUNK_WORDS, frequent), LISTS).unionByName(
        wanted.mapInArrow(_list_grams(parts, bits, True, CHUNK_WORDS, frequent), LISTS)
    )
    sums = lists.groupBy("part").applyInArrow(_count_lists, COUNTS).groupBy("chunk").applyInArrow(_sum_losses(*model), SCORES)
    size = F.greatest("n_bytes", F.lit(1))
    return sums.select(
        "doc_id", "n_bytes", (F.col("target_bits") / size).alias("target_loss"), (F.col("background_bits") / size).alias("background_loss")
    ).withColumn("score", F.col("background_loss") - F.col("target_loss"))
