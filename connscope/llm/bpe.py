"""Byte-level BPE encoding and decoding through a table of distinct words.

A word is a run of letters and digits or of punctuation with the one space
before it, or a run of white space.  Byte-level BPE never merges across these
borders, so a text's ids are its words' ids one after another.  Where a border
is in doubt, as around apostrophes, all up to the next white space is one word.

The words of all texts are counted, and each of the most frequent is encoded
once into a table of bounded size that every task holds.  Their ids come back
to the texts by position.  The long tail of rare words is encoded where it
stands, each word once for a thousand texts: to join it from a table, all
texts would have to be shuffled.  Decoding joins each id to its piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.common import Workspace, batches_of, text_or_empty

#: The characters that the tokenizer's split pattern takes for white space (Unicode's White_Space).
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Letters and digits, and punctuation, between which every tokenizer of this kind splits.
PLAIN = "A-Za-z0-9\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"
MARKS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
#: Words in the table that every task holds.
FREQUENT_WORDS = 200_000
#: Texts whose rare words are encoded together.
TEXTS = 1_000
COUNTED_WORDS = 200_000  # distinct words that a task counts before it passes them on


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text; the path may be local to the driver or one that Spark reads."""
    try:
        with open(path, encoding="utf-8") as file:
            return file.read()
    except FileNotFoundError:
        return spark.read.text(path, wholetext=True).first()[0]


def _split(special: list[str]) -> Callable[[str], list[str]]:
    word = (
        rf" ?[{PLAIN}]+(?![^{WHITE}{MARKS}])| ?[{MARKS}]+(?![^{WHITE}{PLAIN}])| ?[^{WHITE}]+"
        rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
    )
    words = re.compile(word).findall
    marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def split(text: str) -> list[str]:
        if marks is None or not marks.search(text):
            return words(text)
        # Special tokens are cut out first, and the text on either side is split by itself.
        return [w for k, part in enumerate(marks.split(text)) for w in ([part] if k % 2 else words(part))]

    return split


def _special_tokens(tokenizer_json: str) -> list[str]:
    j = json.loads(tokenizer_json)
    kind = (j.get("pre_tokenizer") or {}).get("type")
    if kind != "ByteLevel" or j["pre_tokenizer"].get("add_prefix_space") or j.get("normalizer"):
        raise ValueError("the word table needs a byte-level tokenizer without normaliser or prefix space")
    added = j.get("added_tokens") or []
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("special tokens that take in their surroundings aren't supported")
    return [t["content"] for t in added]


def _count_words(special: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = _split(special), Counter()

        def flush():
            entries = iter(seen.items())
            while part := list(islice(entries, 20_000)):
                words, times = zip(*part)
                yield pa.record_batch([pa.array(words), pa.array(times, pa.int64())], ["word", "times"])
            seen.clear()

        for batch in batches:
            for part in batches_of(batch, 200):
                for text in part.column("text"):
                    seen.update(split(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield from flush()
        yield from flush()

    return count


def _tokenizer(tokenizer_json: str):
    # Spark already runs a task on every core; threads of the library's own would only hold memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(tokenizer, words: list[str]) -> list[np.ndarray]:
    parts = (words[at : at + 1000] for at in range(0, len(words), 1000))
    return [np.array(c.ids, "<i4") for part in parts for c in tokenizer.encode_batch(part, add_special_tokens=False)]


def _encode_words(tokenizer_json: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            ids = _encoded(tokenizer, batch.column("word").to_pylist())
            yield pa.record_batch([batch.column("word"), pa.array([x.tobytes() for x in ids], pa.binary())], ["word", "ids"])

    return encode


def word_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``word, times`` for every distinct word of ``docs.text``."""
    counted = docs.select(text_or_empty().alias("text")).mapInArrow(_count_words(_special_tokens(tokenizer_json)), "word string, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def frequent_words(words: DataFrame, tokenizer_json: str, most: int = FREQUENT_WORDS) -> pa.Table:
    """``word, ids`` of the most frequent words, at most ``most``, each encoded once."""
    sizes = words.where("times > 1").groupBy("times").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("times"))
    held, least = 0, 2**62
    for times, count in sizes.limit(most).toLocalIterator():
        if held + count > most:
            break
        held, least = held + count, times
    return words.where(F.col("times") >= least).select("word").mapInArrow(_encode_words(tokenizer_json), "word string, ids binary").toArrow()


class _WordTable:
    """Numbers of the known words, and where each number's ids start in one long array."""

    def __init__(self, words: list[str], ids: bytes, sizes: np.ndarray):
        self.number = dict(zip(words, range(len(words))))
        self.ids, self.sizes = np.frombuffer(ids, "<i4"), sizes
        self.starts = np.cumsum(sizes) - sizes

    def encode(self, texts: Iterable[list[str]], tokenizer) -> list[np.ndarray]:
        """The ids of each text, given as its words."""
        rare: dict[str, int] = {}
        numbers = []
        for words in texts:
            own = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
            for k in np.nonzero(own < 0)[0].tolist():
                own[k] = rare.setdefault(words[k], len(self.number) + len(rare))
            numbers.append(own)
        more = _encoded(tokenizer, list(rare)) if rare else []
        sizes = np.concatenate([self.sizes, np.array([len(x) for x in more], np.int64)])
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes[len(self.sizes) :]) - sizes[len(self.sizes) :]])
        ids = np.concatenate([self.ids, *more])
        return [ids[_places(starts[own], sizes[own])] for own in numbers]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _encoder(docs: DataFrame, tokenizer_json: str, frequent: int):
    """A function from batches of ``doc_id, text`` to batches of ``doc_id, ids``."""
    spark, special = docs.sparkSession, _special_tokens(tokenizer_json)
    tables = Workspace(spark, "words")
    table = frequent_words(tables.keep(word_counts(docs, tokenizer_json)), tokenizer_json, frequent)
    tables.close()
    sizes = pc.binary_length(table.column("ids")).to_numpy().astype(np.int64) // 4
    shared = spark.sparkContext.broadcast((table.column("word").to_pylist(), b"".join(table.column("ids").to_pylist()), sizes))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split, tokenizer = _WordTable(*shared.value), _split(special), _tokenizer(tokenizer_json)
        for batch in batches:
            for part in batches_of(batch, TEXTS):
                ids = words.encode((split(t.as_py()) for t in part.column("text")), tokenizer)
                for at in range(0, len(ids), 250):
                    own = ids[at : at + 250]
                    offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32))
                    lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(own)))
                    yield pa.record_batch([part.column("doc_id").slice(at, 250), lists], ["doc_id", "ids"])

    return coded


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))


def encode(docs: DataFrame, tokenizer_json: str, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``, as the tokenizer encodes the text without adding tokens.

    A null text is empty and has no ids.  Repeated rows give repeated rows.
    Extra columns are ignored; an empty table gives no rows.
    """
    return _texts(docs).mapInArrow(_encoder(docs, tokenizer_json, frequent), "doc_id long, ids array<int>")


def pieces(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    j = json.loads(tokenizer_json)
    table = {i: bytes(shown[c] for c in piece) for piece, i in j["model"]["vocab"].items() if all(c in shown for c in piece)}
    return table | {t["id"]: t["content"].encode() for t in j.get("added_tokens") or []}


def _piece_table(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces end to end, with each id's start and size; the last place stands for unknown ids."""
    known = pieces(tokenizer_json)
    size = np.zeros(max(known, default=0) + 2, np.int64)
    size[list(known)] = [len(p) for p in known.values()]
    return np.frombuffer(b"".join(known[i] for i in sorted(known)), np.uint8), np.cumsum(size) - size, size


def _joined(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> str:
    data, start, size = table
    place = np.where((ids >= 0) & (ids < len(size)), ids, len(size) - 1)
    return data[_places(start[place], size[place])].tobytes().decode("utf-8", "replace")


def decode(coded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``coded(ids, ...)`` with ``decoded``, the text that the ids stand for.

    The id-to-piece table has the vocabulary's bounded size, so it is joined
    in every task.  Bytes that aren't UTF-8 become U+FFFD; null ids give an
    empty text, and unknown ids add nothing.
    """
    shared = coded.sparkSession.sparkContext.broadcast(_piece_table(tokenizer_json))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([_joined(x.values.to_numpy(zero_copy_only=False), shared.value) if x.is_valid else "" for x in ids], pa.string())

    return coded.withColumn("decoded", text("ids"))


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` of every text, encoded and decoded again in one pass.

    A text survived the round trip if ``decoded_sha256`` is its own SHA-256.
    """
    coded = _encoder(docs, tokenizer_json, FREQUENT_WORDS)
    shared = docs.sparkSession.sparkContext.broadcast(_piece_table(tokenizer_json))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coded(batches):
            ids = [x.values.to_numpy(zero_copy_only=False) for x in batch.column("ids")]
            digests = [[hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], [hashlib.sha256(_joined(x, shared.value).encode()).hexdigest() for x in ids]]
            columns = [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), *(pa.array(d, pa.string()) for d in digests), batch.column("ids")]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return _texts(docs).mapInArrow(checked, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")
