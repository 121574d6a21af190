"""The language of a text, from averaged embeddings of hashed subwords.

A text is lower-cased, and everything but letters becomes a space.  Each string
of two to four bytes inside a word, its borders included, is hashed to a bucket
with an embedding.  The mean embedding of a text goes through a linear softmax.
Embeddings and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled texts, in which languages weigh alike.

Both layers are linear, so the trained model comes down to one row of weights a
bucket, and a text's scores to their mean.  A part of the sample isn't trained
on.  It calibrates the probabilities, and the probability below which a guess
is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import batches_of, text_or_empty

#: Labelled texts that the model learns from, about, however many there are.
LEARNT_TEXTS = 6_000
BUCKETS, WIDTH, SIZES = 2**15, 16, (2, 3, 4)  # buckets are a power of two
EPOCHS, RATE = 5, 2.0
WINDOW = 2**20  # bytes that are hashed at once
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"


def _letters(text: str) -> bytes:
    return b" " + NOT_LETTERS.sub(" ", text.lower()).strip().encode(errors="replace") + b" "


def _subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of the subwords that start at each byte, for each size and window: (first place, places, buckets)."""
    data = np.append(data, np.full(max(SIZES), 32, np.uint8))
    for at in range(0, len(data) - max(SIZES), WINDOW):
        part = data[at : at + WINDOW + max(SIZES)]
        n, space = len(part) - max(SIZES), part == 32
        key, inside = part[:n].astype(np.uint32), np.ones(n, bool)
        for size in range(2, max(SIZES) + 1):
            last = slice(size - 1, size - 1 + n)
            key = (key << np.uint32(8)) | part[last]
            if size > 2:
                inside &= ~space[size - 2 : size - 2 + n]  # a space only at either end
            if size in SIZES:
                places = np.nonzero(inside & ~(space[:n] & space[last]) if size == 2 else inside)[0]
                mixed = (key[places] + np.uint32(size)) * np.uint32(0x9E3779B1)
                yield at, places, (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its buckets and how often it has them, which no text's length makes large."""
    for batch in batches:
        for part in batches_of(batch, 200):
            out = []
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                counts = np.zeros(BUCKETS, np.int64)
                for _, _, buckets in _subwords(np.frombuffer(_letters(text), np.uint8)):
                    counts += np.bincount(buckets, minlength=BUCKETS)
                held = np.nonzero(counts)[0].astype(np.int32)
                out.append((lang, held.tobytes(), counts[held].astype(np.float32).tobytes()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.binary(), pa.binary()))], ["lang", "buckets", "counts"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[tuple[int, np.ndarray, np.ndarray]], languages: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each bucket and of each language alone, from (language, buckets, shares) of every text."""
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    layer, bias = random.normal(0, 0.3, (WIDTH, languages)), np.zeros(languages)
    even = len(texts) / (languages * np.maximum(np.bincount([t[0] for t in texts], minlength=languages), 1))
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(texts)):
            language, buckets, shares = texts[k]
            mean = shares @ embeddings[buckets]
            error = _softmax(mean @ layer + bias)
            error[language] -= 1
            error *= RATE * (1 - done / steps) * min(even[language], 5.0)
            # A text's shares are small; divided by their squares' sum, a step moves its mean as far as the layer's.
            embeddings[buckets] -= np.outer(shares / (shares @ shares), layer @ error) * 0.1
            layer -= np.outer(mean, error) * 0.1
            bias -= error * 0.01
            done += 1
    return embeddings @ layer, bias


def _calibrated(scores: np.ndarray, right: np.ndarray, precision: float) -> tuple[float, float]:
    """The factor for scores that makes the right languages likeliest, and the least probability to accept.

    Accepted guesses are right in ``precision`` of the cases, if any bound brings that about.
    """
    if not len(right):
        return 1.0, 0.0
    factors = np.geomspace(0.02, 50, 60)
    loss = [-np.log(np.maximum(_softmax(scores * f)[np.arange(len(right)), right], 1e-12)).mean() for f in factors]
    factor = float(factors[int(np.argmin(loss))])
    chances = _softmax(scores * factor)
    order = np.argsort(-chances.max(1), kind="stable")
    correct = np.cumsum((chances.argmax(1) == right)[order]) / np.arange(1, len(right) + 1)
    good = np.nonzero(correct >= precision)[0]
    return factor, float(chances.max(1)[order][good[-1]]) if len(good) else 1.0


def identify(docs: DataFrame, labelled: DataFrame, precision: float = 0.99) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, learnt from ``labelled(doc_id, text, lang)``.

    ``lang_pred`` is the likeliest language and ``score`` its probability.
    ``accepted`` is false where that is too low for guesses to be right in
    ``precision`` of the cases.  A text that is null or has no letter is ``und``
    with score 0, as every text is if nothing is labelled.  Labelled rows without
    language or letters are ignored.  All other columns of ``docs`` stay, but for
    those with the results' names; an empty table gives no rows.
    """
    spark = docs.sparkSession
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    place, sample, weights = {x: k for k, x in enumerate(languages)}, [], np.zeros((BUCKETS, 0))
    if languages:
        # As many texts of each language, or all that there are: one pass, and no text is shuffled.
        quota = max(1, LEARNT_TEXTS // len(languages))
        shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, quota / n))])
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < F.element_at(shares, F.col("lang")) * 10**6)
        counted = chosen.select("lang", "text").mapInArrow(_count_subwords, "lang string, buckets binary, counts binary")
        for lang, buckets, counts in sorted(map(tuple, counted.toLocalIterator())):
            counts = np.frombuffer(counts, np.float32).astype(float)
            sample.append((place[lang], np.frombuffer(buckets, np.int32), counts / counts.sum()))
        aside = [t for k, t in enumerate(sample) if k % 5 == 4]
        weights, bias = train([t for k, t in enumerate(sample) if k % 5 != 4], len(languages))
        scores = np.array([s @ weights[b] + bias for _, b, s in aside]).reshape(len(aside), len(languages))
        factor, least = _calibrated(scores, np.array([t[0] for t in aside], int), precision)
        weights, bias = weights * factor, bias * factor
        model = spark.sparkContext.broadcast((np.ascontiguousarray(weights.T), bias))

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        weights, bias = model.value
        parts = [_letters(t) for t in texts]
        borders = np.cumsum([0, *map(len, parts)])
        sums, counts = np.zeros((len(parts), len(bias))), np.zeros(len(parts))
        for at, places, buckets in _subwords(np.frombuffer(b"".join(parts), np.uint8)):
            # Places ascend, so each text's are one run of them.
            runs = np.searchsorted(places, borders - at)
            counts += np.diff(runs)
            for k, own in enumerate(weights):
                sums[:, k] += np.diff(np.append(0, np.cumsum(own[buckets]))[runs])
        chances = _softmax(sums / np.maximum(counts, 1)[:, None] + bias)
        return pd.DataFrame({"lang_pred": np.array(languages, object)[chances.argmax(1)], "score": chances.max(1)})

    rows = docs.drop("lang_pred", "score", "accepted")
    if not languages:
        return rows.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    guessed, written = guess(text_or_empty()), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.select("*", guessed.alias("__guess")).select(
        *rows.columns,
        F.when(written, F.col("__guess.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(written, F.col("__guess.score")).otherwise(0.0).alias("score"),
        (written & (F.col("__guess.score") >= least)).alias("accepted"),
    )
