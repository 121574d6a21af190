"""Toxicity scores from a weighted finite-state pattern grammar.

Each clause of a text is read as a string of symbols: insult, threat, target
(someone addressed or spoken of), negation, report (words that quote others)
and anything else.  Small transducers rewrite that string: one marks insults
and threats that are negated, one those that are reported, one those aimed at
a target before them.  Their composition is a single machine that reads a
clause once and says which kinds of abuse it holds; a target that comes after
the abuse counts as well.  Abuse without any target is a kind of its own, whose
weight is learnt like the others'.

What counts as an insult comes from a short general list and from labelled
texts: words and word beginnings that occur in toxic texts far more often than
chance allows.  Beginnings cover inflected forms, in any language the labels
cover.  How much each kind of abuse weighs is fitted on the same texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.llm.common import settled, text_or_empty

#: Most labelled texts that the grammar's words and weights are learnt from.
TRAINING_TEXTS = 20_000
STEMS = (4, 5, 6, 7)  # lengths of the word beginnings that are tried
LEARNT_WORDS = 5_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
GENERAL = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers scum trash filth worthless pathetic disgusting coward imbecile",
    THREAT: "kill murder hurt destroy beat strangle stab shoot burn",
    TARGET: "you your yours yourself he him his she her they them their these those",
    NEGATION: "not no never neither nor without isn aren wasn weren don doesn didn won",
    REPORT: "said says say called calls wrote writes claimed claims quoted quote reported reportedly allegedly",
}
CLAUSE_END = ".,;:!?\n"
NEGATED_WORDS = 3  # words that a negation reaches

# Symbols that only the transducers write: an insult or threat with what holds of it.
NEGATED, REPORTED, AIMED = 8, 16, 32
KINDS = [(s, f) for s in (INSULT, THREAT) for f in (0, AIMED, NEGATED, REPORTED)]


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine that writes one symbol for each it reads."""

    step: dict[tuple[int, int], tuple[int, int]]  # (state, symbol read) -> (state, symbol written)

    def then(self, other: Transducer) -> Transducer:
        """One machine that writes what ``other`` makes of this one's output."""
        number, waiting, step = {(0, 0): 0}, [(0, 0)], {}
        symbols = sorted({symbol for _, symbol in self.step})
        while waiting:
            here = waiting.pop()
            for symbol in symbols:
                mine, written = self.step[here[0], symbol]
                theirs, final = other.step[here[1], written]
                if (mine, theirs) not in number:
                    number[mine, theirs] = len(number)
                    waiting.append((mine, theirs))
                step[number[here], symbol] = number[mine, theirs], final
        return Transducer(step)


def _abuse(symbol: int) -> bool:
    return symbol & 7 in (INSULT, THREAT)


ALPHABET = [*range(6), *(s | f for s in (INSULT, THREAT) for f in (NEGATED, REPORTED, NEGATED | REPORTED))]


def grammar() -> Transducer:
    """Negation, then reported speech, then targets, as one machine."""
    negation = {
        (left, s): (NEGATED_WORDS if s == NEGATION else max(left - 1, 0), s | NEGATED if left and _abuse(s) else s)
        for left in range(NEGATED_WORDS + 1) for s in range(6)
    }
    report = {(on, s): (int(on or s == REPORT), s | REPORTED if on and _abuse(s) else s) for on in (0, 1) for s in ALPHABET}
    aim = {(on, s): (int(on or s == TARGET), s | AIMED if on and _abuse(s) else s) for on in (0, 1) for s in ALPHABET}
    return Transducer(negation).then(Transducer(report)).then(Transducer(aim))


class Scorer:
    """Counts of each kind of abuse in a text, for given words and word beginnings."""

    def __init__(self, learnt: dict[str, float]):
        self.symbol = {w: s for s, words in GENERAL.items() for w in words.split()}
        self.whole = {w[1:] for w in learnt if w[0] == "="}
        self.stems = {w for w in learnt if w[0] != "="}
        self.lengths = sorted({len(w) for w in self.stems})
        self.abusive = {w for w, s in self.symbol.items() if s in (INSULT, THREAT)} | self.whole
        self.machine = grammar().step
        self.seen: dict[str, bool] = {}
        self.words = re.compile(r"\w+").findall
        self.tokens = re.compile(rf"\w+|[{re.escape(CLAUSE_END)}]").findall

    def _is_abusive(self, word: str) -> bool:
        known = self.seen.get(word)
        if known is None:
            known = word in self.abusive or any(word[:n] in self.stems for n in self.lengths)
            if len(self.seen) < 500_000:
                self.seen[word] = known
        return known

    def kinds(self, text: str) -> np.ndarray:
        """Counts by kind, in the order of ``KINDS``, then the number of words."""
        text = text.lower()
        words = self.words(text)
        counts = np.zeros(len(KINDS) + 1)
        counts[-1] = len(words)
        if not any(map(self._is_abusive, set(words))):
            return counts
        found, clause, state = Counter(), [], 0
        for token in [*self.tokens(text), "\n"]:
            if token in CLAUSE_END:
                found.update(clause)
                clause, state = [], 0
                continue
            symbol = self.symbol.get(token, OTHER)
            if symbol == OTHER and self._is_abusive(token):
                symbol = INSULT
            state, written = self.machine[state, symbol]
            if _abuse(written):
                clause.append(written)
            elif symbol == TARGET and clause and not clause[-1] & AIMED:
                # The clause's first target is also that of the abuse before it.
                clause = [w | AIMED for w in clause]
        for written, times in found.items():
            flag = NEGATED if written & NEGATED else REPORTED if written & REPORTED else written & AIMED
            counts[KINDS.index((written & 7, flag))] += times
        return counts


def _features(counts: np.ndarray) -> np.ndarray:
    """How often each kind occurs, and how dense abuse is; texts of any length compare."""
    abuse, words = counts[:, :-1], counts[:, -1:]
    plain = abuse[:, [k for k, (_, f) in enumerate(KINDS) if f in (0, AIMED)]].sum(1, keepdims=True)
    return np.hstack([np.ones_like(words), np.log1p(abuse), np.log1p(plain), np.log1p(100 * plain / np.maximum(words, 20)), np.log1p(words) / 10])


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - labels) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(penalty)
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-8:
            break
    return weights


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and word beginning occurs."""
    counts, find = (Counter(), Counter()), re.compile(r"\w+").findall
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(find(text.as_py().lower()))
            counts[toxic].update({"=" + w for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n})
    forms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(forms), 50_000):
        part = forms[at : at + 50_000]
        yield pa.record_batch([pa.array(part), *(pa.array([c[f] for f in part], pa.int64()) for c in counts)], ["form", "clean", "toxic"])


def _learnt_words(texts: DataFrame) -> dict[str, float]:
    """Forms that toxic texts have too often for chance, with the evidence for each."""
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return {}
    base = sizes[1] / (sizes[0] + sizes[1])
    forms = texts.mapInArrow(_forms, "form string, clean long, toxic long").groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    evidence = F.col("toxic") * F.log(rate / base) + F.col("clean") * F.log((1 - rate) / (1 - base))
    forms = settled(forms)
    # So many forms are tried that a few would look toxic by chance; the bar rises with their number.
    bar = math.log(max(forms.count(), 1)) + 3
    best = forms.where((rate > 0.8) & (evidence > bar)).select("form", evidence.alias("evidence")).orderBy(F.desc("evidence"), "form").limit(LEARNT_WORDS)
    return {r["form"]: r["evidence"] for r in best.collect()}


def fitted(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Callable[[Column], Column]:
    """A function from a text column to the chance that the text is toxic.

    ``labels(doc_id, toxic)`` names texts of ``docs`` to learn from, of which at
    most ``training_texts`` are used, chosen by a hash of their ids; only their
    texts matter.  Without labels of both kinds, the general words count alone.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    texts = settled(docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    learnt = _learnt_words(texts)
    words = spark.sparkContext.broadcast(learnt)

    @F.pandas_udf("array<double>")
    def kinds(part: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(words.value)
        for texts in part:
            yield pd.Series([scorer.kinds(t) for t in texts], dtype=object)

    known = texts.select("toxic", kinds("text").alias("kinds")).toPandas()
    if known["toxic"].nunique() == 2:
        weights = _fit(_features(np.array(known["kinds"].tolist())), known["toxic"].to_numpy(float))
    else:
        weights = np.array([-3.0, *[0.0] * len(KINDS), 4.0, 0.0, 0.0])

    @F.pandas_udf("double")
    def chance(part: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(words.value)
        for texts in part:
            counts = np.array([scorer.kinds(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30))) if len(texts) else [], dtype=float)

    return chance


def score(docs: DataFrame, labels: DataFrame, **parameters) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``predicted`` is 1 from a score of 0.5 on.  Null and empty texts hold no
    abuse and get the score of such texts.  Extra columns are ignored; an
    empty table gives no rows.
    """
    scored = docs.select("doc_id", fitted(docs, labels, **parameters)(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, **parameters) -> DataFrame:
    """``docs`` with all its columns, less the rows that are predicted toxic."""
    return docs.where(fitted(docs, labels, **parameters)(text_or_empty()) < 0.5)
