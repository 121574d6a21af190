"""Ranked search, language identification and hard negatives on small made-up rows, against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from connscope.llm import hard_negatives, language, ranked_search
from connscope.llm.common import with_ids

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _ranked(docs, items, most):
    own = [(i, Counter(_terms(t))) for i, t in docs]
    n, words = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    held = Counter(t for _, c in own for t in c)
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(_terms(text))}
        scores = []
        for i, c in own:
            m = 50 + 50 * c.total() * n // max(words, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most]))


@pytest.mark.parametrize("pass_terms", [20_000, 30])
def test_ranked_search_equals_all_scores(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    r = random.Random(1)
    words = [a + b for a in ("Ba", "ko", "Ñu", "été", "x9") for b in ("", "ra", "MI", "日", "to", "su")]
    prose = lambda n: r.choice([" ", ", ", "\n"]).join(r.choices(words, range(len(words), 0, -1), k=n))
    texts = [None, "", " \x1c.!", "ba" * 500, *["Copied text ba kora"] * 90, *(prose(r.randint(1, 80)) for _ in range(700)), prose(20_000)]
    items = [(k, prose(r.randint(1, 12))) for k in range(40)] + [(50, None), (51, "?!"), (52, "unheard of"), (53, "copied text")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, rank string, item long").repartition(5)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, score string")
    got = [tuple(x) for x in ranked_search.best_documents(docs, asked, 20).collect()]
    assert sorted(got) == sorted(_ranked(list(enumerate(texts)), items, 20))


def test_dropped_pairs_stay_below_the_weakest_score():
    r = np.random.default_rng(2)
    items = [(k, [b"t%d" % t for t in r.integers(k % 4 * 10, k % 4 * 10 + 10, 5)]) for k in range(50)]
    places = {b"t%d" % t: t for t in range(40)}
    arranged = ranked_search._arrange(items, {t: 1 + t for t in range(40)}, places, 100, 1000)
    texts = [" ".join(f"t{t}" for t in r.integers(k % 4 * 10, k % 4 * 10 + 10, 6)) for k in range(240)]
    values = ranked_search._values(sorted(texts), arranged)
    weakest = np.full(50, 900_000)
    seen = np.zeros((50, len(values)), bool)
    for leaf, rows in ranked_search._pairs(arranged, values, weakest):
        seen[leaf * ranked_search.ITEM_LEAF : (leaf + 1) * ranked_search.ITEM_LEAF, rows] = True
    weights = np.zeros((50, 40))
    for k, (columns, own) in enumerate(arranged.leaves):
        weights[k * ranked_search.ITEM_LEAF + np.arange(own.shape[1])[:, None], columns] = own.T
    assert 0 < seen.mean() < 0.8 and not ((weights @ values.T >= weakest[:, None]) & ~seen).any()


def test_languages_of_unseen_texts(spark):
    r = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ein", "ich", "ung"], "cc": ["éa", "ou", "que", "ñi"]}
    prose = lambda lang, n: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(n))
    rows = [(k, prose(lang, r.randint(2, 60)), lang) for k, lang in enumerate(r.choices("aa bb cc".split(), [8, 3, 1], k=900))]
    odd = [None, "", "12 _ ² !", "é".encode().decode(), prose("bb", 300_000), "KA TO MI"]
    docs = spark.createDataFrame(rows + [(900 + k, t, None) for k, t in enumerate(odd)], "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = {x["doc_id"]: x for x in language.identify(docs, docs.where("doc_id < 600")).collect()}
    assert len(got) == 906 and all(0 <= x["score"] <= 1 for x in got.values())
    assert np.mean([got[k]["lang_pred"] == lang for k, _, lang in rows[600:]]) > 0.97
    assert [got[900 + k]["lang_pred"] for k in (0, 1, 2)] == ["und"] * 3 and not got[900]["accepted"]
    assert got[903]["lang_pred"] in syllables and got[904]["lang_pred"] == "bb" and got[905]["lang_pred"] == "aa"
    assert {x["lang_pred"] for x in language.identify(docs, docs.where("false")).collect()} == {"und"}


def test_rejected_guesses_are_the_unsure_ones():
    scores = np.array([[9.0, 0], [8, 0], [0, 9], [0.1, 0], [0, 0.2]])
    factor, least = language._calibrated(scores, np.array([0, 0, 1, 1, 0]), 0.99)
    chances = language._softmax(scores * factor).max(1)
    assert (chances[:3] >= least).all() and (chances[3:] < least).all()


def _negatives(rows, anchors):
    rows = [(i, [math.floor(256 * x) for x in v], l) for i, v, l in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    for a, v, label in rows:
        if a in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, w, l in rows if i != a and len(w) == len(v))
            for p, pid, _ in [x for x in scored if x[2] == label][:5]:
                fits = [x for x in scored if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p]
                yield from ((a, pid, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fits[:10]))


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 20)
    r = np.random.default_rng(4)
    base = r.normal(size=(6, 8))
    rows = [(k, (base[k % 6] + r.normal(size=8) * 0.6).round(2).tolist(), int(r.integers(0, 4))) for k in range(500)]
    rows += [(k, rows[10][1], 1 + k % 2) for k in range(500, 700)]  # copies under two labels
    rows += [(700, None, 1), (710, [float("nan")] * 8, 1), (720, [None] * 8, 1), (730, rows[0][1], None), (740, [0.0] * 8, 2), (750, rows[3][1][:4], 1), (760, [3e4] * 8, 1)]
    df = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<double>, label int, id string").repartition(6)
    df = df.unionByName(df.where("vec_id < 20"))  # repeated rows count once
    got = [tuple(x) for x in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert got and sorted(got) == sorted(_negatives(rows, range(0, 1000, 10)))


def test_boxes_bound_their_rows():
    r = np.random.default_rng(5)
    points, anchors = r.normal(size=(1000, 3)), r.normal(size=(7, 3))
    tree = hard_negatives.RTree(points)
    seen = np.zeros((7, 1000), bool)
    for use, rows in tree.leaves(anchors, lambda low, high: high >= 2.0):
        seen[use[:, None], np.arange(rows.start, rows.stop)] = True
    scores = anchors @ tree.points.T
    assert seen.mean() < 0.7 and not ((scores >= 2.0) & ~seen).any()


def test_rows_with_wanted_ids(spark):
    rows = spark.createDataFrame([(k if k else None, f"t{k}") for k in range(-500, 3000)] + [(7, "again")], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in [*range(-500, 3000, 7), 7, 7, 10**12, None]], "doc_id long")
    got = sorted(map(tuple, with_ids(rows, ids, "doc_id").collect()))
    assert got == sorted([(k, f"t{k}") for k in {*range(-500, 3000, 7), 7} - {0}] + [(7, "again")])
    assert with_ids(rows, ids.where("false"), "doc_id").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, item_id long, vec_id long, embedding array<float>, label int")
    some = spark.createDataFrame([(1, "a b", "en", 1)], "doc_id long, text string, lang string, item_id long")
    results = [
        ranked_search.best_documents(none, some), ranked_search.best_documents(some, none), language.identify(none, some),
        language.identify(none, none), hard_negatives.hard_negatives(none, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * 5
