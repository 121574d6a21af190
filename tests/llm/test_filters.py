"""Filters that return the documents themselves, on odd rows and columns named like their own helpers."""

import random

import pytest

from connscope.llm import exact_dedup, mixing, simhash

DOC = "doc_id long, text string, source string, __dropped long, __digest string, __taken long, __copy string, copies string"


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(3)
    one, other = (" ".join(str(r.randint(0, 10**6)) for _ in range(300)) for _ in range(2))
    texts = [(0, None), (1, ""), (2, "a b"), (3, "a \t b"), (4, one), (5, one), (6, other), (6, other), (None, "no id")]
    return spark.createDataFrame([(k, t, "s", 4, "d", 6, "c", "n") for k, t in texts], DOC)


@pytest.mark.parametrize("keep", [exact_dedup.without_copies, simhash.one_of_each])
def test_one_document_of_each_group_stays(docs, keep):
    kept = keep(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted((r["doc_id"] for r in rows), key=str) == [0, 2, 4, 6, 6, None]
    assert all(tuple(r)[3:] == (4, "d", 6, "c", "n") for r in rows)


def test_mix_returns_whole_rows(docs):
    # A single source is its own target, so each text is taken once.
    some = docs.where("doc_id in (2, 4, 5)")
    mixed = mixing.mixed_documents(some, weights=(1,), max_repeat=3.0)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == sorted(map(tuple, some.collect()))


def test_empty_tables_stay_empty(docs):
    none = docs.where("false")
    for kept in exact_dedup.without_copies(none), simhash.one_of_each(none), mixing.mixed_documents(none, weights=(1,), max_repeat=3.0):
        assert kept.columns == docs.columns and kept.count() == 0
