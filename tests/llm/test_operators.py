"""The text operators on small made-up rows, against brute force, round trips and the plain libraries."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from connscope.llm import bpe, domain_scores, exact_dedup, html_text, mixing, repeats, sharding, simhash, toxicity, vectors

DOC = "doc_id long, text string, source string, score string, place string, __copy string"


def _docs(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, (t, s) in enumerate(zip(texts, sources))], DOC)


def _prose(random_words: random.Random, n: int) -> str:
    return " ".join("".join(random_words.choice("abcdefghij") for _ in range(random_words.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, tiny, repeated, near-equal and very long texts."""
    r = random.Random(1)
    long = _prose(r, 30_000)
    shared = _prose(r, 120)
    near = [shared + f" end{k}" for k in range(5)]
    return [None, "", "  \n", "a", "a  b", "a\tb", "a b", "a" * 900, long, long, shared, *near, "x " + shared[:500] + " y", "Ünï © 日本 <|endoftext|> \x1c  don't"]


def test_exact_groups(spark, odd_texts):
    got = {r["doc_id"]: r for r in exact_dedup.exact_groups(_docs(spark, odd_texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in odd_texts]
    for i, text in enumerate(plain):
        assert got[i]["keep_id"] == plain.index(text) and got[i]["group_size"] == plain.count(text)
        assert got[i]["kept"] == (plain.index(text) == i) and got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.without_copies(_docs(spark, odd_texts))
    assert kept.count() == len(set(plain)) and "__copy" in kept.columns


def test_copies_go_without_other_texts_of_their_id(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (2, "c")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.without_copies(docs).collect())) == [(1, "a b"), (2, "c")]


def test_trie_spills_whole_subtrees():
    r, trie, want = random.Random(2), exact_dedup.Trie(4_000), {}
    for k in range(600):
        key = bytes(r.choice(b"ab") for _ in range(r.randint(0, 12))) * r.randint(1, 9)
        trie.add(key, k, 1)
        low, n = want.get(key, (k, 0))
        want[key] = (low, n + 1)
        if trie.full():
            trie.spill()
    assert trie.spilled
    assert {k: (low, n) for k, low, n in trie.items()} == want


@pytest.mark.parametrize("length", [128, 400])
def test_repeats_match_brute_force(spark, odd_texts, length):
    texts = [t if t is None else t[:4000] for t in odd_texts]
    data = [(t or "").encode() for t in texts]
    times = {}
    for d in data:
        for i in range(len(d) - length + 1):
            times[d[i : i + length]] = times.get(d[i : i + length], 0) + 1
    got = {r["doc_id"]: r for r in repeats.remove_repeats(_docs(spark, texts), length).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if times[d[s : s + length]] > 1:
                gone[s : s + length] = True
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == gone.sum()


@pytest.mark.parametrize("bits,paired", [(4, 2_000), (4, 1), (3, 1)])
def test_links_connect_as_all_pairs_do(bits, paired, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(simhash, "PAIRED", paired)
    r = np.random.default_rng(5)
    base = r.integers(0, 2**63, 6, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in r.choice(64, r.integers(0, 5), replace=False)) for _ in range(90)]
    values = np.unique(np.array([int(base[k % 6]) ^ f for k, f in enumerate(flips)], np.uint64))
    rows = sorted((m, int(v) & m, int(v)) for m in simhash._byte_masks(8 - bits) for v in values)
    batch = pa.record_batch([pa.array(np.array(c, np.uint64).view(np.int64)) for c in zip(*rows)], ["mask", "key", "fp"])
    index = {int(v): k for k, v in enumerate(values)}
    links = [(index[a % 2**64], index[b % 2**64]) for out in simhash._index_links(bits, 8 - bits)(iter([batch.slice(0, 700), batch.slice(700)]))
             for a, b in zip(*(c.to_pylist() for c in out.columns))]
    near = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= bits)
    group = lambda a, b: simhash._local_components(np.array(a, int), np.array(b, int), len(values)).tolist()
    assert group(*zip(*links)) == group(*near)


def test_simhash_groups(spark, odd_texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, odd_texts)).collect()}
    assert got[0]["fp"] == got[1]["fp"] == got[2]["fp"] == 0 and got[2]["component_id"] == 0
    assert got[9]["component_id"] == 8 and {got[k]["component_id"] for k in (4, 5, 6)} == {4}


def test_mix_reaches_its_targets(spark):
    r = random.Random(3)
    texts = [None, "", *(_prose(r, r.randint(1, 60)) for _ in range(900))]
    sources = [r.choice(["a", "a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.mix(_docs(spark, texts, sources)).collect()
    total = sum(x["size"] for x in rows)
    targets = {x["source"]: (x["target"], x["source_size"]) for x in rows}
    assert len(rows) == len(texts) and abs(sum(t for t, _ in targets.values()) - total) < 1e-3
    for source, (target, size) in targets.items():
        taken = sum(x["copies"] * x["size"] for x in rows if x["source"] == source)
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 60
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixing.mix(_docs(spark, texts, sources)).collect()))


def test_shards_are_even_and_gapless(spark, odd_texts):
    r = random.Random(4)
    texts = odd_texts[:8] + ["same text"] * 300 + [_prose(r, r.randint(1, 40)) for _ in range(500)]
    rows = sharding.shard(_docs(spark, texts), shards=5).collect()
    sizes = [sum(x["size"] for x in rows if x["shard"] == s) for s in range(5)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 2 * max(x["size"] for x in rows)
    for s in range(5):
        assert sorted(x["slot"] for x in rows if x["shard"] == s) == list(range(sum(x["shard"] == s for x in rows)))
    assert all(x["text_crc32"] == zlib.crc32((texts[x["doc_id"]] or "").encode()) for x in rows)


@pytest.mark.parametrize("frequent", [200_000, 5, 0])
def test_encoding_equals_the_tokenizer(spark, odd_texts, frequent):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    plain = Tokenizer.from_str(text)
    for r in bpe.decode(bpe.encode(_docs(spark, odd_texts), text, frequent), text).collect():
        want = odd_texts[r["doc_id"]] or ""
        assert r["ids"] == plain.encode(want, add_special_tokens=False).ids and r["decoded"] == want


def test_near_vectors_match_all_cosines(spark):
    r = np.random.default_rng(6)
    base = r.normal(size=(12, 16))
    rows = [(base[k % 12] + r.normal(size=16) * 0.1 * (k % 4)).tolist() for k in range(240)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, rows[0][:5]]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {x["vec_id"]: x for x in vectors.near_vectors(df).collect()}
    u = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    assert [got[k]["n_links"] for k in range(240)] == (near.sum(1) - 1).tolist()
    assert all(got[240 + k]["n_links"] == 0 and got[240 + k]["kept"] for k in range(6))


def test_near_vectors_follow_chains(spark):
    # Steps of 20 degrees link only neighbours: ids out of order along one arc, and a second arc far from it.
    angles = {1: 0, 2: 40, 3: 20, 4: 80, 5: 60, 6: 200, 9: 220, 7: 240, 8: 300}
    rows = [(k, [float(np.cos(np.radians(a))), float(np.sin(np.radians(a)))]) for k, a in angles.items()]
    got = {x["vec_id"]: x for x in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {k: x["component_id"] for k, x in got.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 8, 9: 6}
    assert {k for k, x in got.items() if x["kept"]} == {1, 6, 8}


def test_toxicity_tells_clauses_apart(spark):
    r = random.Random(7)
    clean = [_prose(r, 40) for _ in range(160)]
    # Made-up insult stem with changing endings, as inflected languages have.
    toxic = [_prose(r, 20) + f" you are a zorg{e} " + _prose(r, 20) for e in ("a", "o", "en", "ux") * 20]
    docs = _docs(spark, clean + toxic + [None, ""])
    labels = spark.createDataFrame([(k, int(k >= 160)) for k in range(240) if k % 5], "doc_id long, toxic int")
    got = {x["doc_id"]: x["score"] for x in toxicity.score(docs, labels).collect()}
    assert all(got[k] > 0.5 for k in range(160, 240)) and all(got[k] < 0.5 for k in [*range(160), 240, 241])
    scorer = toxicity.Scorer({})
    kind = lambda t: [k for k, n in zip(toxicity.KINDS, scorer.kinds(t)) if n]
    assert kind("You are an idiot.") == [(toxicity.INSULT, toxicity.AIMED)]
    assert kind("You are not an idiot.") == [(toxicity.INSULT, toxicity.NEGATED)]
    assert kind("She said he is an idiot") == [(toxicity.INSULT, toxicity.REPORTED)]
    assert kind("I will kill you") == [(toxicity.THREAT, toxicity.AIMED)]
    assert kind("What an idiot, you know") == [(toxicity.INSULT, 0)]


def test_loss_difference_prefers_the_target(spark):
    docs = _docs(spark, ["abab abab abab"] * 20 + ["zzyy zzyy zzyy"] * 20 + [None, ""])
    got = {x["doc_id"]: x for x in domain_scores.score(docs, docs.where("doc_id < 10")).collect()}
    assert got[15]["score"] > 0 > got[30]["score"] and got[40]["score"] == got[41]["score"] == 0
    assert got[15]["n_bytes"] == 14


@pytest.mark.parametrize("one_in,sampled,times", [(1_000_000, 64, 8), (60, 1, 20), (2, 1, 1), (10**9, 1, 1)])
def test_loss_difference_learns_word_order(spark, monkeypatch, one_in, sampled, times):
    # From a few frequent n-grams to none and to all of them.
    monkeypatch.setattr(domain_scores, "ONE_IN", one_in)
    monkeypatch.setattr(domain_scores, "SAMPLED", sampled)
    monkeypatch.setattr(domain_scores, "TIMES", times)
    monkeypatch.setattr(domain_scores, "CHUNK_WORDS", 40)
    monkeypatch.setattr(domain_scores, "GROUP_GRAMS", 50)
    # All words begin and end alike, so that texts of the same words differ in nothing but their order.
    words = [f"xx{c * 3}xx" for c in "abcdefgh"]
    texts = [" ".join(words)] * 12 + [" ".join(words[::-1])] * 12 + [" ".join(words[k % 8 :]) for k in range(20)]
    docs = _docs(spark, texts).unionByName(_docs(spark, texts[:1]))
    rows = domain_scores.score(docs, docs.where("doc_id < 6")).collect()
    got = {x["doc_id"]: x for x in rows}
    assert len(rows) == 45 and got[8]["score"] > 0.01 > 0 > got[15]["score"]

    # The same models, counted directly.
    split = [["", *t.split()] for t in [*texts, texts[0]]]
    chosen = [*split[:6], split[-1]]
    pairs = lambda t: list(zip(t, [*t[1:], ""]))
    size, scale = len({w for t in split for w in t}) + 1, sum(map(len, chosen)) / sum(map(len, split))
    for column, kind, by in (("target_loss", chosen, 1), ("background_loss", split, scale)):
        one, two = Counter(w for t in kind for w in t), Counter(p for t in kind for p in pairs(t))
        for k, t in enumerate(texts):
            alone = sum(np.log2((one[w] * by + 1) / (sum(map(len, chosen)) + size)) for w in split[k])
            after = sum(np.log2((two[p] * by + 1) / (one[p[0]] * by + size)) for p in pairs(split[k]))
            assert got[k][column] == pytest.approx(-(alone + after) / 2 / len(t))


def test_main_text(spark):
    menu = '<nav><a href="/x">Home</a></nav><div class="cookie-notice">Accept</div>'
    article = menu + "<article><h1>A &amp; B</h1><p><b>one\n two<br><p>three</p><div class=comments>me too</div></article><footer>f</footer>"
    house = "<p>All rights reserved by the example press office of this town</p>"
    plain = [f"<body>{menu}<p>Story number {k} tells of {k * 7} things</p>{house}<script>x('<p>')</script>" for k in range(4)]
    rows = [(k, "http://h.example/p", h) for k, h in enumerate([article, None, "", *plain])]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\none two\nthree" and got[1] == got[2] == ""
    assert [got[3 + k] for k in range(4)] == [f"Story number {k} tells of {k * 7} things" for k in range(4)]


def test_main_text_finds_rare_repeats_on_large_hosts(spark):
    notice = "<p>This made up notice stands on two pages only</p>"
    rows = [(k, "http://h.example/p", f"<p>Story {k}</p>{notice if k in pair else ''}") for pair in [(3, 1490), (4, 900), (5, 77)] for k in range(1500)]
    rows = [(k, f"http://h{at // 1500}.example/p", h) for at, (k, _, h) in enumerate(rows)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 4500 and all(r["text"] == f"Story {r['page_id']}" for r in got)


def test_article_sections_keep_their_text():
    page = (
        '<article><h2 id="search-results">Search results</h2><section id="notice-periods" class="notice-periods">A month</section>'
        '<h2 id="comments">Comments</h2><div class="box related-posts">More</div><div class="social_share">Share</div><p role="search">Find</p></article>'
    )
    assert html_text.page_blocks(page) == (["Search results", "A month", "Comments"], True)


@pytest.mark.parametrize("given", ['id="comments"', 'class="comment-body"', 'class="box user-comments"', "id=comment-17", 'id="disqus_thread"'])
def test_reader_comments_inside_an_article_go(given):
    page = f'<article><h2 id="comments-on-the-budget">Budget</h2><p>One</p><div {given}><p>Me too</p><div>And me</div></div><section id="comment-law"><p>Two</p></section></article>'
    assert html_text.page_blocks(page) == (["Budget", "One", "Two"], True)


def test_empty_tables(spark):
    docs, labels = _docs(spark, ["a"]).where("false"), spark.createDataFrame([], "doc_id long, toxic int")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    results = [
        exact_dedup.exact_groups(docs), simhash.near_duplicates(docs), mixing.mix(docs), sharding.shard(docs), repeats.remove_repeats(docs),
        bpe.encode(docs, text), toxicity.score(docs, labels), domain_scores.score(docs, docs),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
