"""Spelling-variant groups against brute force: all pairs, edit distance, union-find."""

import random

from pyspark.sql import functions as F

from connscope.operators.variants import variant_groups, variant_links
from connscope.sources import read_handshakes, table_path


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(names, min_length=5):
    kept = [n for n in names if n is not None and n.strip(" ") != ""]
    norms = sorted({n.strip(" ").lower() for n in kept})
    parent = {n: n for n in norms}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(norms):
        for b in norms[i + 1:]:
            if len(a) >= min_length and len(b) >= min_length and abs(len(a) - len(b)) <= 1 and _lev(a, b) <= 1:
                parent[find(a)] = find(b)
    smallest = {}
    for n in norms:
        r = find(n)
        smallest[r] = min(smallest.get(r, n), n)
    counts = {}
    for n in kept:
        counts[n] = counts.get(n, 0) + 1
    return sorted((n, smallest[find(n.strip(" ").lower())], c) for n, c in counts.items())


# Made-up application names with near spellings, case and space variants.
NAMES = ["Orders-API", "orders-api ", "orders_api", "orders-apx", "ordersapi", "abcd", "abce", "Caté", "cate",
         "hello", "hellos", "ahello", "x", " ", "", None, "orders-api", "billing-svc", "billing-svcs",
         "bi11ing-svc", "ÄPFEL-app", "äpfel-app", "report", "repast", "reportx"]


def test_matches_brute_force_on_made_up_names(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = sorted(tuple(r) for r in variant_groups(df).select("name", "group_name", "rows").collect())
    assert got == brute_force(NAMES)


def test_matches_brute_force_on_sample_names(spark, small_dir):
    names = [r[0] for r in read_handshakes(spark, table_path(small_dir, "handshakes"))
             .select("entries__raw__application__name").collect()]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = sorted(tuple(r) for r in variant_groups(df).select("name", "group_name", "rows").collect())
    assert got == brute_force(names)


def test_a_long_chain_of_single_edits_is_one_group(spark):
    # Each name differs from the next in one character, so only the chain joins them.
    s = list("a" * 12)
    chain = ["".join(s)]
    for i in range(12):
        s[i] = "b"
        chain.append("".join(s))
    names = spark.createDataFrame([(c,) for c in chain + ["zzzzzzzzzzzz"]], "name string")
    got = {r["name"]: r["group_name"] for r in variant_groups(names).collect()}
    assert {got[c] for c in chain} == {"a" * 12}
    assert got["zzzzzzzzzzzz"] == "zzzzzzzzzzzz"


def _edited(name, rng):
    """The name with one character replaced, added or removed anywhere, ends included."""
    i, letter = rng.randrange(len(name) + 1), rng.choice("ab/é")
    return rng.choice([name[:i] + letter + name[i + 1:], name[:i] + letter + name[i:], name[:i] + name[i + 1:]])


def test_edits_anywhere_in_names_of_any_length_match_brute_force(spark):
    # Made-up names of two letters, so that many are near each other.
    rng = random.Random(5)
    names = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 4, 5, 6, 7, 9, 16, 17, 40]))) for _ in range(60)]
    names += [_edited(n, rng) for n in names for _ in range(2)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for min_length in (1, 5):
        got = sorted(tuple(r) for r in variant_groups(df, min_length).select("name", "group_name", "rows").collect())
        assert got == brute_force(names, min_length)


def test_long_names_are_not_broadcast_character_by_character(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(2000)) for _ in range(20)]
    norms = spark.createDataFrame([(t,) for t in [*texts, texts[0][:-1]]], "norm string").withColumn("v", F.sha2("norm", 256)).checkpoint()
    links = variant_links(norms)
    assert len(links.collect()) == 2
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
