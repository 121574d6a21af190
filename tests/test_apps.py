"""Application-name rules: internal tools, excluded apps, BI connector and developer tools."""

import pytest
from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import driver_family, in_names, is_excluded_app, is_internal_app

# (name, internal in the daily split, excluded from monthly reports, tool or BI connector)
CASES = [
    (None, False, False, None),
    ("orders-api", False, False, None),
    ("DocuDB Compass", True, True, "compass"),
    ("docudump", True, True, None),
    ("docutop", False, True, None),
    ("stitch|app", True, True, None),
    ("realm|app", False, True, None),
    ("docush 1.0", False, True, "shell"),
    ("docudb-vscode", False, True, "vscode"),
    ("my-docudump-job", True, False, None),
    ("docusqld", True, True, "bic"),
    ("docudrdl", True, True, "bic"),
    ("", False, False, None),
    ("DOCUDB Compass", False, True, None),
    (" docudump", True, False, None),
]


@pytest.fixture(scope="module")
def flags(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, a string")
    a = F.col("a")
    tool = F.when(in_names(a, vocab.BIC_APPS), "bic")
    for t, sub in vocab.TOOLS.items():
        tool = tool.when(a.contains(sub), t)
    out = df.select("i", is_internal_app(a).alias("internal"), is_excluded_app(a).alias("excluded"), tool.alias("tool"))
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_application_rules(flags, i):
    name, internal, excluded, tool = CASES[i]
    r = flags[i]
    assert (r["internal"], r["excluded"], r["tool"]) == (internal, excluded, tool), name


def test_families_first_match_wins(spark):
    names = {
        "docu-java-driver|docu-scala-driver": "scala",
        "docu-java-driver|async|docu-scala-driver": "scala",
        "docu-java-driver|sync|docu-kafka|sink": "kafka",
        "docu-java-driver|docu-spark": "spark",
        "docu-java-driver": "java",
        "nodejs|Docuose": "nodejs | Docuose",
        "nodejs-core": "nodejs",
        "PyDocu": "PyDocu",
    }
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "d string")
    got = {r["d"]: r["f"] for r in df.select("d", driver_family(F.col("d")).alias("f")).collect()}
    assert got == {**names, None: None}


def test_allow_lists():
    assert len(vocab.MONTHLY_DRIVERS) == 33 == len(set(vocab.MONTHLY_DRIVERS))
    assert len(vocab.DAILY_DRIVERS) == 31
    assert set(vocab.MONTHLY_DRIVERS) - set(vocab.DAILY_DRIVERS) == set(vocab.KAFKA_SINK_SOURCE)
