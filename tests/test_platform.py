"""Hand-derived platform parsing cases, one row per rule branch and failure."""

import pytest
from pyspark.sql import functions as F

from connscope.operators.enrich import enrich_platform, platform_errors

J = "docu-java-driver"
JV = "Java/Acme Runtimes/17.0.7+7"
SC = "Java/Acme Runtimes/11.0.19+7|Scala/2.13.10"
FAIL = "FAIL"

# (driver, platform, expected fields or FAIL); unlisted fields are NULL.
CASES = [
    ("PyDocu", "CPython 3.10.2.final.0", {"lver": "CPython3.10.2"}),
    ("PyDocu|Motor", "CPython 3.12.1.candidate.2|Tornado 6.3.2", {"lver": "CPython3.12.1", "fr": "Tornado6.3.2"}),
    ("PyDocu|PyDODM", "CPython 3.9.17.final.0", {"lver": "CPython3.9.17"}),
    ("PyDocu", "", {"lver": ""}),
    ("nodejs", "Node.js v18.16.1, LE, docudb-core: 5.6.0", {"lver": "18.16.1"}),
    ("nodejs-core", None, FAIL),
    ("nodejs|Docuose", "Node.js v20.3.0, LE", {}),
    ("docu-go-driver", "go1.20.5", {"lver": "1.20.5"}),
    (J + "|sync", JV, {"lver": "17.0.7+7", "prov": "Acme Runtimes"}),
    (J, "Java/Acme Runtimes", FAIL),
    (J + "|docu-scala-driver", SC, {"lver": "11.0.19+7", "lver_scala": "2.13.10", "prov": "Acme Runtimes"}),
    (J + "|docu-scala-driver", "Java/Acme Runtimes/17.0.7", FAIL),
    (J + "|docu-scala-driver", "a|b|c|d|e", FAIL),
    (J + "|async|docu-scala-driver", SC, {"lver": "11.0.19+7|Scala", "prov": "Acme Runtimes"}),
    ("docu-ruby-driver", "docuid-8.0.4, 3.2.2, aarch64-linux, aarch64-unknown-linux",
     {"lver": " 3.2.2", "fr": "docuid-8.0.4"}),
    ("docu-ruby-driver", "3.1.4, arm64-darwin22, arm64-apple-darwin22", {"lver": "3.1.4"}),
    ("docu-ruby-driver", "docuid-8.0.4", FAIL),
    ("DocuDB Perl Driver", "Perl v5.36.0 aarch64-linux", {"lver": "5.36.0"}),
    ("DocuDB Perl Driver", "Perl", FAIL),
    ("docu-csharp-driver", "Mono 6.12.0 (main/0a1b2c3d4e5)", {"fr": "Mono", "fr_version": "6.12.0"}),
    ("docu-csharp-driver", ".NET Core 6.0.18.21", {"fr": ".NET Core", "fr_version": "6.0.18.21"}),
    ("docu-csharp-driver", "NET Framework 4.8.4645.0", {"fr": "NET Framework", "fr_version": "4.8.4645.0"}),
    ("docu-csharp-driver", "4.8.1", FAIL),
    (J + "|docu-spark", JV, {}),
    (J + "|sync|docu-kafka|sink", JV, {}),
    ("dgo", "", {}),
    ("docuc", " ", {}),
    ("unknown-driver", "x", {}),
    (None, None, {}),
]
FIELDS = ("lver", "lver_scala", "fr", "fr_version", "prov")


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, d, p) for i, (d, p, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "slot int, d string, p string")
    return {r["slot"]: r for r in enrich_platform(df, "monthly").collect()}


@pytest.mark.parametrize("slot", range(len(CASES)))
def test_monthly_profile(parsed, slot):
    d, p, expected = CASES[slot]
    got = {k: parsed[slot][k] for k in FIELDS}
    want = {k: None for k in FIELDS} if expected == FAIL else {k: expected.get(k) for k in FIELDS}
    assert got == want, (d, p)


def test_daily_profile_leaves_object_mapper_unparsed(spark):
    df = spark.createDataFrame([("PyDocu|PyDODM", "CPython 3.9.17.final.0"), ("PyDocu", "CPython 3.9.17.final.0")],
                               "d string, p string")
    got = {r["d"]: r["lver"] for r in enrich_platform(df, "daily").collect()}
    assert got == {"PyDocu|PyDODM": None, "PyDocu": "CPython3.9.17"}


def test_platform_errors_are_exactly_the_failures(spark):
    rows = [(i, d, p) for i, (d, p, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "slot int, d string, p string")
    got = {r["slot"]: r["reason"] for r in platform_errors(df, "monthly").collect()}
    want = {i: ("null_platform" if p is None else "unparsable") for i, (_, p, e) in enumerate(CASES) if e == FAIL}
    assert got == want


def test_no_python_udf_in_enrichment(spark):
    df = spark.createDataFrame([(J, JV)], "d string, p string")
    plan = enrich_platform(df).select(F.col("lver"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
