"""Model-backed reports: sane scores, held-out evaluation, and a planted anomaly found."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from connscope import vocab
from connscope.functions.apps import driver_family
from connscope.operators.models import monthly_project_features, volume_anomalies
from connscope.plans import models


def test_conversion_scores_are_probabilities(spark, data_dir):
    out = models.paid_conversion_model(spark, data_dir)
    rows = out.collect()
    assert rows
    assert all(0.0 <= r["conversion_score"] <= 1.0 for r in rows)
    assert {r["period"] for r in rows} == {date(2024, 8, 1)}


def test_churn_risk_scores_last_months_projects(spark, data_dir):
    out = models.project_churn_risk(spark, data_dir).collect()
    assert out and all(0.0 <= r["churn_risk"] <= 1.0 for r in out)
    assert len({r["gid"] for r in out}) == len(out)


def test_planted_spike_is_flagged(spark):
    # Made-up handshakes: a steady 10 a day for ten weeks, then one day of 200.
    start = datetime(2024, 1, 1)
    rows = [("nodejs", start + timedelta(days=d, minutes=m)) for d in range(70) for m in range(10)]
    rows += [("nodejs", start + timedelta(days=70, seconds=s)) for s in range(200)]
    df = spark.createDataFrame(rows, "d string, ts timestamp")
    flagged = volume_anomalies(df).where(F.col("is_anomaly")).collect()
    assert [r["date"] for r in flagged] == [date(2024, 3, 11)]


def test_a_family_that_stops_is_flagged(spark):
    # Made-up handshakes: both families connect daily, then one falls silent for a week.
    start = datetime(2024, 1, 1)
    rows = [(d, start + timedelta(days=k, minutes=m)) for d in ("nodejs", "PyDocu") for k in range(70) for m in range(10) if d == "PyDocu" or k < 63]
    flagged = volume_anomalies(spark.createDataFrame(rows, "d string, ts timestamp")).where(F.col("is_anomaly")).collect()
    assert sorted((r["family"], r["date"], r["handshakes"]) for r in flagged) == [("nodejs", date(2024, 3, 4) + timedelta(k), 0) for k in range(7)]


def test_project_features_match_a_brute_force_count(spark):
    tool, marker = next(iter(vocab.TOOLS.items()))
    rows = [
        ("p1", datetime(2024, 3, 1, 1), "nodejs", None), ("p1", datetime(2024, 3, 1, 2), "nodejs", None),
        ("p1", datetime(2024, 3, 2), "docu-java-driver", f"x {marker} y"), ("p1", datetime(2024, 3, 2), "docu-java-driver|sync", None),
        ("p1", datetime(2024, 4, 9), None, None), ("p2", None, "nodejs", None), (None, datetime(2024, 3, 1), "nodejs", None),
    ]
    df = spark.createDataFrame(rows, "gid string, ts timestamp, d string, a string")
    fam = {r[0]: r[1] for r in df.select("d", driver_family(F.col("d"))).collect()}
    want = defaultdict(lambda: [0, set(), set(), set(), 0])
    for gid, ts, d, a in rows:
        if gid is None:
            continue
        w = want[(gid, ts.date().replace(day=1) if ts else None)]
        w[0] += 1
        if ts:
            w[1].add(ts.date())
        if d is not None:
            w[2].add(fam[d])
            w[3].add(d)
        w[4] = max(w[4], int(a is not None and marker in a))
    expected = sorted((k[0], k[1], v[0], len(v[1]), len(v[2]), len(v[3]), v[4]) for k, v in want.items())
    got = sorted(
        (r["gid"], r["period"], r["handshakes"], r["active_days"], r["families"], r["drivers"], r[f"uses_{tool}"])
        for r in monthly_project_features(df).collect()
    )
    assert got == expected
