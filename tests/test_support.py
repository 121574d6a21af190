"""Driver support, cluster periods and forecasts on small hand-worked rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from connscope.functions.versions import version_numbers
from connscope.operators import clusters, forecast, support
from connscope.plans import models


def test_versions_compare_as_numbers_of_any_size(spark):
    order = ["0", "0.0.1", "1.9", "1.10-beta", "2", "2.0.1", "12345678901234567890123456789", "99999999999999999999999999999.1"]
    rows = spark.createDataFrame(list(enumerate(order)), "k int, v string").select("k", version_numbers(F.col("v")).alias("key"))
    assert [r["k"] for r in rows.orderBy("key").collect()] == list(range(len(order)))
    same = spark.createDataFrame([("4.0.0", "4", True), ("4..1", "4", True), ("04.01x", "4.1", True), ("4.1", "4.10", False)], "a string, b string, same boolean")
    assert same.where((version_numbers(F.col("a")) == version_numbers(F.col("b"))) != F.col("same")).count() == 0
    none = spark.createDataFrame([("v4",), ("",), (None,), (".4",), ("\u0664.1",)], "v string")
    assert none.where(version_numbers(F.col("v")).isNotNull()).count() == 0
    assert spark.range(1).where(version_numbers(F.lit("4.2.9"), 2) == version_numbers(F.lit("4.2"))).count() == 1


def test_lag_against_the_newest_supporting_release(spark):
    d = "nodejs"
    releases = [(d, "4.9", "3.6", "6.0"), (d, "4.10-beta", "4.4", "7.0"), (d, "4.10-beta", "4.4", "7.0"), (d, "5.0", "7.0", None), (d, "3.1", None, "4.2"), ("dgo", "x", None, None)]
    rows = [
        ("p1", d, "4.9", "6.0.14"),  # 4.10 supports 6.0 as well
        ("p2", d, "4.10.3", "6.0.1"), ("p3", d, "4.10", "7.0.5"), ("p3", d, "5.0.1", "7.0.5"),  # one of two clients lags
        ("p4", d, "3.1", "3.4.1"), ("p5", d, None, "6.0.1"), ("p6", d, "4.9", None), ("p7", "dgo", "1.0", "6.0"), (None, d, "1.0", "6.0"), ("p8", "nodejs-core", "1", "6.0"),
    ]
    used = spark.createDataFrame([(2024, 1, *r) for r in rows + rows[:2]], "y int, m int, gid string, d string, dv string, sv string")
    table = spark.createDataFrame(releases, "driver string, version string, oldest_server string, newest_server string")
    got = {r["d"]: (r["projects"], r["lagging"], r["share"]) for r in support.driver_lag(used, table).collect()}
    assert got == {d: (4, 2, 0.5), None: (4, 2, 0.5)}


def test_periods_restore_the_snapshots(spark):
    day = lambda k: date(2024, 2, 26) + timedelta(k)
    rows = [("a", day(k), "S10", k in (2, 3)) for k in range(6)] + [("a", day(8), "S10", False), ("a", day(8), "S10", False)]
    rows += [("b", day(0), None, None), ("b", day(1), None, None), ("b", day(2), "", None), ("b", day(3), None, None)]
    history = spark.createDataFrame(rows, "cluster_id string, date date, ca_instance_size string, bi_connector boolean")
    periods = clusters.state_periods(history)
    got = sorted((r[0], (r[1] - day(0)).days, (r[2] - day(0)).days) for r in periods.collect())
    assert got == [("a", 0, 1), ("a", 2, 3), ("a", 4, 5), ("a", 8, 8), ("b", 0, 1), ("b", 2, 2), ("b", 3, 3)]
    assert sorted(map(str, clusters.daily_states(periods).collect())) == sorted(map(str, history.distinct().collect()))


def test_forecast_follows_a_trend_and_smooths_noise(spark):
    week = lambda k: date(2024, 1, 1) + timedelta(7 * k)
    rows = [("up", week(k), 10 * k) for k in range(30)] + [("flat", week(k), 50 + 20 * (k % 2)) for k in range(30)] + [("new", week(29), 3), ("gone", week(3), 5)]
    got = {}
    for r in forecast.weekly_forecast(spark.createDataFrame(rows, "family string, week date, value long"), 4).collect():
        got.setdefault(r["family"], {})[r["week"]] = r
    assert all(sorted(x) == [week(k) for k in range(30, 34)] for x in got.values())
    assert got["up"][week(33)]["forecast"] == pytest.approx(330) and got["up"][week(30)]["method"] == "trend"
    assert got["flat"][week(30)]["forecast"] == pytest.approx(60, abs=4) and got["flat"][week(30)]["error"] < got["flat"][week(30)]["last_week_error"]
    assert got["new"][week(30)]["forecast"] == 3 and got["new"][week(30)]["error"] is None and got["gone"][week(30)]["forecast"] < 1


def test_forecast_beats_last_weeks_value_on_weeks_it_has_not_seen(spark, data_dir):
    errors = [0.0, 0.0]
    later = {(r["family"], r["week"].date()): r["value"] for r in models.weekly_family_projects(spark, data_dir, date(2024, 9, 30)).collect()}
    for as_of in (date(2024, 6, 3), date(2024, 7, 1), date(2024, 8, 5)):
        for r in models.driver_usage_forecast(spark, data_dir, as_of).collect():
            seen = later.get((r["family"], r["week"]), 0)
            errors[0] += abs(r["projects"] - seen)
            errors[1] += abs(later.get((r["family"], as_of - timedelta(7)), 0) - seen)
    assert errors[0] < 0.95 * errors[1]
