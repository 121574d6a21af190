"""Version order and the newest-version share on a hand-built monthly history."""

from datetime import date, datetime

from pyspark.sql import functions as F

from connscope.operators.adoption import version_upgrade_lag
from connscope.operators.history import driver_version_currency, version_key


def test_version_key_orders_numerically(spark):
    df = spark.createDataFrame([("9.9",), ("10.0",), ("4.11.1-rc0",), ("beta",), (None,)], "dv string")
    got = {r["dv"]: r["k"] for r in df.select("dv", version_key(F.col("dv")).alias("k")).collect()}
    assert got == {"9.9": [9, 9], "10.0": [10, 0], "4.11.1-rc0": [4, 11, 1], "beta": None, None: None}
    assert df.select(F.max(version_key(F.col("dv")))).first()[0] == [10, 0]


def test_newest_version_is_a_running_maximum(spark):
    rows = [
        (2024, 1, "nodejs", "9.9", "p1"), (2024, 1, "nodejs", "10.0", "p2"), (2024, 1, "nodejs", "beta", "p3"),
        # in February nobody runs 10.0, which stays the newest seen
        (2024, 2, "nodejs", "9.9", "p1"), (2024, 2, "nodejs", "9.10", "p2"),
        # a project on two versions counts once, as on the newest
        (2024, 3, "nodejs", "10.0", "p1"), (2024, 3, "nodejs", "9.9", "p1"), (2024, 3, "nodejs", "9.9", "p2"),
    ]
    history = spark.createDataFrame(rows, "y int, m int, d string, dv string, gid string")
    got = sorted(tuple(r) for r in driver_version_currency(history).collect())
    assert got == [
        ("nodejs", date(2024, 1, 1), "10.0", 2, 1, 0.5),
        ("nodejs", date(2024, 2, 1), "10.0", 2, 0, 0.0),
        ("nodejs", date(2024, 3, 1), "10.0", 2, 1, 0.5),
    ]


def test_upgrade_windows_that_have_not_passed_are_unknown(spark):
    rows = [("nodejs", v, p, datetime(2024, m, d)) for v, p, m, d in [
        ("1", "a", 1, 1), ("1", "b", 2, 10), ("2", "a", 3, 1), ("2", "b", 3, 5), ("3", "a", 4, 1), ("1", "c", 4, 10),
    ]]
    got = {r["dv"]: (r["within_30_days"], r["within_90_days"]) for r in version_upgrade_lag(spark.createDataFrame(rows, "d string, dv string, gid string, ts timestamp")).collect()}
    assert got == {"1": (1, 2), "2": (2, None), "3": (None, None)}
