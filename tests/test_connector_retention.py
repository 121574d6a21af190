"""Connector retention cohorts and overlap on hand-built uses."""

from datetime import date, datetime

from connscope.operators.adoption import connector_overlap, connector_retention


def test_cohorts_offsets_and_unobservable_months(spark):
    rows = [
        # p1 uses spark from February, skips March, back in April
        ("spark", "p1", datetime(2024, 2, 3)), ("spark", "p1", datetime(2024, 2, 20)), ("spark", "p1", datetime(2024, 4, 1)),
        # p2 already used spark in December, so it is in no cohort of the range
        ("spark", "p2", datetime(2023, 12, 31, 23, 59)), ("spark", "p2", datetime(2024, 2, 1)),
        # p3 starts in February and stays every month
        ("spark", "p3", datetime(2024, 2, 28)), ("spark", "p3", datetime(2024, 3, 2)),
        ("spark", "p3", datetime(2024, 4, 2)), ("spark", "p3", datetime(2024, 5, 2)),
        # p3 also uses kafka, first in April; May is the last month, so June is unknown
        ("kafka", "p3", datetime(2024, 4, 30)), ("kafka", "p3", datetime(2024, 5, 1)),
        # rows after the last month do not count, and rows with no project are dropped
        ("kafka", "p4", datetime(2024, 6, 1)), ("spark", None, datetime(2024, 2, 5)),
    ]
    used = spark.createDataFrame(rows, "connector string, gid string, ts timestamp")
    got = {
        (r["connector"], r["cohort"]): (r["cohort_size"], r["retained_1"], r["retained_2"], r["retained_3"])
        for r in connector_retention(used, date(2024, 1, 1), date(2024, 5, 1)).collect()
    }
    assert got == {
        ("spark", date(2024, 2, 1)): (2, 1, 2, 1),
        ("kafka", date(2024, 4, 1)): (1, 1, None, None),
    }


def test_overlap_counts_projects_per_month_and_combination(spark):
    rows = [
        ("spark", "p1", datetime(2024, 3, 1)), ("kafka", "p1", datetime(2024, 3, 31, 23)),
        ("spark", "p2", datetime(2024, 3, 5)), ("kafka", "p2", datetime(2024, 3, 6)), ("bic", "p2", datetime(2024, 3, 7)),
        # the same connector twice is not an overlap, nor are two months
        ("spark", "p3", datetime(2024, 3, 1)), ("spark", "p3", datetime(2024, 3, 2)), ("kafka", "p3", datetime(2024, 4, 1)),
        ("kafka", None, datetime(2024, 3, 1)), ("spark", None, datetime(2024, 3, 1)),
    ]
    used = spark.createDataFrame(rows, "connector string, gid string, ts timestamp")
    got = sorted(tuple(r) for r in connector_overlap(used).collect())
    assert got == [(date(2024, 3, 1), "bic+kafka+spark", 1), (date(2024, 3, 1), "kafka+spark", 1)]
