"""Driver-family switches on a hand-built monthly history."""

from datetime import date

from connscope.operators.history import driver_family_switches


def test_switches_compare_consecutive_active_months(spark):
    rows = [
        # p1 only adds a family in March and only drops one in April: no switch
        (2024, 1, "docu-java-driver", "p1"), (2024, 3, "docu-java-driver", "p1"), (2024, 3, "nodejs", "p1"),
        (2024, 4, "nodejs", "p1"),
        # p2: java in February, nodejs in May: a switch across the gap
        (2024, 2, "docu-java-driver", "p2"), (2024, 5, "nodejs", "p2"),
        # p3: two java driver names are one family, so no switch
        (2024, 6, "docu-java-driver", "p3"), (2024, 7, "docu-java-driver|sync", "p3"),
        # rows with no project or driver are ignored
        (2024, 1, "nodejs", None), (2024, 2, None, "p2"),
    ]
    history = spark.createDataFrame(rows, "y int, m int, d string, gid string")
    got = [tuple(r) for r in driver_family_switches(history).collect()]
    assert got == [("p2", date(2024, 2, 1), date(2024, 5, 1), ["java"], ["nodejs"])]
