"""Counting the copies of rows."""

from connscope.operators.quality import copies


def test_rows_without_copies_are_not_shuffled(spark):
    rows = spark.range(0, 1000, 1, 4)
    assert [tuple(r) for r in copies(rows, ["id"]).collect()] == [(i, 1) for i in range(1000)]


def test_nulls_equal_nulls_of_the_same_column_only(spark):
    # Digests pass over nulls, so the first two kinds of row share one.
    rows = [("a", None)] * 2 + [(None, "a")] + [(None, None)] * 3 + [("a", "a "), ("a", "a")]
    found = copies(spark.createDataFrame(rows, "x string, y string"), ["x", "y"]).collect()
    assert len(found) == 5
    assert {(r["x"], r["y"]): r["copies"] for r in found} == {
        ("a", None): 2, (None, "a"): 1, (None, None): 3, ("a", "a "): 1, ("a", "a"): 1}
