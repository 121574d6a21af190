"""Publishing: versioned swaps, skipped empty results, failed writes, partition replacement."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from connscope.session import fresh_dir
from connscope.sinks import DOOMED, Store, append_batch, current_version, publish, read_appended, read_published


def test_publish_swaps_whole_and_skips_empty(spark):
    table = fresh_dir(spark, "t_swap")
    assert read_published(spark, table) is None
    assert publish(spark.range(5), table)
    first = current_version(spark, table)
    assert publish(spark.range(3), table)
    assert read_published(spark, table).count() == 3
    assert not publish(spark.range(0), table)
    assert read_published(spark, table).count() == 3
    assert current_version(spark, table) != first


def test_partitioned_publish_splits_parts_and_skips_empty(spark):
    table = fresh_dir(spark, "t_parts")
    df = spark.range(6).withColumn("part", F.when(F.col("id") % 3 == 0, "a").otherwise("b"))
    assert publish(df, table, partition_by=["part"])
    got = read_published(spark, table)
    assert got.where(F.col("part") == "a").count() == 2 and got.where(F.col("part") == "b").count() == 4
    assert not publish(df.where(F.col("id") < 0), table, partition_by=["part"])
    assert read_published(spark, table).count() == 6


def test_validation_of_no_rows_publishes_empty_parts(spark, tmp_path):
    from connscope import schemas
    from connscope.plans import quality

    empty = spark.createDataFrame([], schemas.HANDSHAKES)
    source = str(tmp_path / "src")
    empty.write.parquet(f"{source}/handshakes.parquet")
    root = fresh_dir(spark, "t_validated")
    assert quality.validate_handshakes(spark, source, root).count() == 0
    assert quality.read_validated(spark, root, "clean").count() == 0


def test_failed_write_keeps_the_old_copy(spark):
    table = fresh_dir(spark, "t_fail")
    publish(spark.range(4), table)
    bad = spark.range(10).select((F.lit(1) / F.when(F.col("id") == 7, 0).otherwise(1)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        publish(bad, table)
    assert read_published(spark, table).count() == 4


P = StructType([StructField("p", IntegerType()), StructField("v", StringType())])


def _files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder.removeprefix("file:")).rglob("*.parquet") if "_parts" not in str(f)}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_only_written_partitions_are_replaced(spark):
    store = Store(fresh_dir(spark, "t_parts"))
    assert not store.holds(spark, "t") and store.read(spark, "t", P).count() == 0
    store.replace(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], P), "t", ["p"])
    store.replace(spark.createDataFrame([(2, "c"), (2, "d")], P), "t", ["p"])
    store.replace(spark.createDataFrame([], P), "t", ["p"])
    assert store.holds(spark, "t") and sorted(r["v"] for r in store.read(spark, "t", P).collect()) == ["a", "c", "d", "n"]


def test_a_write_shows_only_after_its_commit(spark):
    store = Store(fresh_dir(spark, "t_stop"))
    store.replace(spark.createDataFrame([(1, "a")], P), "t", ["p"])
    store.replace(spark.createDataFrame([(1, "x")], P), "whole")
    written = store.write(spark.createDataFrame([(1, "b"), (2, "c")], P), "t", ["p"]) | store.write(spark.createDataFrame([(5, "y")], P), "whole")
    again = Store(store.root)  # as after a stop
    assert _rows(again.read(spark, "t", P)) == [(1, "a")] and _rows(again.read(spark, "whole", P)) == [(1, "x")]
    store.commit(spark, written)
    assert _rows(again.read(spark, "t", P)) == [(1, "b"), (2, "c")] and _rows(again.read(spark, "whole", P)) == [(5, "y")]


def test_a_deletion_leaves_other_partitions_alone(spark):
    store = Store(fresh_dir(spark, "t_delete"))
    rows = [(k, f"odd id/%20 {k // 10}") for k in range(50)]
    store.replace(spark.createDataFrame(rows, P), "t", ["v"])
    before = _files(store.root)
    mark = lambda rows: rows.withColumn(DOOMED, F.when(F.col("p") != 7, F.col("p").between(20, 29) | (F.col("p") == 40)))
    parts, gone = store.delete(spark, "t", P, ["v"], mark)
    store.commit(spark, parts)
    assert gone == 11 and _rows(store.read(spark, "t", P)) == [r for r in rows if r[0] // 10 != 2 and r[0] != 40]
    after = _files(store.root)
    assert all(after[f] == at for f, at in before.items())
    assert {f.parent.name[-1] for f in after.keys() - before.keys()} == {"4"}
    assert store.delete(spark, "t", P, ["v"], mark) == ({}, 0)


def test_replaced_copies_of_this_run_go_after_some_commits(spark):
    old, store = Store(fresh_dir(spark, "t_keep")), None
    old.replace(spark.createDataFrame([(1, "a")], P), "t", ["p"])
    store = Store(old.root, keep=2)
    for k in range(6):
        store.replace(spark.createDataFrame([(1, str(k))], P), "t", ["p"])
    # The first writer's copy, the current one and the last two replaced ones.
    assert len(_files(old.root)) == 4 and _rows(old.read(spark, "t", P)) == [(1, "5")]


def test_a_batch_is_appended_once_to_all_tables(spark):
    root, frame = fresh_dir(spark, "t_append"), lambda *v: spark.createDataFrame([(1, x) for x in v], P)
    assert read_appended(spark, root, "good", P).count() == 0
    assert append_batch({"good": frame("a", "a"), "bad": frame()}, root, 0)
    fails = frame("z").select(F.raise_error(F.lit("stopped")).cast("int").alias("p"), "v")
    with pytest.raises(Exception, match="stopped"):
        append_batch({"good": frame("b"), "bad": fails}, root, 1)
    assert [r["v"] for r in read_appended(spark, root, "good", P).collect()] == ["a", "a"]
    assert append_batch({"good": frame("b"), "bad": frame("c")}, root, 1)
    assert not append_batch({"good": frame("b"), "bad": frame("c")}, root, 1)
    assert sorted(r["v"] for r in read_appended(spark, root, "good", P).collect()) == ["a", "a", "b"]
    assert [r["v"] for r in read_appended(spark, root, "bad", P).collect()] == ["c"]


def test_validation_keeps_every_row_without_sorting_by_part(spark, tmp_path, monkeypatch):
    from connscope import schemas
    from connscope.plans import quality

    # Made-up handshakes; a write into partition folders would sort, and spill, all of them.
    time = datetime(2024, 3, 1)
    rows = [(time, gid, day) for gid in ("a" * 24, None, "short") for day in ("2024-03-01", "2024-02-30")] * 2
    found = spark.createDataFrame(rows, "rt timestamp, gid__oid string, processed_date string")
    found.write.parquet(f"{tmp_path}/handshakes.parquet")
    monkeypatch.delattr(type(found.write), "partitionBy")
    root = fresh_dir(spark, "t_validated")
    bad = quality.validate_handshakes(spark, str(tmp_path), root)
    assert bad.columns == [*schemas.FLAT_COLUMNS, "reason"]
    assert {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()} == {"null_gid": 4, "bad_gid": 4, "bad_processed_date": 2}
    assert _rows(quality.read_validated(spark, root, "clean").select("gid__oid", "processed_date")) == [("a" * 24, "2024-03-01")] * 2
