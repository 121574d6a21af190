"""Streaming jobs: any arrival order and any batching give the batch result; restarts lose nothing."""

import pytest
from pyspark.sql import functions as F

from connscope import schemas
from connscope.plans import daily
from connscope.session import fresh_dir
from connscope.sinks import Store, read_appended
from connscope.sources import flatten_batches, read_batches, read_handshakes, table_path
from connscope.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark


def _split_into(df, folder, parts, seed_col):
    """Write ``df`` as ``parts`` appends, split by a hash so arrival order is unrelated to time."""
    bucket = F.pmod(F.xxhash64(F.col(seed_col).cast("string"), F.col("rt")), F.lit(parts))
    tagged = df.withColumn("_b", bucket)
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(parts)]


@pytest.fixture(scope="module")
def small(small_dir):
    return small_dir


def test_daily_external_stream_restarts_and_matches_batch(spark, small):
    batches = read_batches(spark, table_path(small, "handshake_batches"))
    src, root = fresh_dir(spark, "src_batches"), fresh_dir(spark, "stream_root")
    pieces = _split_into(batches, src, 3, "gid")
    # Latest documents first: later parts hold older days.
    pieces[2].write.mode("append").parquet(src)
    pieces[0].write.mode("append").parquet(src)
    jobs.stream_daily_external_into(spark, src, root, files_per_trigger=1)
    partial = jobs.read_stream_daily_external(spark, root).count()
    pieces[1].write.mode("append").parquet(src)
    jobs.stream_daily_external_into(spark, src, root, files_per_trigger=2)  # restart from the checkpoint
    jobs.stream_daily_external_into(spark, src, root)  # nothing new: changes nothing
    got = jobs.read_stream_daily_external(spark, root)
    want = daily.daily_external(spark, small)
    assert partial <= got.count()
    assert_same_rows(rows_of_spark(got)[1], rows_of_spark(want.select(*got.columns))[1])


def _handshake_pieces(spark, small):
    hs = read_handshakes(spark, table_path(small, "handshakes"))
    return hs, _split_into(hs, None, 3, "gid__oid")


def _drain_in_two_runs(spark, pieces, runner):
    src, root = fresh_dir(spark, "src_hs"), fresh_dir(spark, "stream_root")
    pieces[1].write.mode("append").parquet(src)
    runner(spark, src, root, files_per_trigger=1)
    pieces[2].write.mode("append").parquet(src)
    pieces[0].write.mode("append").parquet(src)
    runner(spark, src, root, files_per_trigger=3)
    return root


def test_first_seen_announces_each_pair_once(spark, small):
    _, pieces = _handshake_pieces(spark, small)
    root = _drain_in_two_runs(spark, pieces, jobs.stream_first_seen_into)
    table = jobs.read_first_seen(spark, root)
    from connscope import vocab
    from connscope.functions.apps import driver_family, in_names
    from connscope.functions.ids import normalized_gid

    hs = read_handshakes(spark, table_path(small, "handshakes"))
    want = (hs.where(in_names(F.col("entries__raw__driver__name"), vocab.MONTHLY_DRIVERS))
            .select(normalized_gid(F.col("gid__oid")).alias("gid"),
                    driver_family(F.col("entries__raw__driver__name")).alias("family"), "rt")
            .where(F.col("gid").isNotNull()).groupBy("gid", "family").agg(F.min("rt").alias("first_ts")))
    assert_same_rows(rows_of_spark(table)[1], rows_of_spark(want.select(*table.columns))[1])
    alerts = spark.read.parquet(f"{root}/first_seen_alerts")
    assert alerts.count() == alerts.select("gid", "family").distinct().count() == want.count()


def test_hourly_and_weekly_streams_match_batch(spark, small):
    hs, pieces = _handshake_pieces(spark, small)
    root = _drain_in_two_runs(spark, pieces, jobs.stream_hourly_into)
    got = jobs.read_hourly(spark, root)
    src2 = fresh_dir(spark, "src_all")
    hs.write.parquet(src2)
    root2 = fresh_dir(spark, "stream_root")
    jobs.stream_hourly_into(spark, src2, root2)
    assert_same_rows(rows_of_spark(got)[1], rows_of_spark(jobs.read_hourly(spark, root2).select(*got.columns))[1])
    root3 = _drain_in_two_runs(spark, pieces, jobs.stream_connector_weekly_into)
    weekly = jobs.read_connector_weekly(spark, root3)
    from connscope.plans import connectors

    spark_rows = weekly.where((F.col("connector") == "spark") & (F.col("week") >= F.lit("2024-07-22").cast("timestamp")))
    batch = connectors.spark_weekly(spark, small)
    assert_same_rows(rows_of_spark(spark_rows.select(*batch.columns))[1], rows_of_spark(batch)[1])


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_documents_are_appended_once_whatever_stops_the_stream(spark, odd_dir, fmt, monkeypatch):
    batches = read_batches(spark, table_path(odd_dir, "handshake_batches"))
    src, root = fresh_dir(spark, "src_append"), fresh_dir(spark, "stream_root")
    pieces = _split_into(batches, src, 3, "gid")
    pieces[0].write.mode("append").format(fmt).save(src)
    jobs.stream_append_into(spark, src, root, fmt=fmt)
    pieces[1].write.mode("append").format(fmt).save(src)

    def stopped(tables, *at, after):
        if after:
            jobs_append(tables, *at)  # both tables are written, but the stream doesn't get to know
        else:
            tables["handshakes"].write.parquet(f"{at[0]}/handshakes/batch={at[1]}")
        raise RuntimeError("stopped")

    jobs_append = jobs.append_batch
    for after in (False, True):
        monkeypatch.setattr(jobs, "append_batch", lambda *a: stopped(*a, after=after))
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_append_into(spark, src, root, fmt=fmt)
    monkeypatch.setattr(jobs, "append_batch", jobs_append)
    pieces[2].write.mode("append").format(fmt).save(src)
    jobs.stream_append_into(spark, src, root, fmt=fmt)

    valid = F.coalesce(F.col("gid").rlike("^[0-9a-fA-F]{24}$"), F.lit(False))
    got = read_appended(spark, root, "handshakes", schemas.FLAT_FROM_BATCHES)
    assert_same_rows(rows_of_spark(got)[1], rows_of_spark(flatten_batches(batches.where(valid)).select(*got.columns))[1])
    bad = read_appended(spark, root, "quarantine", jobs.QUARANTINE)
    reason = F.when(F.col("gid").isNull(), "null_gid").otherwise("bad_gid")
    want = batches.where(~valid).withColumn("reason", reason)
    assert want.count() and sorted(map(str, bad.collect())) == sorted(map(str, want.collect()))


def test_a_stopped_merge_keeps_earlier_rows(spark, small, monkeypatch):
    batches = read_batches(spark, table_path(small, "handshake_batches"))
    src, root = fresh_dir(spark, "src_batches"), fresh_dir(spark, "stream_root")
    pieces = _split_into(batches, src, 2, "gid")
    pieces[0].write.mode("append").parquet(src)
    jobs.stream_daily_external_into(spark, src, root)
    before = rows_of_spark(jobs.read_stream_daily_external(spark, root))[1]
    pieces[1].write.mode("append").parquet(src)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Store, "commit", stop)  # all files are written, none is published
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_daily_external_into(spark, src, root)
    assert_same_rows(rows_of_spark(jobs.read_stream_daily_external(spark, root))[1], before)
    jobs.stream_daily_external_into(spark, src, root)
    got = jobs.read_stream_daily_external(spark, root)
    assert_same_rows(rows_of_spark(got)[1], rows_of_spark(daily.daily_external(spark, small).select(*got.columns))[1])
