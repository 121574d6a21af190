"""Stateful jobs: reruns change nothing, stops resume without gaps, periods are replaced."""

from datetime import date

from pyspark.sql import functions as F

from connscope import schemas
from connscope.plans import connectors, daily, monthly, tools
from connscope.session import fresh_dir
from connscope.sinks import read_published
from connscope.sources import read_batches, table_path
from tests.compare import assert_same_rows, rows_of_spark


def _same(a, b, label=""):
    assert_same_rows(rows_of_spark(a)[1], rows_of_spark(b.select(*a.columns))[1], label)


def test_incremental_resumes_after_a_stop(spark, small_dir):
    tables = daily.DailyTables(fresh_dir(spark, "inc"))
    assert daily.high_water_mark(spark, tables) is None
    start, end = daily.pending_days(spark, tables, "2024-05-01", "2024-01-01")
    assert (str(start), str(end)) == ("2024-01-01", "2024-05-01")
    daily.write_days(spark, small_dir, tables, start, end)  # stopped before the days are published
    assert tables.read(spark, "external") is None
    daily.incremental_load(spark, small_dir, tables, "2024-05-01")
    hwm = daily.high_water_mark(spark, tables)
    assert hwm.date().isoformat() < "2024-05-01"
    before = tables.read(spark, "external").count()
    daily.incremental_load(spark, small_dir, tables, "2024-05-01")  # nothing new past the mark: same rows
    assert tables.read(spark, "external").count() == before
    daily.incremental_load(spark, small_dir, tables, "2024-10-08")
    _same(tables.read(spark, "external"), daily.daily_external(spark, small_dir), "external")
    _same(tables.read(spark, "internal"), daily.daily_internal(spark, small_dir), "internal")


def test_resume_starts_the_day_after_the_mark(spark, small_dir):
    tables = daily.DailyTables(fresh_dir(spark, "resume"))
    daily.load_days(spark, small_dir, tables, "2024-09-01", "2024-09-16")
    hwm = daily.high_water_mark(spark, tables)
    start, end = daily.pending_days(spark, tables, "2024-09-18", "2024-01-01")
    assert start.isoformat() > hwm.date().isoformat() and end.isoformat() == "2024-09-18"


def test_backfill_twice_replaces_only_its_days(spark, small_dir):
    tables = daily.DailyTables(fresh_dir(spark, "bf"))
    daily.load_days(spark, small_dir, tables, "2024-01-01", "2024-10-08")
    for _ in range(2):
        daily.backfill(spark, small_dir, tables, "2024-03-10", "2024-03-20")
    _same(tables.read(spark, "external"), daily.daily_external(spark, small_dir))
    _same(tables.read(spark, "internal"), daily.daily_internal(spark, small_dir))


def test_compaction_of_overlapping_appends(spark, small_dir):
    a = daily.daily_external(spark, small_dir, "2024-01-01", "2024-07-01")
    b = daily.daily_external(spark, small_dir, "2024-06-01", "2024-10-08")
    compacted = daily.compact_external(a.unionByName(b))
    whole = daily.daily_external(spark, small_dir)
    _same(compacted, whole)
    _same(daily.compact_external(whole), whole)


def test_monthly_refresh_reruns_replace_the_month(spark, small_dir):
    tables = monthly.MonthlyTables(fresh_dir(spark, "mr"))
    for m in ("2024-08-01", "2024-07-01", "2024-08-01"):
        monthly.refresh_month(spark, small_dir, tables, m)
    july = monthly.monthly_usage(spark, small_dir, "2024-07-01", "2024-08-01")
    aug = monthly.monthly_usage(spark, small_dir, "2024-08-01", "2024-09-01")
    _same(tables.read_history(spark), july.unionByName(aug))
    latest = tables.read_latest(spark)
    _same(latest.select(*schemas.MONTHLY_COLUMNS), aug)
    ds = [r["d"] for r in latest.collect()]
    assert ds == sorted(ds)
    trends = tables.read_trends(spark)
    _same(trends, monthly.trends_frame(july.unionByName(aug), "2024-08-01"))


def test_empty_month_writes_nothing(spark, small_dir):
    tables = monthly.MonthlyTables(fresh_dir(spark, "empty"))
    assert not monthly.refresh_month(spark, small_dir, tables, "2023-01-01")
    assert tables.read_history(spark) is None


def test_backfill_restart_leaves_each_month_once(spark, small_dir):
    tables = monthly.MonthlyTables(fresh_dir(spark, "mb"))
    monthly.backfill_months(spark, small_dir, tables, "2024-01-01", "2024-04-01")
    monthly.backfill_months(spark, small_dir, tables, "2024-04-01", "2024-09-01")
    _same(tables.read_history(spark), monthly.monthly_history(spark, small_dir))


def test_connector_refresh_rerun_changes_nothing(spark, small_dir):
    root = fresh_dir(spark, "conn")
    first = {r["table_name"]: r["rows"] for r in connectors.refresh_connector_tables(spark, small_dir, root).collect()}
    second = {r["table_name"]: r["rows"] for r in connectors.refresh_connector_tables(spark, small_dir, root).collect()}
    assert first == second and len(first) == 7
    # At this scale the Kafka weekly report is empty, so its table is never written.
    assert first["kafka_weekly"] == connectors.kafka_weekly(spark, small_dir).count()


def test_tools_refresh_replaces_its_period(spark, small_dir):
    root = fresh_dir(spark, "tools")
    for as_of in ("2024-09-18", "2024-08-05", "2024-09-18"):
        tools.refresh_tool_tables(spark, small_dir, root, as_of)
    got = tools.read_tool_tables(spark, root)
    assert got.count() == 6
    assert got.select("tool", "period").distinct().count() == 6
    aug = tools.free_paid_reports(spark, small_dir, "2024-08-01")
    for tool, df in aug.items():
        row = got.where((F.col("tool") == tool) & (F.col("period") == F.lit("2024-08-01").cast("date")))
        _same(row.select(*df.columns), df)


def test_a_stopped_load_changes_no_day(spark, small_dir):
    tables = daily.DailyTables(fresh_dir(spark, "gap"))
    daily.load_days(spark, small_dir, tables, "2024-03-01", "2024-03-06")
    daily.write_days(spark, small_dir, tables, date(2024, 3, 3), date(2024, 3, 11))  # stopped before publishing
    _same(tables.read(spark, "external"), daily.daily_external(spark, small_dir, "2024-03-01", "2024-03-06"))
    daily.incremental_load(spark, small_dir, tables, "2024-03-11")
    _same(tables.read(spark, "external"), daily.daily_external(spark, small_dir, "2024-03-01", "2024-03-11"))


def test_backfill_empties_a_day_that_the_source_no_longer_has(spark, small_dir):
    tables, source = daily.DailyTables(fresh_dir(spark, "emptied")), fresh_dir(spark, "source")
    daily.load_days(spark, small_dir, tables, "2024-03-04", "2024-03-07")
    batches = read_batches(spark, table_path(small_dir, "handshake_batches"))
    batches.where(F.to_date("rt") != "2024-03-05").write.parquet(table_path(source, "handshake_batches"))
    daily.backfill(spark, source, tables, "2024-03-05", "2024-03-06")
    for which in ("internal", "external"):
        left = {r["day"] for r in tables.read(spark, which).select("day").distinct().collect()}
        assert 5 not in left
    assert {4, 6} <= left


def test_daily_tables_are_written(spark, small_dir):
    for job in (daily.daily_internal, daily.daily_external):
        target = fresh_dir(spark, "written")
        returned = job(spark, small_dir, "2024-03-01", "2024-03-08", target)
        _same(returned, read_published(spark, target))
