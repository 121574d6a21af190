"""Physical-plan checks: pushdown reaches the scan, no Python in the hot path, no cross joins."""

import re

import pytest

from connscope.operators import filters
from connscope.plans import connectors, daily, monthly, monthly_reports, quality, tools
from connscope.sources import canonical_from_batches, read_batches, table_path


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _trends(spark, data_dir):
    return monthly.trends_frame(monthly.monthly_history(spark, data_dir, "2024-02-01", "2024-08-01"), "2024-08-01")


def _external(spark, data_dir):
    batches = read_batches(spark, table_path(data_dir, "handshake_batches"))
    return daily.external_frame(daily.daily_group_frame(batches, "2024-01-01", "2024-10-08"))


JOBS = {
    "monthly_usage": monthly.monthly_usage,
    "monthly_trends": _trends,
    "project_churn_monthly": monthly_reports.project_churn_monthly,
    "daily_external": _external,
    "spark_new_vs_existing": connectors.spark_new_vs_existing,
    "bic_clusters": connectors.bic_clusters,
    "compass_free_paid": tools.compass_free_paid,
    "tool_free_paid_history": tools.tool_free_paid_history,
    "trailing_revenue_series": tools.trailing_revenue_series,
    "connection_sessions": quality.connection_sessions,
    "latest_driver_version": quality.latest_driver_version,
    "connector_retention": connectors.connector_retention,
    "connector_overlap": connectors.connector_overlap,
    "driver_upgrade_lag": monthly_reports.driver_upgrade_lag,
    "driver_version_currency": monthly_reports.driver_version_currency,
    "project_driver_switches": monthly_reports.project_driver_switches,
    "os_version_drift": monthly_reports.os_version_drift,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_monthly_filters_reach_the_scan(spark, small_dir):
    plan = _plan(monthly.monthly_usage(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan, plan
    assert "processed_date" in scan[0] and "PushedFilters" in scan[0]
    assert "GreaterThanOrEqual(rt" in scan[0] and "LessThan(rt" in scan[0]
    assert "GreaterThanOrEqual(processed_date,2024-08-01)" in scan[0]
    assert "LessThanOrEqual(processed_date,2024-09-01)" in scan[0]


def test_scan_reads_only_the_columns_used(spark, small_dir):
    plan = _plan(connectors.spark_weekly(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "entries__raw__platform" not in read and "entries__raw__os__name" not in read
    assert "rt" in read and "gid__oid" in read and "entries__raw__driver__name" in read


def test_nested_scan_prunes_struct_fields(spark, small_dir):
    batches = read_batches(spark, table_path(small_dir, "handshake_batches"))
    plan = _plan(canonical_from_batches(filters.time_range(batches, "2024-03-01", "2024-04-01", col="rt")).select("d", "ts"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(rt" in scan
    read = scan.split("ReadSchema: ")[1]
    assert "driver:struct<name:string>" in read and "platform" not in read and "architecture" not in read


def test_repeated_distinct_counts_do_not_expand(spark, small_dir):
    plan = _plan(tools.compass_free_paid(spark, small_dir))
    assert "Expand" not in plan


def _read_columns(plan: str) -> set[str]:
    read = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("ReadSchema: struct<")[1]
    return set(re.findall(r"(\w+):", read.split(">")[0]))


def test_new_reports_read_only_the_columns_they_use(spark, small_dir):
    overlap = _read_columns(_plan(connectors.connector_overlap(spark, small_dir)))
    assert overlap == {"rt", "gid__oid", "entries__raw__driver__name", "entries__raw__application__name"}
    lag = _read_columns(_plan(monthly_reports.driver_upgrade_lag(spark, small_dir)))
    assert lag == {"rt", "gid__oid", "entries__raw__driver__name", "entries__raw__driver__version",
                   "entries__raw__application__name"}


def test_version_currency_windows_only_per_driver_and_never_expands(spark, small_dir):
    plan = _plan(monthly_reports.driver_version_currency(spark, small_dir))
    windows = [line.strip() for line in plan.splitlines() if line.strip().startswith("+- Window") or line.strip().startswith("Window")]
    assert len(windows) == 1, windows
    partition = windows[0].split("], [")[1]
    assert partition.startswith("d#") and "gid" not in partition and "mi#" not in partition
    assert "Expand" not in plan


@pytest.mark.parametrize("report, columns", [
    (monthly_reports.project_churn_monthly, set()),
    (monthly_reports.retention_cohorts, set()),
    (monthly_reports.driver_version_currency, {"entries__raw__driver__version"}),
    (monthly_reports.os_version_drift, {"entries__raw__os__name", "entries__raw__os__version"}),
    (monthly_reports.server_driver_matrix, {"mv"}),
])
def test_distinct_project_reports_scan_once_for_their_own_columns(spark, small_dir, report, columns):
    plan = _plan(report(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    filtered = {"rt", "processed_date", "gid__oid", "entries__raw__driver__name", "entries__raw__application__name"}
    assert _read_columns(plan) == filtered | columns


def test_lifetime_summary_does_not_expand_rows(spark, small_dir):
    assert "Expand" not in _plan(quality.project_first_last_seen(spark, small_dir))
