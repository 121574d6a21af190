"""Properties that tie the reports together: partitions, totals, one-pass equals per-period."""

from datetime import date

from pyspark.sql import functions as F

from connscope import schemas
from connscope.functions.calendar import add_months
from connscope.operators import revenue
from connscope.operators.rollups import split_internal
from connscope.plans import connectors, daily, monthly, tools
from connscope.sources import read_billing, read_handshakes, table_path
from tests.compare import assert_same_rows, rows_of_spark


def test_internal_and_external_partition_the_daily_groups(spark, data_dir):
    groups = daily.daily_group_frame(daily._batches(spark, data_dir), date(2024, 1, 1), date(2024, 10, 8))
    internal, external = split_internal(groups)
    assert internal.count() + external.count() == groups.count()
    assert internal.join(external, list(schemas.DAILY_INTERNAL_COLUMNS[:-1]), "inner").isEmpty()


def test_connection_counts_add_up_to_external_entries(spark, data_dir):
    counted = daily.daily_connection_count(spark, data_dir)
    keys = counted.select(*schemas.DAILY_KEYS)
    assert_same_rows(rows_of_spark(keys)[1], rows_of_spark(daily.daily_external(spark, data_dir).select(*schemas.DAILY_KEYS))[1])
    from connscope.functions.apps import in_names, is_internal_app
    from connscope import vocab
    from connscope.sources import canonical_from_batches

    entries = canonical_from_batches(daily._batches(spark, data_dir)).where(
        in_names(F.col("d"), vocab.DAILY_DRIVERS) & ~is_internal_app(F.col("a"))
    )
    assert counted.agg(F.sum("c")).first()[0] == entries.count()


def test_history_in_one_pass_equals_month_by_month(spark, data_dir):
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    one_pass = monthly.monthly_history_frame(hs, date(2024, 5, 1), date(2024, 8, 1))
    parts = None
    for k in range(5, 9):
        m = date(2024, k, 1)
        part = monthly.monthly_usage_frame(hs, m, add_months(m, 1))
        parts = part if parts is None else parts.unionByName(part)
    assert_same_rows(rows_of_spark(one_pass)[1], rows_of_spark(parts.select(*one_pass.columns))[1])


def test_or_signature_removes_test_client_rows(spark, data_dir):
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    rows = monthly.filtered_month_rows(hs, date(2024, 8, 1), date(2024, 9, 1))
    assert rows.where(monthly.test_client_signature("and")).isEmpty()
    assert not rows.where(monthly.test_client_signature("or")).isEmpty()
    kept = monthly.except_clients(spark, data_dir)
    assert kept.where(F.col("entries__raw__driver__name").contains("java")
                      & F.col("entries__raw__os__version").startswith("3T")
                      & (F.col("entries__raw__driver__version").startswith("018")
                         | F.col("entries__raw__driver__version").startswith("019"))).isEmpty()


def test_new_plus_existing_is_the_total(spark, data_dir):
    for report in (connectors.spark_new_vs_existing, connectors.kafka_new_vs_existing):
        for r in report(spark, data_dir).collect():
            assert r["new_projects"] + r["existing_projects"] == r["count_projects"]


def test_tool_users_never_exceed_totals_and_totals_agree(spark, data_dir):
    reports = tools.free_paid_reports(spark, data_dir, date(2024, 8, 1))
    totals = set()
    for df in reports.values():
        r = df.first()
        assert r["num_paid_orgs_tool_usage"] <= r["num_paid_orgs_total"]
        assert r["num_free_orgs_tool_usage"] <= r["num_free_orgs_total"]
        totals.add((r["num_paid_orgs_total"], r["num_free_orgs_total"]))
    assert len(totals) == 1


def test_month_end_revenue_for_a_range_equals_each_month(spark, data_dir):
    billing = read_billing(spark, table_path(data_dir, "billing"))
    ranged = revenue.revenue_by_month_end(billing, date(2024, 1, 1), date(2024, 9, 1))
    for k in (1, 2, 6, 8, 9):
        m = date(2024, k, 1)
        single = revenue.revenue_at_month_end(billing, m)
        part = ranged.where(F.col("period") == F.lit(m)).select("org_id", "usage_date", "last_30_days")
        assert_same_rows(rows_of_spark(single)[1], rows_of_spark(part.select(*single.columns))[1], str(m))


def test_month_end_revenue_is_the_last_day_of_the_trailing_series(spark, data_dir):
    billing = read_billing(spark, table_path(data_dir, "billing"))
    for m in (date(2024, 2, 1), date(2024, 6, 1), date(2024, 8, 1)):
        series = revenue.trailing_revenue_series(billing, m)
        last = add_months(m, 1).replace(day=1)
        from datetime import timedelta

        e = last - timedelta(days=1)
        long_form = series.where(F.col("usage_date") == F.lit(e)).groupBy("org_id").agg(
            F.sum("trailing_30_usage").alias("v"))
        short = revenue.revenue_at_month_end(billing, m).select("org_id", F.col("last_30_days").alias("v"))
        assert_same_rows(rows_of_spark(long_form)[1], rows_of_spark(short)[1], str(m))


def test_revenue_boundaries(spark):
    # Made-up billing lines for one organisation.
    rows = [
        (date(2024, 8, 1), "o1", "COMPUTE", "5.00"),     # day 1 of a 31-day month is outside the window
        (date(2024, 6, 1), "o2", "COMPUTE", "5.00"),     # inside the window of a 30-day month
        (date(2024, 8, 15), "o3", "COMPUTE", "10.00"),   # credit does not offset revenue
        (date(2024, 8, 15), "o3", "COMPUTE", "-10.00"),
        (date(2024, 9, 2), "o4", "COMPUTE", "7.00"),     # after the month: a row with 0
        (date(2024, 8, 10), None, "COMPUTE", "3.00"),    # NULL organisation never counts
    ]
    df = spark.createDataFrame(
        [(d, {"oid": o} if o else None, s, v) for d, o, s, v in rows],
        "usage_date date, org_id struct<oid:string>, sku_name string, v string",
    ).withColumn("daily_net_revenue", F.col("v").cast("decimal(18,2)")).drop("v")
    aug = {r["org_id"]: float(r["last_30_days"]) for r in revenue.revenue_at_month_end(df, date(2024, 8, 1)).collect()}
    assert aug == {"o1": 0.0, "o3": 10.0, "o4": 0.0}
    june = {r["org_id"]: float(r["last_30_days"]) for r in revenue.revenue_at_month_end(df, date(2024, 6, 1)).collect()}
    assert june["o2"] == 5.0


def test_overlapping_projects_are_users_of_each_connector(spark, data_dir):
    uses = connectors.connector_uses(connectors._rows(spark, data_dir))
    users = {
        (r["period"], r["connector"]): r["n"]
        for r in uses.where(F.col("gid").isNotNull())
        .groupBy(F.trunc("ts", "month").alias("period"), "connector")
        .agg(F.countDistinct("gid").alias("n"))
        .collect()
    }
    overlap = connectors.connector_overlap(spark, data_dir).collect()
    assert overlap
    per_connector = {}
    for r in overlap:
        for c in r["connectors"].split("+"):
            per_connector[(r["period"], c)] = per_connector.get((r["period"], c), 0) + r["projects"]
    assert all(n <= users[k] for k, n in per_connector.items())
