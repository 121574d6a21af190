"""Approximate reports stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from connscope.operators import quality
from connscope.plans import quality as jobs
from connscope.sources import read_handshakes, table_path


def test_weekly_estimates_within_five_percent(spark, data_dir):
    est = jobs.approx_weekly_active_projects(spark, data_dir)
    from connscope import vocab
    from connscope.functions.apps import driver_family, in_names
    from connscope.functions.calendar import week_start

    rows = quality.with_valid_gid(read_handshakes(spark, table_path(data_dir, "handshakes")))
    rows = rows.where(in_names(F.col("entries__raw__driver__name"), vocab.MONTHLY_DRIVERS))
    exact = rows.groupBy(week_start(F.col("rt")).alias("week"),
                         driver_family(F.col("entries__raw__driver__name")).alias("family")).agg(
        F.countDistinct("gid").alias("exact"))
    joined = exact.join(est, ["week", "family"], "full").collect()
    assert joined
    for r in joined:
        assert r["exact"] is not None and r["projects_estimate"] is not None
        assert abs(r["projects_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_lateness_quantiles_within_rank_error(spark, data_dir):
    approx = {r["period"]: r for r in jobs.approx_lateness_quantiles(spark, data_dir).collect()}
    hs = read_handshakes(spark, table_path(data_dir, "handshakes"))
    lags = hs.select(F.trunc("rt", "month").alias("period"), quality.lag_days().alias("lag")).collect()
    by_period = {}
    for r in lags:
        by_period.setdefault(r["period"], []).append(r["lag"])
    assert set(by_period) == set(approx)
    for period, values in by_period.items():
        values.sort()
        n = len(values)
        assert approx[period]["rows"] == n

        def q(x):
            return values[min(max(math.ceil(x * n), 1), n) - 1]

        for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert q(p - 0.01) <= approx[period][col] <= q(p + 0.01), (period, col)
