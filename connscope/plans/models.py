"""Model-backed reports: paid conversion, project churn risk, volume anomalies and usage forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.functions.apps import driver_family
from connscope.functions.calendar import add_months, last_complete_months, recent_weeks_start, ts_literal, week_start
from connscope.functions.ids import normalized_gid
from connscope.operators import filters, forecast, models, revenue, tools
from connscope.plans import defaults
from connscope.sources import canonical_from_flat, read_billing, read_handshakes, read_projects, table_path

PROJECT_FEATURES = ["handshakes", "active_days", "families", "drivers", "uses_compass", "uses_vscode", "uses_shell"]


def _rows(spark, data_dir):
    return canonical_from_flat(read_handshakes(spark, table_path(data_dir, "handshakes")))


def org_months_paid(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    """Per (org, period): 1 if the organisation is paying at the end of the month, from revenue alone."""
    rev = revenue.revenue_by_month_end(read_billing(spark, table_path(data_dir, "billing")), first, add_months(last, 1))
    return rev.select("org_id", "period", (F.col("last_30_days") > 0).cast("int").alias("paid"))


def org_month_features(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    """Per (org, period) from ``first`` to ``last``: usage features of its customer projects and paid status."""
    rows = _rows(spark, data_dir).where(
        (F.col("ts") >= F.lit(first).cast("timestamp")) & (F.col("ts") < F.lit(add_months(last, 1)).cast("timestamp"))
    )
    proj = tools.customer_projects(read_projects(spark, table_path(data_dir, "projects"))).where(
        F.col("org_id").isNotNull()
    )
    feats = models.monthly_project_features(rows).join(proj, "gid")
    per_org = feats.groupBy("org_id", "period").agg(
        F.countDistinct("gid").alias("projects"),
        F.sum("handshakes").alias("handshakes"),
        F.max("active_days").alias("active_days"),
        F.max("families").alias("families"),
        F.max("drivers").alias("drivers"),
        *[F.max(f"uses_{t}").alias(f"uses_{t}") for t in ("compass", "vscode", "shell")],
    )
    return per_org.join(org_months_paid(spark, data_dir, first, last), ["org_id", "period"], "left").fillna({"paid": 0})


ORG_FEATURES = ["projects", "handshakes", "active_days", "families", "drivers", "uses_compass", "uses_vscode", "uses_shell"]


def paid_conversion_model(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, months: int = 6) -> DataFrame:
    """Score current free organisations for becoming paying next month.

    Training rows: an organisation free at the end of month m, labelled 1
    when it is paid at the end of m + 1.  The model is fitted on all but the
    last labelled month, evaluated on that held-out month (``holdout_auc``),
    and scores organisations free at the end of the last complete month.
    """
    first, end = last_complete_months(as_of, months)
    current = add_months(end, -1)
    feats = org_month_features(spark, data_dir, first, current).persist()
    paid = org_months_paid(spark, data_dir, first, current)
    nxt = paid.select("org_id", F.add_months("period", -1).alias("period"), F.col("paid").alias("label"))
    labelled = feats.where(F.col("paid") == 0).join(nxt, ["org_id", "period"], "left").fillna({"label": 0})
    labelled = labelled.where(F.col("period") < F.lit(current))
    holdout_month = add_months(current, -1)
    train = labelled.where(F.col("period") < F.lit(holdout_month))
    holdout = labelled.where(F.col("period") == F.lit(holdout_month))
    model = models._fit_logistic(train, ORG_FEATURES)
    auc = models._auc(model, holdout)
    scoring = feats.where((F.col("period") == F.lit(current)) & (F.col("paid") == 0))
    out = models._score(model, scoring, "conversion_score")
    return out.select(
        "org_id", "period", *ORG_FEATURES, "conversion_score",
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def project_churn_risk(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, months: int = 6) -> DataFrame:
    """Score each customer project active last month for risk of not connecting next month.

    Features: this month's usage, last month's handshakes and the number of
    active months so far.  Label: active in m, inactive in m + 1.  Fitted on
    earlier months, evaluated on the last labelled month (``holdout_auc``).
    """
    first, end = last_complete_months(as_of, months)
    current = add_months(end, -1)
    rows = _rows(spark, data_dir).where(F.col("ts") >= F.lit(first).cast("timestamp"))
    proj = tools.customer_projects(read_projects(spark, table_path(data_dir, "projects")))
    feats = models.monthly_project_features(rows).join(proj.select("gid"), "gid")
    from pyspark.sql.window import Window

    w = Window.partitionBy("gid").orderBy("period")
    feats = feats.withColumns({
        "prev_handshakes": F.coalesce(
            F.when(F.lag("period").over(w) == F.add_months("period", -1), F.lag("handshakes").over(w)), F.lit(0)
        ),
        "months_active": F.row_number().over(w),
        "next_period": F.lead("period").over(w),
    }).persist()
    label = F.when(F.col("next_period") == F.add_months("period", 1), 0).otherwise(1)
    features = PROJECT_FEATURES + ["prev_handshakes", "months_active"]
    labelled = feats.where(F.col("period") < F.lit(current)).withColumn("label", label)
    holdout_month = add_months(current, -1)
    model = models._fit_logistic(labelled.where(F.col("period") < F.lit(holdout_month)), features)
    auc = models._auc(model, labelled.where(F.col("period") == F.lit(holdout_month)))
    scored = models._score(model, feats.where(F.col("period") == F.lit(current)), "churn_risk")
    return scored.select("gid", "period", *features, "churn_risk", F.lit(auc).cast("double").alias("holdout_auc"))


def handshake_volume_anomalies(spark: SparkSession, data_dir: str, history_weeks: int = 8,
                               threshold: float = 3.0) -> DataFrame:
    """Days on which a known driver family's handshake volume departs from its weekly pattern."""
    from connscope import vocab
    from connscope.operators.filters import drivers

    return models.volume_anomalies(drivers(_rows(spark, data_dir), vocab.MONTHLY_DRIVERS), history_weeks, threshold)


def weekly_family_projects(spark: SparkSession, data_dir: str, end) -> DataFrame:
    """Distinct customer projects per driver family and week, for the weeks before ``end``."""
    rows = filters.customer_apps(filters.drivers(_rows(spark, data_dir).where(F.col("ts") < ts_literal(end))))
    counted = rows.groupBy(driver_family(F.col("d")).alias("family"), week_start(F.col("ts")).alias("week"))
    return counted.agg(F.countDistinct(normalized_gid(F.col("gid"))).alias("value"))


def driver_usage_forecast(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF, weeks: int = 8) -> DataFrame:
    """Weekly active customer projects expected per driver family for ``weeks`` weeks from ``as_of``'s own on.

    Learns from all complete weeks before.  ``error`` is the chosen method's mean
    error over the family's past, to compare with carrying on last week's value.
    """
    series = weekly_family_projects(spark, data_dir, recent_weeks_start(as_of, 0))
    return forecast.weekly_forecast(series, weeks).withColumnRenamed("forecast", "projects")
