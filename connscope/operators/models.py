"""Learned scores over the usage history: paid conversion, churn risk, volume anomalies.

Features are built with DataFrame aggregations (one row per organisation
or project and month) and models are fitted with Spark ML, so training is
distributed like the rest of the job.  Each model is trained on earlier
months and evaluated on a later, held-out month before it scores the
current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from connscope import vocab
from connscope.functions.apps import driver_family


def monthly_project_features(rows: DataFrame) -> DataFrame:
    """Per (gid, period): handshakes, active days, driver families, tool flags."""
    flags = [F.max(F.coalesce(F.col("a").contains(s), F.lit(False))).cast("int").alias(f"uses_{t}")
             for t, s in vocab.TOOLS.items()]
    return rows.where(F.col("gid").isNotNull()).groupBy("gid", F.trunc("ts", "month").alias("period")).agg(
        F.count(F.lit(1)).alias("handshakes"),
        F.countDistinct(F.to_date("ts")).alias("active_days"),
        F.countDistinct(driver_family(F.col("d"))).alias("families"),
        F.countDistinct("d").alias("drivers"),
        *flags,
    )


def _fit_logistic(train: DataFrame, features: list[str], label: str = "label"):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def _score(model, df: DataFrame, out: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction"
    )


def _auc(model, df: DataFrame, label: str = "label") -> float | None:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    if df.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol=label).evaluate(model.transform(df))


def volume_anomalies(rows: DataFrame, history_weeks: int = 8, threshold: float = 3.0, min_history: int = 4) -> DataFrame:
    """Days whose handshake volume per driver family departs from its weekly pattern.

    The expected volume of a day is the mean of the same weekday over the
    previous ``history_weeks`` weeks (days without handshakes count as 0);
    a day is flagged when it lies more than ``threshold`` standard
    deviations away.  The window holds one row per family and day.
    """
    daily = rows.groupBy(driver_family(F.col("d")).alias("family"), F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("handshakes")
    )
    span = daily.groupBy("family").agg(F.min("date").alias("lo"), F.max("date").alias("own_hi"))
    # Every family runs to the last day of the data, so one that stops shows as days without handshakes.
    span = span.withColumn("hi", F.max("own_hi").over(Window.partitionBy()))
    spine = span.select("family", F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = spine.join(daily, ["family", "date"], "left").withColumn(
        "handshakes", F.coalesce(F.col("handshakes"), F.lit(0)).cast("long")
    )
    w = Window.partitionBy("family", F.dayofweek("date")).orderBy("date").rowsBetween(-history_weeks, -1)
    stats = filled.select(
        "family", "date", "handshakes",
        F.avg("handshakes").over(w).alias("expected"),
        F.stddev_samp("handshakes").over(w).alias("stddev"),
        F.count("handshakes").over(w).alias("history"),
    )
    z = (F.col("handshakes") - F.col("expected")) / F.greatest(F.col("stddev"), F.lit(1.0))
    return stats.withColumn("z_score", z).withColumn(
        "is_anomaly", (F.col("history") >= min_history) & (F.abs(F.col("z_score")) > threshold)
    )
