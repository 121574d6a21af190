"""Cluster snapshots as dated periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["ca_instance_size", "bi_connector"]


def state_periods(history: DataFrame) -> DataFrame:
    """One row per run of consecutive days on which a cluster's size and BI connector setting stay the same.

    A day without a snapshot ends a period; NULL is a state of its own.
    Within one state, a day less its position is the same for all days of a run.
    Windows hold one cluster's days.
    """
    days = history.groupBy("cluster_id", "date").agg(F.max(F.struct(*STATE)).alias("state")).select("cluster_id", "date", "state.*")
    position = F.row_number().over(Window.partitionBy("cluster_id", *STATE).orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", position)).groupBy("cluster_id", "run", *STATE)
    return runs.agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to")).select("cluster_id", "valid_from", "valid_to", *STATE)


def daily_states(periods: DataFrame) -> DataFrame:
    """The snapshots that ``state_periods`` made the periods of, one for each cluster and day."""
    return periods.select("cluster_id", F.explode(F.sequence("valid_from", "valid_to")).alias("date"), *STATE)
