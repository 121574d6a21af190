"""Appending numbered batches to several tables, each batch exactly once.

A batch goes to a folder of its own in every table, and counts once a marker says
that all of them are complete.  Written again after a stop, it replaces what the
stopped try left; a batch that already counts is passed over.  Earlier batches
are never touched.  Only the newest one can be unfinished, so a reader checks one
marker, however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from connscope.sinks.tables import _fs, _path


def _marker(root: str, batch: int) -> str:
    return f"{root.rstrip('/')}/_complete/{batch}"


def append_batch(tables: dict[str, DataFrame], root: str, batch: int) -> bool:
    """Add a batch to the named tables under ``root``; false if it was there already.

    Batches are numbered from 0 upwards, as a stream numbers them, and each
    names the same tables.
    """
    spark = next(iter(tables.values())).sparkSession
    fs, marker = _fs(spark, _marker(root, batch))
    if fs.exists(marker):
        return False
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/batch={batch}")
    fs.create(marker, False).close()
    return True


def read_appended(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches of a table; no rows before the first."""
    path = f"{root.rstrip('/')}/{name}"
    fs, folder = _fs(spark, path)
    batches = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []
    last = max(batches, default=-1)
    if last >= 0 and not fs.exists(_path(spark, _marker(root, last))):
        last -= 1
    if last < 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    return rows.where(F.col("batch") <= last).drop("batch")
