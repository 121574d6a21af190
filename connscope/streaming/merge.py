"""Upserting micro-batches into partitioned tables.

Each micro-batch is merged into the stored table by key: only the
partitions the batch touches are read, combined with the batch under a
merge aggregate, and replaced in one step.  Every merge used here is
idempotent (a maximum or a minimum), so a micro-batch replayed after a
failure leaves the same table, and the final table does not depend on how
the input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from connscope.sinks import Store


def stream_source_path(spark, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a
    glob that matches only that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def merge_into(updates: DataFrame, store: Store, table: str, schema: StructType, merges: dict, partition_by) -> None:
    """Merge ``updates`` into a table of ``store``.

    ``merges`` maps each value column to an aggregate function name (``max``
    or ``min``); rows equal in all other columns of ``schema`` become one.
    Readers see the table as before or with the whole batch.
    """
    spark = updates.sparkSession
    updates = updates.select(*schema.names)
    touched = updates.select(*partition_by).distinct()
    stored = store.read(spark, table, schema).join(touched, list(partition_by), "left_semi")
    keys = [c for c in schema.names if c not in merges]
    merged = stored.unionByName(updates).groupBy(*keys).agg(*[getattr(F, fn)(c).alias(c) for c, fn in merges.items()])
    store.replace(merged, table, partition_by)
