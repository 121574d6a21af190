"""Publishing result tables.

Whole-table replacement (``publish``) writes each new copy into a fresh
version folder ``<table>/v-<millis>-<id>`` and commits it by writing a
``_COMMITTED`` marker once the write has succeeded.  Readers take the
newest committed version, so they see the old copy or the new one, never a
mix or leftover staging rows; a failed write leaves the old copy current
and raises.  Nothing is renamed, which keeps the swap correct on object
stores, and a table is never overwritten while it is being read: the new
copy always goes to a new folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(n for n in names if n.startswith("v-"))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed copy of a table, or None if never published."""
    fs, _ = _fs(spark, table_dir)
    for name in reversed(_versions(spark, table_dir)):
        folder = f"{table_dir.rstrip('/')}/{name}"
        if fs.exists(_path(spark, f"{folder}/{MARKER}")):
            return folder
    return None


def read_published(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The current copy of a published table, or None if it was never published."""
    folder = current_version(spark, table_dir)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


def row_count(spark: SparkSession, table_dir: str) -> int:
    df = read_published(spark, table_dir)
    return 0 if df is None else df.count()


def _is_empty(spark: SparkSession, folder: str, partition_by) -> bool:
    """Whether a freshly written copy holds no rows.  A partitioned write of
    no rows leaves no partition folder (and no file to take a schema from)."""
    if partition_by:
        fs, root = _fs(spark, folder)
        prefix = f"{partition_by[0]}="
        return not any(st.isDirectory() and st.getPath().getName().startswith(prefix) for st in fs.listStatus(root))
    return spark.read.parquet(folder).isEmpty()


def publish(
    df: DataFrame,
    table_dir: str,
    skip_empty: bool = True,
    partition_by: list[str] | None = None,
) -> bool:
    """Replace a table whole with ``df``; returns whether a new copy was committed.

    With ``skip_empty`` an empty result leaves the table as it was; the
    check reads the freshly written copy, so the result is computed once.
    With ``partition_by`` the copy is written in partition folders, so one
    pass can publish several parts that readers select by partition.
    """
    spark = df.sparkSession
    name = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table_dir.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    if skip_empty and _is_empty(spark, folder, partition_by):
        fs, p = _fs(spark, folder)
        fs.delete(p, True)  # the folder was created by this call and never committed
        return False
    fs, _ = _fs(spark, folder)
    fs.create(_path(spark, f"{folder}/{MARKER}"), False).close()
    return True
