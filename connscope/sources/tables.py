"""Table readers with declared schemas, and the canonical handshake frame.

Flat handshakes and nested batch documents both become one canonical frame
(``ts d dv gid os osa osv a p sv``, plus ``processed_date`` when flat), so
every operator downstream is written once.  Schemas are declared, never
inferred: an absent column reads as NULL, extra columns are ignored, and
the Parquet scan only reads the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope import schemas
from connscope.session import prepare


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(schema).format(fmt).load(path)


def read_handshakes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Flat handshakes, one row per handshake, in the warehouse layout."""
    return _read(spark, path, schemas.HANDSHAKES, fmt)


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Nested handshake documents, one per project and batch."""
    return _read(spark, path, schemas.HANDSHAKE_BATCHES, fmt)


def read_billing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.BILLING, fmt)


def read_projects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.PROJECTS, fmt)


def read_cluster_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.CLUSTER_HISTORY, fmt)


def read_driver_support(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Driver releases with the oldest and newest server series that each supports."""
    return _read(spark, path, schemas.DRIVER_SUPPORT, fmt)


def canonical_from_flat(handshakes: DataFrame) -> DataFrame:
    """Rename the warehouse columns to the canonical short names."""
    return handshakes.select(
        F.col("rt").alias("ts"),
        F.col("entries__raw__driver__name").alias("d"),
        F.col("entries__raw__driver__version").alias("dv"),
        F.col("gid__oid").alias("gid"),
        F.col("entries__raw__os__name").alias("os"),
        F.col("entries__raw__os__architecture").alias("osa"),
        F.col("entries__raw__os__version").alias("osv"),
        F.col("entries__raw__application__name").alias("a"),
        F.col("entries__raw__platform").alias("p"),
        F.col("mv").alias("sv"),
        F.col("processed_date"),
    )


def _entry_paths(e: Column) -> list[Column]:
    # A NULL struct anywhere on a path yields NULL, which field access does natively.
    raw = e.getField("raw")
    return [
        raw.getField("driver").getField("name"),
        raw.getField("driver").getField("version"),
        raw.getField("os").getField("name"),
        raw.getField("os").getField("architecture"),
        raw.getField("os").getField("version"),
        raw.getField("application").getField("name"),
        raw.getField("platform"),
    ]


def _exploded(batches: DataFrame) -> DataFrame:
    # explode (not explode_outer): NULL and empty lists give no row.
    return batches.select("rt", "gid", "mv", F.explode("entries").alias("e"))


def canonical_from_batches(batches: DataFrame) -> DataFrame:
    """One canonical row per list element of the nested documents."""
    d, dv, os_, osa, osv, a, p = _entry_paths(F.col("e"))
    return _exploded(batches).select(
        F.col("rt").alias("ts"),
        d.alias("d"),
        dv.alias("dv"),
        F.col("gid"),
        os_.alias("os"),
        osa.alias("osa"),
        osv.alias("osv"),
        a.alias("a"),
        p.alias("p"),
        F.col("mv").alias("sv"),
    )


def flatten_batches(batches: DataFrame) -> DataFrame:
    """Nested documents as flat rows in the warehouse's ``__`` layout.

    One row per list element, repeated documents included; values are
    copied unchanged.
    """
    d, dv, os_, osa, osv, a, p = _entry_paths(F.col("e"))
    return _exploded(batches).select(
        F.col("rt"),
        F.col("gid").alias("gid__oid"),
        F.col("mv"),
        d.alias("entries__raw__driver__name"),
        dv.alias("entries__raw__driver__version"),
        os_.alias("entries__raw__os__name"),
        osa.alias("entries__raw__os__architecture"),
        osv.alias("entries__raw__os__version"),
        a.alias("entries__raw__application__name"),
        p.alias("entries__raw__platform"),
    )
