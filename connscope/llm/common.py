"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.session import fresh_dir, shared_dir

#: The six ASCII white-space characters, as a character class for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Used for narrow intermediate tables that several later steps read, so the
    texts are scanned once and a lost executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """Intermediate tables of one run, as compressed Parquet in a shared folder of their own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.tables = spark, fresh_dir(spark, label), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Remove the tables, once nothing reads them any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def batches_of(batch, rows: int) -> Iterator:
    """Slices of an Arrow batch, so that a few very long texts don't expand together."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` occurs in ``ids``, without shuffling most of the others.

    A bitmap of hashed ids, 16 MB at most whatever their number, goes to every
    task and sifts the rows; an exact join follows.  So wide rows are joined
    only if they are wanted or, rarely, share a hash.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(2**27))
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    shared = rows.sparkSession.sparkContext.broadcast({r["part"]: bytes(r["bits"]) for r in maps})

    @F.pandas_udf("boolean")
    def held(part: pd.Series, bit: pd.Series) -> pd.Series:
        return pd.Series([(b >> 3) < len(m := shared.value.get(p, b"")) and m[b >> 3] >> (b & 7) & 1 == 1 for p, b in zip(part, bit)])

    sifted = rows.where(held(F.bitmap_bucket_number(place), F.bitmap_bit_position(place)))
    return sifted.join(ids.select(column), column, "left_semi")


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` for every end of ``links(src, dst)``: the smallest id reachable.

    Minimum labels spread over the links, and each round a vertex also takes
    its label's own label, so the rounds grow with the logarithm of a
    component's width.  Every step is a hash aggregation or a join that
    adaptive execution can split; nothing is collected.  No links give no rows.
    """
    both = settled(links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = settled(both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("low")).select("id", F.least("id", "low").alias("component")))
    total = None
    for _ in range(max_rounds):
        # Labels only ever fall, so an unchanged sum means that none changed.
        now = labels.agg(F.sum(F.col("component").cast("decimal(20,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        offered = both.join(labels, both.src == labels.id).select(F.col("dst").alias("id"), "component")
        jumped = labels.select("id", F.col("component").alias("via")).join(
            labels.select(F.col("id").alias("via"), "component"), "via"
        ).select("id", "component")
        labels = settled(labels.unionByName(offered).unionByName(jumped).groupBy("id").agg(F.min("component").alias("component")))
    raise RuntimeError("the components did not settle")
