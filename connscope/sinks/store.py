"""Tables kept in parts, and the published list of the parts that make them up.

A write puts its rows into a new folder, ``<table>/load=<id>/<partition>/``, that
no reader looks at yet.  A commit publishes a new list, which names the load that
holds each partition of each table.  So one step replaces any number of
partitions in any number of tables: a write stopped half-way leaves the old rows
readable, and the other partitions' files stay as they are.

The list has a row for each partition, a few thousand for years of days, and is
read on the driver.  A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from connscope.sinks.tables import _fs, _path, current_version, publish, read_published

#: Where a partition's rows are: (table, partition folder such as ``y=2024/m=8``) -> load, or None where it has none.
Parts = dict[tuple[str, str], str | None]

DOOMED = "__doomed"


class Store:
    """Tables under one folder that change together.

    ``keep`` is how many commits a replaced copy outlives, for readers that
    still use it.  After that a store removes it if it wrote it itself; what
    earlier runs wrote stays.
    """

    def __init__(self, root: str, keep: int = 3):
        self.root, self.keep = root.rstrip("/"), keep
        self.parts_list = f"{self.root}/_parts"
        self._own: set[str] = set()  # folders that this object wrote
        self._replaced: list[list[str]] = []  # of those, what each commit took out of use

    def parts(self, spark: SparkSession) -> Parts:
        listed = read_published(spark, self.parts_list, "name string, part string, load string")
        return {} if listed is None else {(r["name"], r["part"]): r["load"] for r in listed.collect()}

    def holds(self, spark: SparkSession, table: str) -> bool:
        return any(name == table for name, _ in self.parts(spark))

    def _folder(self, table: str, part: str, load: str) -> str:
        return f"{self.root}/{table}/load={load}/{part}".rstrip("/")

    def read(self, spark: SparkSession, table: str, schema: StructType, parts: Parts | None = None) -> DataFrame:
        """The table's rows, of ``parts`` only if given; no rows if it has none."""
        listed = self.parts(spark) if parts is None else parts
        folders = [self._folder(name, part, load) for (name, part), load in listed.items() if name == table and load]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*folders).select(*schema.names)

    def write(self, rows: DataFrame, table: str, partition_by: Iterable[str] = ()) -> Parts:
        """Write rows that no reader sees before ``commit`` gets the returned parts.

        The rebalance hint spreads a heavy partition over several files.
        """
        spark, load, keys = rows.sparkSession, uuid.uuid4().hex, list(partition_by)
        folder = self._folder(table, "", load)
        if keys:
            rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(folder)
        else:
            rows.write.parquet(folder)
        fs, parts = _fs(spark, folder)[0], [""]
        for key in keys:
            below = ((p, s.getPath().getName()) for p in parts for s in fs.listStatus(_path(spark, f"{folder}/{p}".rstrip("/"))) if s.isDirectory())
            parts = [f"{p}/{name}".lstrip("/") for p, name in below if name.startswith(f"{key}=")]
        self._own.update(self._folder(table, p, load) for p in parts)
        return {(table, p): load for p in parts}

    def commit(self, spark: SparkSession, changes: Parts) -> None:
        """Let readers see ``changes`` at once, in place of what those partitions held."""
        if not changes:
            return
        old, before = self.parts(spark), current_version(spark, self.parts_list)
        rows = sorted((*at, load) for at, load in (old | changes).items() if load)
        listed = spark.createDataFrame(rows, "name string, part string, load string").coalesce(1)
        publish(listed, self.parts_list, skip_empty=False)
        self._own.add(current_version(spark, self.parts_list))
        gone = [self._folder(*at, old[at]) for at in changes if old.get(at)] + [before]
        self._replaced.append([f for f in gone if f in self._own])
        while len(self._replaced) > self.keep:
            for folder in self._replaced.pop(0):
                _fs(spark, folder)[0].delete(_path(spark, folder), True)
                self._own.discard(folder)

    def replace(self, rows: DataFrame, table: str, partition_by: Iterable[str] = ()) -> None:
        """Replace the partitions that ``rows`` holds, or a table without partitions whole."""
        self.commit(rows.sparkSession, self.write(rows, table, partition_by))

    def delete(self, spark: SparkSession, table: str, schema: StructType, partition_by: Iterable[str],
               mark: Callable[[DataFrame], DataFrame]) -> tuple[Parts, int]:
        """Write the table anew without some rows, for ``commit``; also returns how many they are.

        ``mark`` adds the boolean column ``DOOMED`` to the table's rows.  Only
        partitions that hold doomed rows are written again.
        """
        listed = {at: load for at, load in self.parts(spark).items() if at[0] == table}
        # A file's path is a URI, so the folder's own escapes are escaped once more.
        part = F.url_decode(F.regexp_extract("__file", r"/load=[^/]+/(?:(.*)/)?[^/]*$", 1))
        rows = self.read(spark, table, schema, listed)
        if not listed:
            return {}, 0
        found = mark(rows.select("*", F.col("_metadata.file_path").alias("__file"))).where(F.col(DOOMED)).groupBy(part.alias("part")).count().collect()
        touched = {(table, r["part"]): listed[table, r["part"]] for r in found}
        if not touched:
            return {}, 0
        kept = mark(self.read(spark, table, schema, touched)).where(~F.coalesce(F.col(DOOMED), F.lit(False))).select(*schema.names)
        return dict.fromkeys(touched) | self.write(kept, table, partition_by), sum(r["count"] for r in found)
