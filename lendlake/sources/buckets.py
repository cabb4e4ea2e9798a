"""Saved tables that are changed part by part.

The rows of a table are divided into buckets by a hash of their key, each in a
folder of its own.  A manifest says which folders are current.  A change
writes new folders for the buckets it touches, and then a new manifest: until
that is complete, readers see the tables as they were, and a change that stops
midway leaves no trace in them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources import files


class BucketedTables:
    """The tables saved in the folder ``home``, as the newest complete manifest describes them."""

    def __init__(self, spark: SparkSession, home: str, buckets: int = 64):
        self.spark, self.home, self.buckets = spark, home, buckets
        manifests = files.versions(spark, posixpath.join(home, "manifests"))
        rows = spark.read.parquet(manifests[-1]).collect() if manifests else []
        if rows and rows[0].buckets != buckets:
            raise ValueError(f"the tables in {home} are divided into {rows[0].buckets} buckets, not {buckets}")
        self.folders = {(r.table_name, r.bucket): r.folder for r in rows}

    def bucket(self, key: Column) -> Column:
        """The bucket of a row with this key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets of the keys in the single column of ``keys``; there are at most ``buckets`` of them."""
        return sorted(r[0] for r in keys.toDF("key").select(self.bucket(F.col("key"))).distinct().collect())

    def read(self, table: str, schema: T.StructType, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its buckets."""
        chosen = range(self.buckets) if only is None else only
        paths = [self.folders[table, b] for b in chosen if (table, b) in self.folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, table: str, rows: DataFrame, key: Column, only: Iterable[int]) -> None:
        """Writes ``rows`` as the new contents of the buckets ``only``; they count once ``commit`` is called."""
        folder = files.new_version(posixpath.join(self.home, table))
        rows.withColumn("bucket", self.bucket(key)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = {name for name, _, _ in files.listing(self.spark, folder)}
        for b in only:
            self.folders.pop((table, b), None)
            if f"bucket={b}" in written:
                self.folders[table, b] = posixpath.join(folder, f"bucket={b}")

    def commit(self) -> None:
        """Makes all replaced buckets current at once."""
        rows = [(table, b, folder, self.buckets) for (table, b), folder in sorted(self.folders.items())]
        manifest = self.spark.createDataFrame(rows, "table_name string, bucket int, folder string, buckets int")
        manifest.coalesce(1).write.parquet(files.new_version(posixpath.join(self.home, "manifests")))
