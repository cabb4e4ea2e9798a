"""Connected groups of values that are linked in pairs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """For every value in ``links`` (columns ``a``, ``b``), the smallest value it is connected to: ``member``, ``first``.

    Each round gives every value the smallest ``first`` among its own and its
    neighbours', and then that value's ``first`` in turn, so the distance
    covered doubles and chains need few rounds.  Rounds are saved in the work
    folder, so a lost executor does not repeat them.
    """
    spark = links.sparkSession
    folder = posixpath.join(work_dir(spark), "groups", uuid.uuid4().hex)

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = links.union(links.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL").distinct()
    edges = saved(both.toDF("member", "near"), "links")
    groups = saved(edges.groupBy("member").agg(F.least("member", F.min("near")).alias("first")), "0")
    step = 0
    while True:
        step += 1
        near = edges.join(groups.toDF("near", "offered"), "near").groupBy("member").agg(F.min("offered").alias("offered"))
        told = groups.join(near, "member").select("member", F.least("first", "offered").alias("now"), "first")
        jumped = told.join(groups.toDF("now", "then"), "now").select("member", F.least("now", "then").alias("first"), (F.col("first") != F.least("now", "then")).alias("moved"))
        after = saved(jumped, str(step))
        if after.where("moved").isEmpty():
            return after.select("member", "first")
        groups = after.select("member", "first")
