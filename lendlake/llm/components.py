"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed


def component_roots(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns ``a``, ``b``), the smallest id it is connected to: columns ``id``, ``root``.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  The
    links shrink to stars around the smallest ids in about log(n) rounds.
    Each step is one aggregate and one join, so an id with very many links is
    split like any skewed join key.  Self-links name ids without neighbours.
    Links with a null end are ignored.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    stars = checkpointed(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = checkpointed(_link_smaller(_link_larger(stars)))
    return stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))


def _summary(stars: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    mixed = F.xxhash64("a", "b")
    return tuple(stars.agg(F.count("a"), F.sum(F.pmod(mixed, F.lit(1_000_003))), F.bit_xor(mixed)).first())


def _link_larger(stars: DataFrame) -> DataFrame:
    """Links every id's larger neighbours to the smallest of its neighbours and itself."""
    both = stars.union(stars.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    roots = least.where("least = a").select("a", F.col("least").alias("b"))
    return moved.union(roots).distinct()


def _link_smaller(stars: DataFrame) -> DataFrame:
    """Links every id and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("least"))
    moved = stars.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
