"""Equi-joins of loans to customers.

Spark picks the strategy: a broadcast hash join when the customer side is
below ``spark.sql.autoBroadcastJoinThreshold`` (a size check made by the
planner, and again at run time by adaptive execution), otherwise a sort-merge
join.  No broadcast is forced, since the customer table grows with the data.
The loans without a card and those of the cards with the most loans are
divided among many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import fill_missing_text

PARTS = 32  # parts that the rows of a frequent value are divided into
PART, COPY = "__part", "__copy"


def frequent_values(df: DataFrame, column: str, n: int = 20) -> list:
    """About the ``n`` most frequent values of ``column``, nulls left out, from one pass that keeps a sketch of bounded size."""
    present = df.select(df[column].alias("value")).where("value IS NOT NULL")
    top = present.agg(F.expr(f"approx_top_k(value, {n})").alias("top")).first().top
    return [found.item for found in top or []]


def spread(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, frequent: Sequence | None = None
) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides and the condition of a join that must keep no single task busy with one key.

    Left rows with a null or ``frequent`` key are dealt into ``PARTS`` parts by
    a hash of the row, and right rows with a frequent key are copied to each
    part, so every left row meets every right row of its key exactly once.
    ``frequent`` is found by a pass over the left keys if it is not given;
    which keys are in it changes no result.  The sides gain the columns
    ``PART`` and ``COPY``.
    """
    if frequent is None:
        frequent = [] if left.isStreaming else frequent_values(left, left_key)
    many = left[left_key].isNull() | left[left_key].isin(list(frequent))
    part = F.when(many, F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.lit(PARTS))).otherwise(0).cast("int")
    everywhere = F.sequence(F.lit(0), F.lit(PARTS - 1))
    copies = F.when(right[right_key].isin(list(frequent)), everywhere).otherwise(F.array(F.lit(0)))
    left, right = left.withColumn(PART, part), right.withColumn(COPY, F.explode(copies))
    return left, right, (left[left_key] == right[right_key]) & (left[PART] == right[COPY])


def left_join_fk(left: DataFrame, right: DataFrame, left_key: str, right_key: str, frequent: Sequence | None = None) -> DataFrame:
    """Left join on differently named keys, then drop the left (foreign) key.

    Columns: the left columns without ``left_key`` in order, then all right
    columns.  A left row with no match keeps nulls for the right columns, so
    an unmatched loan keeps no card number.  Repeated right keys multiply rows.
    ``frequent`` is as in ``spread``.
    """
    kept, added = [c for c in left.columns if c != left_key], right.columns
    left, right, same = spread(left, right, left_key, right_key, frequent)
    return left.join(right, same, "left").select(*[left[c] for c in kept], *[right[c] for c in added])


def left_join_default(
    left: DataFrame, right: DataFrame, key: str, defaults: dict[str, str] | None = None, frequent: Sequence | None = None
) -> DataFrame:
    """Left join on a shared key, keeping the left column order, then fill right-side nulls.

    ``defaults`` maps right-side columns to the text that replaces a null,
    such as ``{'Customer Name': 'Unknown Customer'}``.  ``frequent`` is as in ``spread``.
    """
    defaults = defaults or {}
    left_cols, right_cols = left.columns, [c for c in right.columns if c != key]
    left, right, same = spread(left, right, key, key, frequent)
    joined = left.join(right, same, "left")
    out = [left[c] for c in left_cols]
    for c in right_cols:
        col = right[c]
        if c in defaults:
            col = fill_missing_text(col, defaults[c])
        out.append(col.alias(c))
    return joined.select(*out)
