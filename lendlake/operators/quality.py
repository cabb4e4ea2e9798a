"""Data-quality measures: duplicate keys, load counts, missing values, quotes.

Each measure over a whole table is one aggregate, so a table is scanned once
however many numbers are taken from it.  Per-key work is an aggregate plus a
semi-join rather than a window, so a key that holds a large share of the rows
is counted by partial aggregation on every partition instead of being sorted
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.text import quote_count as quote_count_expr
from lendlake.operators.cleaning import is_missing

_KEY = "__dup_key"


def duplicate_key_rows(df: DataFrame, key: Column) -> DataFrame:
    """Every row whose ``key`` value occurs in two or more rows, each once per occurrence.

    ``key`` is an expression over ``df`` (for instance an id typed as an
    integer, so that ``12`` and ``12.0`` match).  Null keys are never reported.
    """
    keyed = df.withColumn(_KEY, key)
    repeated = keyed.where(F.col(_KEY).isNotNull()).groupBy(_KEY).count().where(F.col("count") > 1).select(_KEY)
    return keyed.join(repeated, _KEY, "left_semi").drop(_KEY)


def duplicate_key_count(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """One row: surplus rows (present keys minus distinct keys) and whether any exist."""
    agg = df.agg(F.count(key).alias("present"), F.count_distinct(key).alias("distinct_keys"))
    surplus = (F.col("present") - F.col("distinct_keys")).cast("long")
    return agg.select(
        F.lit(table_name).alias("table_name"),
        surplus.alias("surplus_rows"),
        (surplus > 0).alias("has_duplicates"),
    )


def approx_distinct_keys(df: DataFrame, key: Column, table_name: str, lg_config_k: int = 16) -> DataFrame:
    """One row: exact rows with a key, and a HyperLogLog estimate of distinct keys.

    The estimate comes from a DataSketches HLL sketch with ``2**lg_config_k``
    buckets (relative error about 0.4% at the default 16, so well within 2%);
    sketches merge across partitions, so this is one pass with no shuffle of
    keys.  It is capped at the row count, which the number of distinct keys
    can never exceed.  Integer and text keys are sketched as they are, other
    types by their text.
    """
    sketched = key if isinstance(df.select(key).schema.fields[0].dataType, (T.LongType, T.IntegerType, T.StringType)) else key.cast("string")
    agg = df.where(key.isNotNull()).agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketched, lg_config_k)).alias("estimate"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows_kept").cast("long").alias("rows_kept"),
        F.least(F.col("estimate"), F.col("rows_kept")).cast("double").alias("distinct_keys_estimate"),
    )


def load_metrics(raw: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row of load counts for a raw table and its key column.

    ``columns_renamed`` is the column count: the keyed load renames every
    column, changed or not.
    """
    removed = F.count_if(is_missing(raw, key)).cast("long")
    return raw.agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"), removed.alias("rows_removed")).select(
        F.lit(table_name).alias("table_name"),
        "rows_loaded",
        F.lit(len(raw.columns)).cast("long").alias("columns_renamed"),
        "rows_removed",
        (F.col("rows_loaded") - F.col("rows_removed")).alias("rows_kept"),
    )


def quote_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of double-quote characters in ``column`` over all rows."""
    return df.agg(F.coalesce(F.sum(quote_count_expr(column)), F.lit(0)).cast("long").alias("quotes_removed")).select(
        F.lit(column).alias("column_name"), "quotes_removed"
    )


def flagged_count(df: DataFrame, flag: str) -> DataFrame:
    """One row: the number of rows with ``flag`` true."""
    return df.agg(F.count_if(F.col(flag)).cast("long").alias("flagged_rows")).select(
        F.lit(flag).alias("flag_name"), "flagged_rows"
    )


def missing_value_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, missing rows, null rows and rows missing only by token or NaN.

    All counts come from a single aggregate, then are turned into rows.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    aggs = [F.count(F.lit(1)).cast("long").alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).cast("long").alias(f"__m{i}"))
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(f"__n{i}"))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").alias("missing_rows"),
            F.col(f"__n{i}").alias("null_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return (
        df.agg(*aggs)
        .select("__rows", F.inline(F.array(*entries)))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("__rows").alias("rows"),
            "missing_rows",
            "null_rows",
            (F.col("missing_rows") - F.col("null_rows")).alias("token_rows"),
        )
    )
