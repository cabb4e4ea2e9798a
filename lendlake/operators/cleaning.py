"""Table-level cleaning operators (``DataFrame -> DataFrame``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.text import is_missing_text, null_missing_text


def normalize_name(name: str) -> str:
    """Strip surrounding white space, lower-case, then turn each single space into ``_``.

    Runs of inner spaces are kept (``'A  B'`` gives ``'a__b'``) and punctuation stays.
    """
    return name.strip().lower().replace(" ", "_")


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Normalised names for ``columns``; raises ``ValueError`` if two would collide."""
    names = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; a collision raises ``ValueError``."""
    return df.toDF(*normalized_names(df.columns))


def is_missing(df: DataFrame, column: str) -> Column:
    """Missing-value test suited to the column's type; never null.

    Text: null or a missing-value token.  Floating point: null or NaN.
    Anything else: null.
    """
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, T.StringType):
        return is_missing_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_missing_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing-value tokens with null in the text columns (all by default)."""
    targets = set(columns if columns is not None else df.columns)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in targets and isinstance(field.dataType, T.StringType):
            out.append(null_missing_text(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is present."""
    return df.where(~is_missing(df, key))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows with a value in every listed column (all columns by default)."""
    cols = list(columns) if columns is not None else list(df.columns)
    if not cols:
        return df
    complete = F.lit(True)
    for c in cols:
        complete = complete & ~is_missing(df, c)
    return df.where(complete)


def missing_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """An ``array<string>`` of the listed columns that are missing, in the given order."""
    cols = list(columns) if columns is not None else list(df.columns)
    return F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in cols]))


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when at least one listed column is missing."""
    cols = list(columns) if columns is not None else list(df.columns)
    result = F.lit(False)
    for c in cols:
        result = result | is_missing(df, c)
    return result


def project_columns(
    df: DataFrame,
    columns: Mapping[str, Column | str],
    constants: Mapping[str, object] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select an ordered set of output columns, each a source column name or an expression.

    ``constants`` adds literal columns after them (for instance a fixed
    allowance of 14 days); ``drop`` removes output columns by name.
    """
    out = [(F.col(f"`{v}`") if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    out += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    projected = df.select(*out)
    return projected.drop(*drop) if drop else projected


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (every column by default), for a quick look."""
    keys = list(order_by) if order_by is not None else list(df.columns)
    return df.orderBy(*[F.col(f"`{k}`").asc_nulls_first() for k in keys]).limit(n)


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names; a no-op for text exports."""
    return df.select(
        *[
            F.col(f"`{f.name}`") if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`").cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )
