"""CSV exports: reading headed files as text, and writing CSV copies.

Exports quote fields with ``"`` and escape an inner quote by doubling it, so
both the reader and the writer set ``escape='"'``; Spark's default backslash
escape would leave extra quote characters in the values.  Files are read
line by line, which keeps them splittable; ``multi_line=True`` is available
for exports with quoted line breaks, at the cost of one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlake.operators.cleaning import null_missing_values
from lendlake.sources import files


def _reader(spark: SparkSession, mode: str, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def header_names(spark: SparkSession, path: str, multi_line: bool = False) -> list[str]:
    """Column names from the header line; reads only the first line, not the data."""
    return _reader(spark, "FAILFAST", multi_line).option("inferSchema", False).csv(path).columns


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable text columns with the given names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    mode: str = "PERMISSIVE",
    multi_line: bool = False,
    null_tokens: bool = True,
) -> DataFrame:
    """Read a headed CSV file or folder with every column as text.

    ``columns`` gives the expected header; by default it is taken from the
    file.  The schema is explicit and all-text, and each file's header is
    checked against it.  Lines of only commas come back as all-null rows;
    empty lines are skipped.  With ``null_tokens`` (the default) missing-value
    tokens become null.  ``mode`` is Spark's parse mode for malformed lines:
    ``PERMISSIVE`` pads short lines, ``FAILFAST`` rejects them.
    """
    names = columns if columns is not None else header_names(spark, path, multi_line)
    df = _reader(spark, mode, multi_line).option("enforceSchema", False).schema(text_schema(names)).csv(path)
    return null_missing_values(df) if null_tokens else df


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write a new CSV folder with a header: ISO dates, empty fields for nulls, text kept as is.

    Leading and trailing spaces are kept (Spark trims them by default) and
    inner quotes are doubled.  Fails if there is something at ``path``: nothing
    is ever overwritten.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .csv(path)
    )


def check_csv_target(spark: SparkSession, path: str) -> None:
    """Raises ``FileExistsError`` if ``path`` is a file, or a folder with anything in it but saved copies."""
    if files.exists(spark, path):
        strangers = [name for name, _, _ in files.listing(spark, path) if not name.startswith("version-")]
        if strangers or not files.is_folder(spark, path):
            raise FileExistsError(f"{path} holds files that are no saved copies")


def newest_copy(spark: SparkSession, path: str) -> str:
    """The folder with the newest complete copy saved at ``path``; ``path`` itself if none was saved there."""
    return next(reversed(files.versions(spark, path)), path)


def read_csv_copy(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest copy saved at ``path``, or a folder written by ``write_csv``, with its typed schema."""
    return (
        _reader(spark, "FAILFAST", False)
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(newest_copy(spark, path))
    )
