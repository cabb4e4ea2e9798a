"""Data-quality jobs over the three exports: load counts, duplicates, missing values, headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators import quality as ops
from lendlake.operators.cleaning import drop_null_keys, normalize_name, normalized_names, null_missing_values
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.sources.tables import read_export, read_text_export

# Each export and the column that keys it.
KEYS = {keyed.LOANS: "id", keyed.CUSTOMERS: "customer_id", keyed.EXTRACT: "id"}


def _input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table == keyed.EXTRACT:
        return read_export(spark, data_dir, table)
    return read_text_export(spark, data_dir, table)


def _key_value(df: DataFrame, key: str):
    """Keys compare as integer values: text ids are typed, the extract's doubles are used as is."""
    if isinstance(df.schema[key].dataType, T.StringType):
        return keyed.integer_key(key)
    return F.col(key)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows loaded, columns renamed, rows removed for a missing key, rows kept."""
    return _union([ops.load_metrics(_input(spark, data_dir, t), k, t) for t, k in KEYS.items()])


def quote_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote characters in book_checkout over the loans that have an id."""
    clean = keyed.load_clean_loans(read_text_export(spark, data_dir, keyed.LOANS)).table
    return ops.quote_count(clean, "book_checkout")


def flagged_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed loans flagged as returned before checkout."""
    return ops.flagged_count(keyed.enriched_loans(spark, data_dir), "returned_before_checkout")


def duplicate_loan_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows whose id (as a whole number) occurs more than once, every occurrence."""
    return keyed.load_clean_loans(read_text_export(spark, data_dir, keyed.LOANS)).duplicates


def duplicate_customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose card number occurs more than once: the cards that multiply loans in the join."""
    return keyed.load_clean_customers(read_text_export(spark, data_dir, keyed.CUSTOMERS)).duplicates


def duplicate_extract_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the loans extract whose id value occurs more than once."""
    return keyed.load_clean_extract(read_export(spark, data_dir, keyed.EXTRACT)).duplicates


def surplus_keys(raw: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: rows with a key minus distinct keys, for a raw export and its key column."""
    clean = drop_null_keys(null_missing_values(raw), key)
    return ops.duplicate_key_count(clean, _key_value(clean, key), table_name)


def duplicate_key_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: surplus rows per key after rows without a key are dropped."""
    return _union([surplus_keys(_input(spark, data_dir, t), k, t) for t, k in KEYS.items()])


def approx_duplicate_key_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text export: exact rows with a key and an estimate of distinct keys."""
    parts = []
    for table in (keyed.LOANS, keyed.CUSTOMERS):
        key = KEYS[table]
        clean = drop_null_keys(null_missing_values(_input(spark, data_dir, table)), key)
        parts.append(ops.approx_distinct_keys(clean, _key_value(clean, key), table))
    return _union(parts)


def missing_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export column: rows, missing rows, null rows and token-only missing rows."""
    return _union([ops.missing_value_counts(_input(spark, data_dir, t), t) for t in KEYS])


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("original_name", T.StringType(), False),
        T.StructField("normalized_name", T.StringType(), False),
    ]
)


def header_table(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    """Rows of (table, position, original, normalised) from the schemas; collisions raise."""
    rows = []
    for name, df in tables.items():
        normalized_names(df.columns)
        rows.extend((name, i + 1, c, normalize_name(c)) for i, c in enumerate(df.columns))
    return rows


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header renaming of each export, from its schema alone; no data is read."""
    tables = {t: read_export(spark, data_dir, t) for t in KEYS}
    return spark.createDataFrame(header_table(tables), HEADER_SCHEMA)


# ---------------------------------------------------------------- DuckDB statements of the same rules


def _kept(table: str) -> str:
    key = KEYS[table]
    if table == keyed.EXTRACT:
        return f"{key} IS NOT NULL AND NOT isnan({key})"
    return f"NOT {q.missing(key)}"


def _key_sql(table: str) -> str:
    key = KEYS[table]
    return key if table == keyed.EXTRACT else q.whole_int(key)


def _columns(table: str) -> list[str]:
    return {keyed.LOANS: q.LOAN_COLUMNS, keyed.CUSTOMERS: q.CUSTOMER_COLUMNS, keyed.EXTRACT: ["id", "book_title", "customer_id"]}[
        table
    ]


LOAD_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST({len(_columns(t))} AS BIGINT) AS columns_renamed, "
    f"CAST(count(*) FILTER (WHERE NOT ({_kept(t)})) AS BIGINT) AS rows_removed, "
    f"CAST(count(*) FILTER (WHERE {_kept(t)}) AS BIGINT) AS rows_kept FROM {t}"
    for t in KEYS
)
DUPLICATE_KEY_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(k) - count(DISTINCT k) AS BIGINT) AS surplus_rows, "
    f"count(k) - count(DISTINCT k) > 0 AS has_duplicates FROM (SELECT {_key_sql(t)} AS k FROM {t} WHERE {_kept(t)})"
    for t in KEYS
)
QUOTE_COUNT_SQL = (
    "SELECT 'book_checkout' AS column_name, CAST(coalesce(sum(length(book_checkout) - length(replace(book_checkout, '\"', ''))), 0) AS BIGINT) "
    f"AS quotes_removed FROM loan_export WHERE {_kept(keyed.LOANS)}"
)


def _dup_rows_sql(table: str) -> str:
    cols = ", ".join(_columns(table))
    select_cols = cols if table == keyed.EXTRACT else ", ".join(f"{q.nulled(c)} AS {c}" for c in _columns(table))
    return (
        f"WITH kept AS (SELECT {select_cols} FROM {table} WHERE {_kept(table)}), "
        f"keyed AS (SELECT *, {_key_sql(table)} AS k FROM kept) "
        f"SELECT {cols} FROM keyed WHERE k IN (SELECT k FROM keyed GROUP BY k HAVING count(*) > 1)"
    )


DUPLICATE_LOAN_IDS_SQL = _dup_rows_sql(keyed.LOANS)
DUPLICATE_CUSTOMER_IDS_SQL = _dup_rows_sql(keyed.CUSTOMERS)
DUPLICATE_EXTRACT_IDS_SQL = _dup_rows_sql(keyed.EXTRACT)


def _missing_sql(table: str, column: str) -> str:
    if table == keyed.EXTRACT and column == "id":
        return f"({column} IS NULL OR isnan({column}))"
    if table == keyed.EXTRACT and column == "customer_id":
        return f"({column} IS NULL)"
    return q.missing(column)


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(t, c)}) AS BIGINT) AS missing_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(t, c)}) - count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS token_rows FROM {t}"
    for t in KEYS
    for c in _columns(t)
)
NORMALIZE_HEADERS_SQL = (
    "SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS original_name, "
    f"replace(lower({q.strip_ws('column_name')}), ' ', '_') AS normalized_name FROM information_schema.columns "
    "WHERE table_name IN ('loan_export', 'customer_export', 'loan_extract')"
)
FLAGGED_COUNT_SQL = (
    "WITH "
    + q.keyed_ctes()
    + "SELECT 'returned_before_checkout' AS flag_name, "
    + "CAST(count(*) FILTER (WHERE returned_before_checkout) AS BIGINT) AS flagged_rows FROM loans_enriched"
)
