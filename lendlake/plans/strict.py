"""The strict library job: keep only complete rows, type in place, join with a default.

Unlike the keyed job, the strict job drops a row with any missing field
before typing, keeps the export's column names, fixes the allowance at 14
days, labels overdue loans ``'Yes'`` / ``'No'`` and names an unmatched
customer ``'Unknown Customer'`` while keeping the card number.  The two jobs
therefore give different rows on the same input; ``keyed_strict_difference``
lists the loans where they part.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import parse_day_month_year
from lendlake.functions.loans import date_order_flag, loan_duration, overdue_label
from lendlake.functions.numbers import cast_strict_int
from lendlake.functions.text import strip_quotes
from lendlake.operators.cleaning import (
    any_missing,
    drop_incomplete_rows,
    is_missing,
    missing_columns,
    normalize_headers,
    normalized_names,
    preview_rows,
    project_columns,
)
from lendlake.operators.joins import left_join_default
from lendlake.plans import duckdb_sql as q
from lendlake.sources.sinks import save_jdbc
from lendlake.sources.tables import job_dir, read_text_export

LOAN_COLUMNS = ("id", "books", "book_checkout", "book_returned", "days_allowed_to_borrow", "customer_id")
CUSTOMER_COLUMNS = ("customer_id", "customer_name")
ALLOWED_DAYS = 14
UNKNOWN_CUSTOMER = "Unknown Customer"
DURATION = "Loan duration (days)"
OVERDUE = "Overdue"
DATE_ERROR = "Date error"
RECORDS_TABLE = "library_records"


def written_names(df: DataFrame) -> dict[str, str]:
    """The column names of ``df`` as written, by their normalised names."""
    return dict(zip(normalized_names(df.columns), df.columns, strict=True))


def strict_loans(raw: DataFrame, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """Complete loan rows, typed in place, with duration, overdue label and date error.

    Columns are found by their normalised names (``Book checkout`` is
    ``book_checkout``) and keep the names they have in the export.  Incomplete rows go first, so an unparseable date survives as null while a
    blank period still removes its row; the allowance is then set to
    ``allowed_days`` for every loan.
    """
    complete = drop_incomplete_rows(normalize_headers(raw), list(LOAN_COLUMNS))
    typed = project_columns(
        complete,
        {
            "id": cast_strict_int("id", "id"),
            "books": "books",
            "book_checkout": parse_day_month_year(strip_quotes("book_checkout")),
            "book_returned": parse_day_month_year("book_returned"),
            "days_allowed_to_borrow": F.lit(allowed_days).cast("long"),
            "customer_id": cast_strict_int("customer_id", "customer_id"),
        },
    )
    labelled = typed.withColumn(DURATION, loan_duration("book_checkout", "book_returned")).withColumns(
        {
            OVERDUE: overdue_label(DURATION, "days_allowed_to_borrow"),
            DATE_ERROR: date_order_flag("book_checkout", "book_returned"),
        }
    )
    return labelled.withColumnsRenamed(written_names(raw))


def strict_customers(raw: DataFrame) -> DataFrame:
    """Complete customer rows with the card number typed; columns are found and named as in ``strict_loans``."""
    complete = drop_incomplete_rows(normalize_headers(raw), list(CUSTOMER_COLUMNS))
    typed = complete.select(cast_strict_int("customer_id", "customer_id").alias("customer_id"), F.col("customer_name"))
    return typed.withColumnsRenamed(written_names(raw))


def library_records(loans: DataFrame, customers: DataFrame, frequent: Sequence[int] | None = None) -> DataFrame:
    """Strict loans joined to strict customers; an unmatched card keeps its number and its column the loans' name.

    ``frequent`` cards are those with the most loans, found in the loans if not given.
    """
    card, written = written_names(loans)["customer_id"], written_names(customers)
    named = customers.withColumnRenamed(written["customer_id"], card)
    return left_join_default(loans, named, card, {written["customer_name"]: UNKNOWN_CUSTOMER}, frequent)


def run_strict_job(
    loans_raw: DataFrame,
    customers_raw: DataFrame,
    preview: int | None = None,
    jdbc: Mapping[str, object] | None = None,
    table_name: str = RECORDS_TABLE,
) -> tuple[DataFrame, DataFrame | None]:
    """The strict job: records, an optional ordered preview and an optional database write.

    ``jdbc`` holds ``url`` and ``properties`` of the target database; the
    table ``table_name`` is replaced there.
    """
    records = library_records(strict_loans(loans_raw), strict_customers(customers_raw))
    shown = preview_rows(records, preview) if preview else None
    if jdbc:
        save_jdbc(records, str(jdbc["url"]), table_name, properties=dict(jdbc.get("properties") or {}))
    return records, shown


def quarantine_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one missing listed column, plus ``missing_columns``."""
    cols = list(columns) if columns is not None else list(raw.columns)
    return raw.where(any_missing(raw, cols)).withColumn("missing_columns", missing_columns(raw, cols))


# ---------------------------------------------------------------- jobs over a folder of exports


def strict_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict job's typed loans from the loans export in ``data_dir``."""
    return strict_loans(read_text_export(spark, data_dir, "loan_export"))


def strict_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict job's complete, typed customers."""
    return strict_customers(read_text_export(spark, data_dir, "customer_export"))


def library_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict job's output: strict loans with their customer's name or 'Unknown Customer'."""
    records, _ = run_strict_job(
        read_text_export(spark, data_dir, "loan_export"), read_text_export(spark, data_dir, "customer_export")
    )
    return records


def library_records_preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` library records under a total order of all their columns."""
    _, shown = run_strict_job(
        read_text_export(spark, data_dir, "loan_export"), read_text_export(spark, data_dir, "customer_export"), preview=n
    )
    return shown


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Loan export rows with a value in every listed column (all six by default), as text."""
    raw = read_text_export(spark, data_dir, "loan_export")
    return drop_incomplete_rows(raw, list(columns) if columns is not None else None)


def incomplete_loan_rows_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the loan rows the strict job drops to a new quarantine folder and read them back."""
    raw = read_text_export(spark, data_dir, "loan_export")
    path = quarantine_dir or posixpath.join(job_dir(spark, "quarantine", data_dir), "loan_export")
    quarantine_rows(raw, list(LOAN_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


def keyed_strict_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with an id (kept by the keyed job) but another field missing (dropped by the strict job)."""
    raw = read_text_export(spark, data_dir, "loan_export")
    others = [c for c in LOAN_COLUMNS if c != "id"]
    kept = raw.where(~is_missing(raw, "id"))
    return kept.where(any_missing(kept, others)).withColumn("missing_columns", missing_columns(kept, others))


# ---------------------------------------------------------------- DuckDB statements of the same rules

_WITH = "WITH " + q.strict_ctes()
STRICT_LOANS_SQL = _WITH + "SELECT * FROM strict_loans"
STRICT_CUSTOMERS_SQL = _WITH + "SELECT * FROM strict_customers"
LIBRARY_RECORDS_SQL = _WITH + "SELECT * FROM library_records"
LIBRARY_RECORDS_PREVIEW_SQL = (
    _WITH
    + "SELECT * FROM library_records ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in (*LOAN_COLUMNS, DURATION, OVERDUE, DATE_ERROR, "customer_name"))
    + " LIMIT 10"
)
DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM loan_export WHERE " + " AND ".join(
    f"NOT {q.missing(c)}" for c in LOAN_COLUMNS
)


def _missing_list_sql(cols: Sequence[str]) -> str:
    items = ", ".join(f"CASE WHEN {q.missing(c)} THEN '{c}' END" for c in cols)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


INCOMPLETE_LOAN_ROWS_SQL = (
    f"SELECT *, {_missing_list_sql(LOAN_COLUMNS)} AS missing_columns FROM loan_export WHERE "
    + " OR ".join(q.missing(c) for c in LOAN_COLUMNS)
)
KEYED_STRICT_DIFFERENCE_SQL = (
    f"SELECT *, {_missing_list_sql(LOAN_COLUMNS[1:])} AS missing_columns FROM loan_export "
    f"WHERE NOT {q.missing('id')} AND ("
    + " OR ".join(q.missing(c) for c in LOAN_COLUMNS[1:])
    + ")"
)
