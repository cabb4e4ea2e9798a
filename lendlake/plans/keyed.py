"""The keyed library job: load, type, enrich, join, summarise and save.

The keyed rules keep every row that has its primary key, report (but keep)
repeated keys, and type ids as nullable 64-bit integers.  Frame-level steps
take and return DataFrames, so CSV and Parquet inputs share one code path;
the ``*_job`` functions take a folder of Parquet exports and run a step end
to end, saving where the step saves.

Scale notes.  The per-customer summary aggregates loans per card number
*before* joining customers: the partial aggregate collapses a card that holds
a large share of all loans inside each map task, and the join then sees one
row per card instead of one per loan.  The joined detail is a plain left
join that divides the loans of a hot card, and those without a card, among
many tasks.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.dates import parse_day_month_year, parse_padded_day_month_year
from lendlake.functions.loans import (
    PERIOD_ERROR,
    date_order_flag,
    loan_duration,
    loan_period_days,
    overdue_flag,
    period_parse_error,
)
from lendlake.functions.numbers import cast_nullable_int
from lendlake.functions.text import strip_quotes
from lendlake.operators.cleaning import drop_null_keys, is_missing, normalize_headers, null_missing_values, project_columns
from lendlake.operators.joins import left_join_fk
from lendlake.operators.quality import duplicate_key_rows
from lendlake.plans import duckdb_sql as q
from lendlake.sources.csv import csv_scan, read_csv_copy
from lendlake.sources.sinks import multi_sink
from lendlake.sources.tables import job_dir, read_export, read_text_export, save_table, sql_read_back

log = logging.getLogger(__name__)

LOANS = "loan_export"
CUSTOMERS = "customer_export"
EXTRACT = "loan_extract"

DETAIL_TABLE = "books_with_customers"
SUMMARY_TABLE = "books_per_customer"
TYPED_TABLE = "books_ideal"
ENRICHED_TABLE = "loans_enriched"

FREQUENT_THRESHOLD = 2

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_pk", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("total_books_borrowed", T.LongType()),
        T.StructField("first_checkout_date", T.DateType()),
        T.StructField("last_return_date", T.DateType()),
    ]
)


# ---------------------------------------------------------------- load step


@dataclass
class KeyedLoad:
    """A cleaned input and the report of its repeated keys (both lazy)."""

    table: DataFrame
    duplicates: DataFrame


def integer_key(column: str) -> Column:
    """Key expression comparing whole-number texts by value (``12`` equals ``12.0``)."""
    return cast_nullable_int(F.col(column), column)


def load_clean(raw: DataFrame, key: str, key_value: Column | None = None, null_tokens: bool = True) -> KeyedLoad:
    """Normalise headers, drop rows without ``key``, null missing-value tokens.

    The key test runs on the stored values, so ``IS NOT NULL`` and ``NOT IN``
    (the tokens) reach the Parquet scan as pushed filters.

    Repeated keys stay in the table; ``duplicates`` lists every row whose key
    occurs more than once.  ``key`` names the column after normalisation;
    ``key_value`` is the expression keys are compared by (the column itself
    by default).  With ``null_tokens=False`` values stay as stored and only
    the key's missing test sees the tokens.
    """
    keyed_rows = drop_null_keys(normalize_headers(raw), key)
    table = null_missing_values(keyed_rows) if null_tokens else keyed_rows
    value = key_value if key_value is not None else F.col(key)
    return KeyedLoad(table, duplicate_key_rows(table, value))


def load_clean_csv(spark: SparkSession, path: str, key: str, integer_keys: bool = True) -> KeyedLoad:
    """Read a headed CSV export as text and run the keyed load step on it.

    With ``integer_keys`` (the default) keys compare as whole numbers, so
    ``12`` and ``12.0`` are the same key.
    """
    raw = csv_scan(spark, path, mode="FAILFAST", null_tokens=False)
    return load_clean(raw, key, integer_key(key) if integer_keys else None)


def load_clean_loans(raw: DataFrame) -> KeyedLoad:
    """The keyed load of the loans export, keyed on ``id`` compared as whole numbers."""
    return load_clean(raw, "id", integer_key("id"))


def load_clean_customers(raw: DataFrame) -> KeyedLoad:
    """The keyed load of the customer export, keyed on ``customer_id`` compared as whole numbers."""
    return load_clean(raw, "customer_id", integer_key("customer_id"))


def load_clean_extract(raw: DataFrame) -> KeyedLoad:
    """The loans extract keeps its types and values; rows whose id is null or NaN are dropped."""
    return load_clean(raw, "id", null_tokens=False)


# ---------------------------------------------------------------- typing and enrichment


def type_loans(clean: DataFrame) -> DataFrame:
    """Cleaned loan text to the six typed columns of the keyed job."""
    return project_columns(
        clean,
        {
            "book_pk": integer_key("id"),
            "book_name": "books",
            "book_checkout_date": parse_padded_day_month_year(strip_quotes("book_checkout")),
            "book_returned_date": parse_day_month_year("book_returned"),
            "maximum_days_to_borrow": "days_allowed_to_borrow",
            "book_customer_fk": integer_key("customer_id"),
        },
    )


def enrich_loans(typed: DataFrame, on_period_error: str = "null") -> DataFrame:
    """Add allowed days, loan duration and the two flags (never null).

    ``on_period_error='raise'`` stops the job on a period text whose first
    token is not an integer instead of giving null allowed days.
    """
    return typed.withColumns(
        {
            "max_borrow_days": loan_period_days("maximum_days_to_borrow", on_period_error),
            "borrow_duration": loan_duration("book_checkout_date", "book_returned_date"),
        }
    ).withColumns(
        {
            "returned_overdue": overdue_flag("borrow_duration", "max_borrow_days"),
            "returned_before_checkout": date_order_flag("book_checkout_date", "book_returned_date"),
        }
    )


def type_customers(clean: DataFrame) -> DataFrame:
    """Cleaned customer text to (customer_pk, customer_name)."""
    return project_columns(clean, {"customer_pk": integer_key("customer_id"), "customer_name": "customer_name"})


def join_customers(enriched: DataFrame, customers: DataFrame, frequent: Sequence[int] | None = None) -> DataFrame:
    """The joined detail: every loan, with its customer or nulls, card number dropped.

    The loans of the ``frequent`` cards, by default those with the most loans, are divided among tasks.
    """
    return left_join_fk(enriched, customers, "book_customer_fk", "customer_pk", frequent)


def enriched_detail(
    typed: DataFrame, customers: DataFrame, on_period_error: str = "null", frequent: Sequence[int] | None = None
) -> DataFrame:
    """The joined detail of typed loans, enriched after the join, so that only their typed columns are shuffled.

    With ``on_period_error='raise'`` loans are enriched first: an unreadable period then stops the job before the join.
    """
    if on_period_error == "raise":
        return join_customers(enrich_loans(typed, on_period_error), customers, frequent)
    detail = enrich_loans(join_customers(typed, customers, frequent), on_period_error)
    return detail.select(*[c for c in detail.columns if c not in customers.columns], *customers.columns)


def named_customers(customers: DataFrame) -> DataFrame:
    """Typed customers with both a card number and a name: the ones a summary can name."""
    return customers.where(F.col("customer_pk").isNotNull() & F.col("customer_name").isNotNull())


def summarise_detail(detail: DataFrame) -> DataFrame:
    """Per (customer_pk, customer_name) of named, matched rows: count, first checkout, last return."""
    return (
        detail.where(F.col("customer_pk").isNotNull() & F.col("customer_name").isNotNull())
        .groupBy("customer_pk", "customer_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_books_borrowed"),
            F.min("book_checkout_date").alias("first_checkout_date"),
            F.max("book_returned_date").alias("last_return_date"),
        )
    )


def loans_per_card(loans: DataFrame) -> DataFrame:
    """Typed loans reduced to one row per card number (null included): loans, first checkout, last return.

    The partial aggregate runs inside each map task, so a card holding a
    large share of all loans is collapsed before the shuffle.
    """
    return loans.groupBy("book_customer_fk").agg(
        F.count("book_pk").alias("loans"),
        F.min("book_checkout_date").alias("first_checkout"),
        F.max("book_returned_date").alias("last_return"),
    )


def summarise_cards(per_card: DataFrame, customers: DataFrame) -> DataFrame:
    """The per-customer summary from ``loans_per_card`` rows and the customers."""
    named = named_customers(customers)
    cards = per_card.where(F.col("book_customer_fk").isNotNull())
    joined = cards.join(named, cards["book_customer_fk"] == named["customer_pk"], "inner")
    return joined.groupBy("customer_pk", "customer_name").agg(
        F.sum("loans").cast("long").alias("total_books_borrowed"),
        F.min("first_checkout").alias("first_checkout_date"),
        F.max("last_return").alias("last_return_date"),
    )


def summarise_per_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """The per-customer summary from typed loans and customers, aggregating before the join.

    Equals ``summarise_detail(join_customers(...))``: loans are first reduced to
    one row per card number, joined to the named customers, and the per-card
    partial results are combined per (customer_pk, customer_name).  The final
    grouping reuses the join's partitioning on the card number, so there is no
    further shuffle.
    """
    return summarise_cards(loans_per_card(loans), customers)


def frequent_borrowers_sql(table: str = SUMMARY_TABLE, n: int = FREQUENT_THRESHOLD) -> str:
    """The stored query over the saved summary: customers with more than ``n`` loans."""
    return f"SELECT * FROM {table} WHERE total_books_borrowed > {int(n)}"


# ---------------------------------------------------------------- the full keyed job


@dataclass
class KeyedRun:
    """Outputs of one keyed run: the saved detail and summary, and the read-back."""

    detail: DataFrame
    summary: DataFrame
    frequent: DataFrame
    frequent_count: int
    loan_duplicates: DataFrame
    customer_duplicates: DataFrame


def run_keyed_job(
    loans_raw: DataFrame,
    customers_raw: DataFrame,
    detail_table: str = DETAIL_TABLE,
    summary_table: str = SUMMARY_TABLE,
    threshold: int = FREQUENT_THRESHOLD,
    report_tables: tuple[str, str] | None = None,
    on_period_error: str = "null",
) -> KeyedRun:
    """Load, type, enrich and join; replace the detail and summary tables; read back.

    The read-back queries the stored summary for customers with more than
    ``threshold`` loans, as the library's stored query does, and logs how many
    there are.

    The summary is computed from the saved detail table, which is already
    materialised, so the typing and join run once.  The duplicate-key reports
    are returned lazily; with ``report_tables`` (loan and customer table
    names) they are also saved, at the cost of one more pass per input.
    With ``on_period_error='raise'`` an unreadable loan period stops the job
    before the detail or the summary is replaced; by default such a loan has
    no allowed days.  A rerun replaces every table, never appends.
    """
    spark = loans_raw.sparkSession
    loans = load_clean_loans(loans_raw)
    customers = load_clean_customers(customers_raw)
    if report_tables is not None:
        save_table(loans.duplicates, report_tables[0])
        save_table(customers.duplicates, report_tables[1])
    detail = enriched_detail(type_loans(loans.table), type_customers(customers.table), on_period_error)
    saved_detail = save_table(detail, detail_table).frame
    summary = save_table(summarise_detail(saved_detail), summary_table).frame
    frequent = sql_read_back(spark, frequent_borrowers_sql("{saved}", threshold), saved=summary)
    frequent_count = frequent.count()
    log.info("%s: %d customers with more than %d loans", summary_table, frequent_count, threshold)
    return KeyedRun(
        detail=saved_detail,
        summary=summary,
        frequent=frequent,
        frequent_count=frequent_count,
        loan_duplicates=loans.duplicates,
        customer_duplicates=customers.duplicates,
    )


# ---------------------------------------------------------------- jobs over a folder of exports


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_export(spark, data_dir, LOANS)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_export(spark, data_dir, CUSTOMERS)


def typed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six typed columns of the loans export in ``data_dir``."""
    return type_loans(load_clean_loans(_loans(spark, data_dir)).table)


def enriched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed loans of ``data_dir`` with allowed days, duration and flags."""
    return enrich_loans(typed_loans(spark, data_dir))


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed customers of ``data_dir``."""
    return type_customers(load_clean_customers(_customers(spark, data_dir)).table)


def loans_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed loans, six typed columns; the duplicate-id report is saved alongside."""
    load = load_clean_loans(_loans(spark, data_dir))
    save_table(load.duplicates, "duplicate_loan_ids")
    return type_loans(load.table)


def loans_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed loans with allowed days, duration and flags, saved as a table and read back."""
    return save_table(enriched_loans(spark, data_dir), ENRICHED_TABLE).frame


def customers_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed customers; the duplicate-card report is saved alongside."""
    load = load_clean_customers(_customers(spark, data_dir))
    save_table(load.duplicates, "duplicate_customer_ids")
    return type_customers(load.table)


def books_with_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed library job; returns the saved joined detail."""
    return run_keyed_job(_loans(spark, data_dir), _customers(spark, data_dir)).detail


def run_without_rejected_periods(loans_raw: DataFrame, customers_raw: DataFrame, prefix: str = "raise_mode_") -> KeyedRun:
    """The keyed job in raise mode; if a loan period stops it, once more without the loans at fault.

    A stopped run replaces no table.  The loans set aside are saved, as they
    came, as the table ``<prefix>rejected_loans``; the detail and the summary
    go to tables with the same prefix.
    """
    names = (prefix + DETAIL_TABLE, prefix + SUMMARY_TABLE)
    try:
        return run_keyed_job(loans_raw, customers_raw, *names, on_period_error="raise")
    except Exception as e:
        if PERIOD_ERROR not in str(e):
            raise
        log.warning("loans with an unreadable period are set aside: %s", str(e).splitlines()[0])
    rejected = period_parse_error("days_allowed_to_borrow") & ~is_missing(loans_raw, "id")
    save_table(loans_raw.where(rejected), prefix + "rejected_loans")
    return run_keyed_job(loans_raw.where(~rejected), customers_raw, *names, on_period_error="raise")


def books_with_customers_raise_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined detail of the keyed job in raise mode, loans with an unreadable period set aside."""
    return run_without_rejected_periods(_loans(spark, data_dir), _customers(spark, data_dir)).detail


def books_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer summary, computed without the row-level join (not saved)."""
    return summarise_per_customer(typed_loans(spark, data_dir), typed_customers(spark, data_dir))


def books_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table books_per_customer with the summary and return it."""
    return save_table(books_per_customer(spark, data_dir), SUMMARY_TABLE).frame


def frequent_borrowers_job(spark: SparkSession, data_dir: str, n: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Save the summary, then query the stored table for customers with more than ``n`` loans."""
    saved = save_table(books_per_customer(spark, data_dir), SUMMARY_TABLE).frame
    return sql_read_back(spark, frequent_borrowers_sql("{saved}", n), saved=saved)


def loans_typed_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table books_ideal with the typed loans and read it back."""
    return save_table(typed_loans(spark, data_dir), TYPED_TABLE).frame


def customer_summary_export_job(
    spark: SparkSession,
    data_dir: str,
    to_sql: bool = False,
    to_csv: bool = False,
    csv_path: str | None = None,
) -> DataFrame:
    """Save only the summary, to the table books_per_customer, a CSV folder, or both.

    Selecting neither means both.  Every selected target is tried, then the
    job fails if any failed.  Returns the table read back, or the CSV copy
    when only CSV is chosen.
    """
    path = csv_path or posixpath.join(job_dir(spark, "exports", data_dir), "books_per_customer_csv")
    return _save_summary(books_per_customer(spark, data_dir), path, to_sql, to_csv)


def _save_summary(summary: DataFrame, csv_path: str, to_sql: bool, to_csv: bool) -> DataFrame:
    result = multi_sink(summary, SUMMARY_TABLE, csv_path, to_sql=to_sql, to_csv=to_csv)
    return result.table if result.table is not None else read_csv_copy(summary.sparkSession, csv_path, SUMMARY_SCHEMA)


def customer_summary_export_from_csv(
    spark: SparkSession, loans_path: str, customers_path: str, csv_path: str, to_sql: bool = False, to_csv: bool = False
) -> DataFrame:
    """``customer_summary_export_job`` from two CSV exports; the CSV copy goes to ``csv_path``."""
    loans = type_loans(load_clean_loans(csv_scan(spark, loans_path, mode="FAILFAST")).table)
    customers = type_customers(load_clean_customers(csv_scan(spark, customers_path, mode="FAILFAST")).table)
    return _save_summary(summarise_per_customer(loans, customers), csv_path, to_sql, to_csv)


def saved_table_read_back_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyed job, then scan the stored table books_with_customers in full."""
    return sql_read_back(spark, "SELECT * FROM {saved}", saved=books_with_customers_job(spark, data_dir))


def load_clean_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed load of loans, as text; the duplicate-id report is saved alongside."""
    load = load_clean_loans(_loans(spark, data_dir))
    save_table(load.duplicates, "duplicate_loan_ids")
    return load.table


def load_clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed load of customers, as text; the duplicate-card report is saved alongside."""
    load = load_clean_customers(_customers(spark, data_dir))
    save_table(load.duplicates, "duplicate_customer_ids")
    return load.table


def load_clean_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed load of the typed loans extract; the duplicate-id report is saved alongside."""
    load = load_clean_extract(read_export(spark, data_dir, EXTRACT))
    save_table(load.duplicates, "duplicate_extract_ids")
    return load.table


def books_with_customers_from_csv(
    spark: SparkSession,
    loans_path: str,
    customers_path: str,
    detail_table: str = DETAIL_TABLE,
    summary_table: str = SUMMARY_TABLE,
) -> DataFrame:
    """The keyed job end to end from two CSV export folders; returns the saved detail."""
    loans = csv_scan(spark, loans_path, mode="FAILFAST")
    customers = csv_scan(spark, customers_path, mode="FAILFAST")
    return run_keyed_job(loans, customers, detail_table, summary_table).detail


# ---------------------------------------------------------------- DuckDB statements of the same rules

_WITH = "WITH " + q.keyed_ctes()

LOANS_TYPED_SQL = _WITH + "SELECT * FROM loans_typed"
LOANS_ENRICHED_SQL = _WITH + "SELECT * FROM loans_enriched"
CUSTOMERS_TYPED_SQL = _WITH + "SELECT * FROM customers_typed"
BOOKS_WITH_CUSTOMERS_SQL = _WITH + "SELECT * FROM books_with_customers"
BOOKS_PER_CUSTOMER_SQL = _WITH + "SELECT * FROM books_per_customer"
FREQUENT_BORROWERS_SQL = _WITH + f"SELECT * FROM books_per_customer WHERE total_books_borrowed > {FREQUENT_THRESHOLD}"
LOAD_CLEAN_LOANS_SQL = _WITH + "SELECT * FROM loans_clean"
LOAD_CLEAN_CUSTOMERS_SQL = _WITH + "SELECT * FROM customers_clean"
LOAD_CLEAN_EXTRACT_SQL = "SELECT * FROM loan_extract WHERE id IS NOT NULL AND NOT isnan(id)"
BOOKS_WITH_CUSTOMERS_RAISE_MODE_SQL = (
    _WITH + f"SELECT * FROM books_with_customers WHERE NOT {q.period_error('maximum_days_to_borrow')}"
)
