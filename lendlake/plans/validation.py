"""Validation reports over the keyed job: texts that fail to parse, and flagged loans.

Per-text reports group by the raw text first and evaluate the parsing rules
once per distinct value, so their cost is one aggregate over the loans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import parse_day_month_year, parse_padded_day_month_year
from lendlake.functions.loans import loan_period_days, period_parse_error
from lendlake.functions.numbers import whole_number_value
from lendlake.functions.text import strip_quotes
from lendlake.operators.cleaning import null_missing_values
from lendlake.operators.joins import spread
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.sources.tables import read_text_export


def period_days_table(typed: DataFrame) -> DataFrame:
    """One row per distinct period text of the typed loans: days, rows and parse error."""
    counted = (
        typed.where(F.col("maximum_days_to_borrow").isNotNull())
        .groupBy(F.col("maximum_days_to_borrow").alias("period_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        "period_text",
        loan_period_days("period_text").alias("days"),
        F.col("rows").cast("long"),
        period_parse_error("period_text").alias("parse_error"),
    )


def checkout_text_parse(nulled_loans: DataFrame) -> DataFrame:
    """One row per distinct present checkout text: keyed date, strict date and rows."""
    counted = (
        nulled_loans.where(F.col("book_checkout").isNotNull())
        .groupBy(F.col("book_checkout").alias("checkout_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    unquoted = strip_quotes("checkout_text")
    return counted.select(
        "checkout_text",
        parse_padded_day_month_year(unquoted).alias("keyed_date"),
        parse_day_month_year(unquoted).alias("strict_date"),
        F.col("rows").cast("long"),
    )


def invalid_checkouts(clean_loans: DataFrame) -> DataFrame:
    """Keyed loan rows whose checkout text is present but not a real day/month/year date."""
    parsed = parse_padded_day_month_year(strip_quotes("book_checkout"))
    return clean_loans.where(F.col("book_checkout").isNotNull() & parsed.isNull())


def orphans(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Enriched loans whose card number is null or names no customer.

    The anti-join runs against the distinct card numbers, which is at most
    the size of the customer table whatever the repeats in it.
    """
    cards = customers.where(F.col("customer_pk").isNotNull()).select("customer_pk").distinct()
    loans, cards, same = spread(enriched, cards, "book_customer_fk", "customer_pk")
    return loans.join(cards, same, "left_anti").select(enriched.columns)


def flag_counts_per_customer(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per named customer: loans, overdue loans and loans returned before checkout.

    Loans are reduced to one row per card before the join, as in the summary.
    """
    per_card = (
        enriched.where(F.col("book_customer_fk").isNotNull())
        .groupBy("book_customer_fk")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if("returned_overdue").alias("overdue"),
            F.count_if("returned_before_checkout").alias("early"),
        )
    )
    named = keyed.named_customers(customers)
    joined = per_card.join(named, per_card["book_customer_fk"] == named["customer_pk"], "inner")
    return joined.groupBy("customer_pk", "customer_name").agg(
        F.sum("loans").cast("long").alias("total_books_borrowed"),
        F.sum("overdue").cast("long").alias("overdue_loans"),
        F.sum("early").cast("long").alias("returned_before_checkout_loans"),
    )


def invalid_id_table(exports: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Present texts that are not whole numbers in the 64-bit range, with row counts.

    ``exports`` gives for each table name its lines and the columns to check;
    each table is read once, whatever the number of columns.
    """
    parts = []
    for table, (lines, columns) in exports.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        parts.append(null_missing_values(lines).select(F.lit(table).alias("table_name"), F.inline(cells)))
    cells = reduce(DataFrame.unionByName, parts)
    offending = cells.where(F.col("value").isNotNull() & whole_number_value("value").isNull())
    return offending.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ---------------------------------------------------------------- jobs over a folder of exports


def loan_period_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct loan-period text with its days, its row count and whether it fails to parse."""
    return period_days_table(keyed.typed_loans(spark, data_dir))


def period_parse_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period texts whose first token is not an integer; none means the raise mode would not fail."""
    return loan_period_days_job(spark, data_dir).where("parse_error").select("period_text", "rows")


def date_text_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct checkout text parsed by the keyed and by the strict rule, to show where they differ."""
    return checkout_text_parse(null_missing_values(read_text_export(spark, data_dir, keyed.LOANS)))


def invalid_checkout_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed loan rows whose checkout text is present but not a real date."""
    return invalid_checkouts(keyed.load_clean_loans(read_text_export(spark, data_dir, keyed.LOANS)).table)


def orphan_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched loans whose card number is missing or names no customer."""
    return orphans(keyed.enriched_loans(spark, data_dir), keyed.typed_customers(spark, data_dir))


def returned_before_checkout_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched loans returned before their checkout date, for correction."""
    return keyed.enriched_loans(spark, data_dir).where("returned_before_checkout")


def overdue_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched loans returned later than their allowed period."""
    return keyed.enriched_loans(spark, data_dir).where("returned_overdue")


def overdue_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named customer: loans, overdue loans and loans returned before checkout."""
    return flag_counts_per_customer(keyed.enriched_loans(spark, data_dir), keyed.typed_customers(spark, data_dir))


def invalid_id_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present id and card texts that are not whole numbers, which would stop the typing steps."""
    loans, customers = (read_text_export(spark, data_dir, name) for name in (keyed.LOANS, keyed.CUSTOMERS))
    return invalid_id_table({keyed.LOANS: (loans, ["id", "customer_id"]), keyed.CUSTOMERS: (customers, ["customer_id"])})


# ---------------------------------------------------------------- DuckDB statements of the same rules

_WITH = "WITH " + q.keyed_ctes()

LOAN_PERIOD_DAYS_SQL = (
    _WITH
    + f"""
SELECT period_text, {q.period_days('period_text')} AS days, rows, {q.period_error('period_text')} AS parse_error
FROM (SELECT maximum_days_to_borrow AS period_text, CAST(count(*) AS BIGINT) AS rows
      FROM loans_typed WHERE maximum_days_to_borrow IS NOT NULL GROUP BY 1)"""
)
PERIOD_PARSE_ERRORS_SQL = (
    _WITH
    + f"""
SELECT maximum_days_to_borrow AS period_text, CAST(count(*) AS BIGINT) AS rows
FROM loans_typed
WHERE maximum_days_to_borrow IS NOT NULL AND {q.period_error('maximum_days_to_borrow')}
GROUP BY 1"""
)
DATE_TEXT_PARSE_SQL = (
    _WITH
    + f"""
SELECT book_checkout AS checkout_text,
       {q.dmy_date(q.strip_ws("replace(book_checkout, '\"', '')"))} AS keyed_date,
       {q.dmy_date("replace(book_checkout, '\"', '')")} AS strict_date,
       CAST(count(*) AS BIGINT) AS rows
FROM loans_nulled WHERE book_checkout IS NOT NULL GROUP BY book_checkout"""
)
INVALID_CHECKOUT_DATES_SQL = (
    _WITH
    + f"""
SELECT * FROM loans_clean
WHERE book_checkout IS NOT NULL AND {q.dmy_date(q.strip_ws("replace(book_checkout, '\"', '')"))} IS NULL"""
)
ORPHAN_LOANS_SQL = (
    _WITH
    + """
SELECT * FROM loans_enriched l
WHERE l.book_customer_fk IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers_typed c WHERE c.customer_pk = l.book_customer_fk)"""
)
RETURNED_BEFORE_CHECKOUT_LOANS_SQL = _WITH + "SELECT * FROM loans_enriched WHERE returned_before_checkout"
OVERDUE_LOANS_SQL = _WITH + "SELECT * FROM loans_enriched WHERE returned_overdue"
OVERDUE_PER_CUSTOMER_SQL = (
    _WITH
    + """
SELECT customer_pk, customer_name, CAST(count(*) AS BIGINT) AS total_books_borrowed,
       CAST(count(*) FILTER (WHERE returned_overdue) AS BIGINT) AS overdue_loans,
       CAST(count(*) FILTER (WHERE returned_before_checkout) AS BIGINT) AS returned_before_checkout_loans
FROM books_with_customers
WHERE customer_pk IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_pk, customer_name"""
)


def _invalid_ids_part(table: str, column: str) -> str:
    v = q.nulled(column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {v} AS value FROM {table} "
        f"WHERE {v} IS NOT NULL AND {q.whole_int_or_null(v)} IS NULL"
    )


INVALID_ID_TEXTS_SQL = (
    "SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(
        [
            _invalid_ids_part("loan_export", "id"),
            _invalid_ids_part("loan_export", "customer_id"),
            _invalid_ids_part("customer_export", "customer_id"),
        ]
    )
    + ") GROUP BY 1, 2, 3"
)
