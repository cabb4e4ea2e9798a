"""DuckDB SQL building blocks that state the jobs' rules independently of Spark.

The jobs' tests run these statements in DuckDB over the same Parquet exports,
registered as views under their table names, and compare the rows with
what the Spark jobs return.  They are written for clarity, not speed.
"""

from __future__ import annotations

from lendlake.functions.dates import DAY_MONTH_YEAR_PATTERN
from lendlake.functions.text import MISSING_TOKENS, NON_WHITESPACE_CLASS, WHITESPACE_CLASS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(x: str) -> str:
    """SQL test: null or a missing-value token."""
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def nulled(x: str) -> str:
    """SQL value with missing-value tokens as null."""
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip_ws(x: str) -> str:
    """SQL text with leading and trailing white space of any kind removed."""
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def dmy_date(x: str) -> str:
    """Day/month/four-digit-year text to DATE, null when not a real date."""
    pattern = DAY_MONTH_YEAR_PATTERN.strip("^$")
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"


def whole_int(x: str) -> str:
    """Whole-number text to BIGINT; other text raises."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN regexp_full_match({x}, '-?[0-9]+(\\.0+)?') THEN CAST(regexp_extract({x}, '^-?[0-9]+') AS BIGINT) "
        f"ELSE CAST(error('not a whole number: ' || {x}) AS BIGINT) END)"
    )


def whole_int_or_null(x: str) -> str:
    """Whole-number text to BIGINT; null for other text or out of range."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract({x}, '^-?[0-9]+') AS BIGINT) END)"
    )


def strict_int(x: str) -> str:
    """Decimal text to BIGINT with the fraction cut toward zero; other text raises."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_extract({x}, '^-?[0-9]+') AS BIGINT) "
        f"ELSE CAST(error('not a number: ' || coalesce({x}, 'null')) AS BIGINT) END)"
    )


def _period_text(x: str) -> str:
    return strip_ws(f"lower({x})")


def _period_token(x: str) -> str:
    return f"regexp_extract({_period_text(x)}, '^{NON_WHITESPACE_CLASS}*')"


def period_days(x: str) -> str:
    """SQL days of a loan-period text (null when it names no unit or has no integer first token)."""
    t, tok = _period_text(x), _period_token(x)
    number = f"(CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS BIGINT) END)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN contains({t}, 'week') THEN {number} * 7 "
        f"WHEN contains({t}, 'day') THEN {number} END)"
    )


def period_error(x: str) -> str:
    """SQL test: the period text names weeks or days but its first token is not an integer."""
    t, tok = _period_text(x), _period_token(x)
    return (
        f"coalesce((contains({t}, 'week') OR contains({t}, 'day')) "
        f"AND NOT regexp_full_match({tok}, '[+-]?[0-9]+'), false)"
    )


LOAN_COLUMNS = ["id", "books", "book_checkout", "book_returned", "days_allowed_to_borrow", "customer_id"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name"]


def nulled_select(table: str, columns: list[str]) -> str:
    """SELECT of ``columns`` from ``table`` with missing-value tokens as null."""
    return "SELECT " + ", ".join(f"{nulled(c)} AS {c}" for c in columns) + f" FROM {table}"


def keyed_ctes(loans: str = "loan_export", customers: str = "customer_export") -> str:
    """CTEs of the keyed job: loans_clean, loans_typed, loans_enriched, customers_typed,
    books_with_customers and books_per_customer."""
    return f"""
loans_nulled AS ({nulled_select(loans, LOAN_COLUMNS)}),
loans_clean AS (SELECT * FROM loans_nulled WHERE id IS NOT NULL),
loans_typed AS (
  SELECT {whole_int('id')} AS book_pk,
         books AS book_name,
         {dmy_date(strip_ws("replace(book_checkout, '\"', '')"))} AS book_checkout_date,
         {dmy_date('book_returned')} AS book_returned_date,
         days_allowed_to_borrow AS maximum_days_to_borrow,
         {whole_int('customer_id')} AS book_customer_fk
  FROM loans_clean),
loans_dur AS (
  SELECT *, {period_days('maximum_days_to_borrow')} AS max_borrow_days,
         CAST(date_diff('day', book_checkout_date, book_returned_date) AS BIGINT) AS borrow_duration
  FROM loans_typed),
loans_enriched AS (
  SELECT book_pk, book_name, book_checkout_date, book_returned_date, maximum_days_to_borrow, book_customer_fk,
         CAST(max_borrow_days AS BIGINT) AS max_borrow_days, borrow_duration,
         coalesce(borrow_duration > max_borrow_days, false) AS returned_overdue,
         coalesce(borrow_duration < 0, false) AS returned_before_checkout
  FROM loans_dur),
customers_nulled AS ({nulled_select(customers, CUSTOMER_COLUMNS)}),
customers_clean AS (SELECT * FROM customers_nulled WHERE customer_id IS NOT NULL),
customers_typed AS (SELECT {whole_int('customer_id')} AS customer_pk, customer_name FROM customers_clean),
books_with_customers AS (
  SELECT l.book_pk, l.book_name, l.book_checkout_date, l.book_returned_date, l.maximum_days_to_borrow,
         l.max_borrow_days, l.borrow_duration, l.returned_overdue, l.returned_before_checkout,
         c.customer_pk, c.customer_name
  FROM loans_enriched l LEFT JOIN customers_typed c ON l.book_customer_fk = c.customer_pk),
books_per_customer AS (
  SELECT customer_pk, customer_name, CAST(count(*) AS BIGINT) AS total_books_borrowed,
         min(book_checkout_date) AS first_checkout_date, max(book_returned_date) AS last_return_date
  FROM books_with_customers
  WHERE customer_pk IS NOT NULL AND customer_name IS NOT NULL
  GROUP BY customer_pk, customer_name)
"""


def strict_ctes(loans: str = "loan_export", customers: str = "customer_export") -> str:
    """CTEs of the strict job: strict_loans, strict_customers and library_records."""
    complete_loans = " AND ".join(f"NOT {missing(c)}" for c in LOAN_COLUMNS)
    complete_customers = " AND ".join(f"NOT {missing(c)}" for c in CUSTOMER_COLUMNS)
    return f"""
strict_loans_base AS (
  SELECT {strict_int('id')} AS id, books,
         {dmy_date("replace(book_checkout, '\"', '')")} AS book_checkout,
         {dmy_date('book_returned')} AS book_returned,
         CAST(14 AS BIGINT) AS days_allowed_to_borrow,
         {strict_int('customer_id')} AS customer_id
  FROM {loans} WHERE {complete_loans}),
strict_loans AS (
  SELECT *, CAST(date_diff('day', book_checkout, book_returned) AS BIGINT) AS "Loan duration (days)",
         CASE WHEN date_diff('day', book_checkout, book_returned) > days_allowed_to_borrow THEN 'Yes' ELSE 'No' END AS "Overdue",
         coalesce(date_diff('day', book_checkout, book_returned) < 0, false) AS "Date error"
  FROM strict_loans_base),
strict_customers AS (
  SELECT {strict_int('customer_id')} AS customer_id, customer_name
  FROM {customers} WHERE {complete_customers}),
library_records AS (
  SELECT l.*, coalesce(c.customer_name, 'Unknown Customer') AS customer_name
  FROM strict_loans l LEFT JOIN strict_customers c ON l.customer_id = c.customer_id)
"""
