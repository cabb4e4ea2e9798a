"""Library reports over the keyed loans: activity per month and customer-name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import WHITESPACE_CLASS, strip_whitespace
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed


def monthly_activity(enriched: DataFrame) -> DataFrame:
    """Per calendar month of checkout: loans, overdue, returned early and not yet returned.

    Loans without a valid checkout date have no month and are left out.  One
    aggregate with partial aggregation per month; months are few, so the
    shuffle is tiny whatever the number of loans.
    """
    month = F.trunc("book_checkout_date", "month")
    return (
        enriched.where(F.col("book_checkout_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("loans"),
            F.count_if("returned_overdue").cast("long").alias("overdue_loans"),
            F.count_if("returned_before_checkout").cast("long").alias("returned_before_checkout_loans"),
            F.count_if(F.col("book_returned_date").isNull()).cast("long").alias("not_returned_loans"),
        )
    )


def on_loan_per_day(enriched: DataFrame) -> DataFrame:
    """Per day with a checkout or a return: both counts, and the books out at its end.

    Loans without a checkout date or returned before it are left out.  The
    running total goes over one row per day, whatever the number of loans.
    """
    loans = enriched.where(F.col("book_checkout_date").isNotNull() & ~F.col("returned_before_checkout"))
    moves = F.array(
        F.struct(F.col("book_checkout_date").alias("day"), F.lit(1).alias("out"), F.lit(0).alias("back")),
        F.struct(F.col("book_returned_date").alias("day"), F.lit(0).alias("out"), F.lit(1).alias("back")),
    )
    per_day = (
        loans.select(F.inline(moves)).where("day IS NOT NULL")
        .groupBy("day").agg(F.sum("out").alias("checked_out"), F.sum("back").alias("returned"))
    )
    on_loan = F.sum(F.col("checked_out") - F.col("returned")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("on_loan", on_loan)


def title_demand(enriched: DataFrame) -> DataFrame:
    """Per title, white space around it aside: loans, distinct borrowers' cards and overdue loans.

    Loans are first counted per title and card, so a popular title is one row
    per card before its rows meet.
    """
    per_card = (
        enriched.where(F.col("book_name").isNotNull())
        .groupBy(strip_whitespace("book_name").alias("title"), "book_customer_fk")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("returned_overdue").alias("overdue_loans"))
    )
    return per_card.groupBy("title").agg(
        F.sum("loans").alias("loans"), F.count("book_customer_fk").alias("borrowers"), F.sum("overdue_loans").alias("overdue_loans")
    )


def comparable_name(c: str) -> F.Column:
    """A name lower-cased, with white space of any kind trimmed and inner runs made one space."""
    collapsed = F.regexp_replace(F.lower(F.col(c)), f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def name_variants(customers: DataFrame) -> DataFrame:
    """Names written in more than one way, compared case- and space-insensitively.

    One row per comparable name (lower-cased, white space trimmed and inner
    runs made one space) that appears under two or more spellings among the
    named customers: the spellings, the distinct card numbers using them and
    the listings.  Spellings that are the same name usually mean one person
    entered twice, or a card whose rows should be merged before the join.
    """
    named = customers.where(F.col("customer_pk").isNotNull() & F.col("customer_name").isNotNull())
    per_name = named.groupBy(comparable_name("customer_name").alias("comparable_name")).agg(
        F.count_distinct("customer_name").cast("long").alias("spellings"),
        F.count_distinct("customer_pk").cast("long").alias("cards"),
        F.count(F.lit(1)).cast("long").alias("listings"),
    )
    return per_name.where(F.col("spellings") > 1)


def books_on_loan_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books out per day, to plan stock and shelf space."""
    return on_loan_per_day(keyed.enriched_loans(spark, data_dir))


def loans_per_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per title, to decide what to buy or retire."""
    return title_demand(keyed.enriched_loans(spark, data_dir))


def loans_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loan activity of the keyed loans in ``data_dir``."""
    return monthly_activity(keyed.enriched_loans(spark, data_dir))


def customer_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the customer export in ``data_dir`` written in more than one way."""
    return name_variants(keyed.typed_customers(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the same rules

_WITH = "WITH " + q.keyed_ctes()
LOANS_PER_MONTH_SQL = (
    _WITH
    + """
SELECT CAST(date_trunc('month', book_checkout_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS loans,
       CAST(count(*) FILTER (WHERE returned_overdue) AS BIGINT) AS overdue_loans,
       CAST(count(*) FILTER (WHERE returned_before_checkout) AS BIGINT) AS returned_before_checkout_loans,
       CAST(count(*) FILTER (WHERE book_returned_date IS NULL) AS BIGINT) AS not_returned_loans
FROM loans_enriched WHERE book_checkout_date IS NOT NULL GROUP BY 1"""
)
_COMPARABLE = (
    f"regexp_replace(regexp_replace(lower(customer_name), '{WHITESPACE_CLASS}+', ' ', 'g'), '^ | $', '', 'g')"
)
CUSTOMER_NAME_VARIANTS_SQL = (
    _WITH
    + f"""
SELECT * FROM (
  SELECT {_COMPARABLE} AS comparable_name,
         CAST(count(DISTINCT customer_name) AS BIGINT) AS spellings,
         CAST(count(DISTINCT customer_pk) AS BIGINT) AS cards,
         CAST(count(*) AS BIGINT) AS listings
  FROM customers_typed WHERE customer_pk IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1)
WHERE spellings > 1"""
)

BOOKS_ON_LOAN_PER_DAY_SQL = (
    "WITH "
    + q.keyed_ctes()
    + """,
kept AS (SELECT * FROM loans_enriched WHERE book_checkout_date IS NOT NULL AND NOT returned_before_checkout),
days AS (SELECT book_checkout_date AS day FROM kept UNION SELECT book_returned_date FROM kept WHERE book_returned_date IS NOT NULL),
outs AS (SELECT book_checkout_date AS day, count(*) AS n FROM kept GROUP BY 1),
backs AS (SELECT book_returned_date AS day, count(*) AS n FROM kept GROUP BY 1)
SELECT day, CAST(coalesce(o.n, 0) AS BIGINT) AS checked_out, CAST(coalesce(b.n, 0) AS BIGINT) AS returned,
       CAST((SELECT coalesce(sum(n), 0) FROM outs x WHERE x.day <= days.day) - (SELECT coalesce(sum(n), 0) FROM backs x WHERE x.day <= days.day) AS BIGINT) AS on_loan
FROM days LEFT JOIN outs o USING (day) LEFT JOIN backs b USING (day)"""
)
LOANS_PER_TITLE_SQL = (
    "WITH "
    + q.keyed_ctes()
    + f"""
SELECT {q.strip_ws('book_name')} AS title, count(*) AS loans, count(DISTINCT book_customer_fk) AS borrowers,
       count(*) FILTER (WHERE returned_overdue) AS overdue_loans
FROM loans_enriched WHERE book_name IS NOT NULL GROUP BY 1"""
)
