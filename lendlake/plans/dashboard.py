"""Tables behind the library's dashboard: every loan once, with customers, titles and days as tables of their own.

A dashboard that joins loans to the customer export counts loans several times
where a card is listed more than once.  Here each card, title and day has
exactly one row, so every total over the joined tables is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import strip_whitespace
from lendlake.operators.joins import left_join_default
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.sources.tables import save_table

UNKNOWN = "Unknown Customer"
LOANS, CUSTOMERS, TITLES, DAYS = (f"dashboard_{name}" for name in ("loans", "customers", "titles", "days"))


def dashboard_loans(enriched: DataFrame) -> DataFrame:
    """The enriched loans with their title and card number; no names of customers."""
    return enriched.select(
        "book_pk", strip_whitespace("book_name").alias("title"), "book_checkout_date", "book_returned_date", "max_borrow_days",
        "borrow_duration", "returned_overdue", "returned_before_checkout", F.col("book_customer_fk").alias("customer_pk"),
    )


def dashboard_customers(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per card number of either table; of several names the first counts, and cards without one are unknown."""
    lent = loans.select("customer_pk").distinct().withColumn("customer_name", F.lit(None).cast("string"))
    both = customers.select("customer_pk", "customer_name").union(lent).where("customer_pk IS NOT NULL")
    return both.groupBy("customer_pk").agg(F.coalesce(F.min("customer_name"), F.lit(UNKNOWN)).alias("customer_name"))


def dashboard_days(loans: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest date of a loan, with its year, month and weekday (1 is Monday)."""
    dates = F.array("book_checkout_date", "book_returned_date")
    ends = loans.agg(F.min(F.array_min(dates)).alias("first"), F.max(F.array_max(dates)).alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), (F.weekday("day") + 1).alias("weekday"))


def check_once(values: DataFrame, table: DataFrame, key: str) -> None:
    """Raises ``ValueError`` unless every non-null value of the single column of ``values`` is in ``table`` exactly once."""
    listed = table.groupBy(key).agg(F.count(F.lit(1)).alias("times"))
    wanted = values.toDF("wanted").where("wanted IS NOT NULL").distinct()
    wrong = wanted.join(listed, F.col("wanted") == F.col(key), "left").where("times IS NULL OR times != 1").limit(3).collect()
    if wrong:
        raise ValueError(f"not exactly once in the table of each {key}: {[r.wanted for r in wrong]}")


def save_dashboard(enriched: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the four dashboard tables, check them, and return the saved loans and customers."""
    loans = save_table(dashboard_loans(enriched), LOANS).frame
    cards = save_table(dashboard_customers(loans, customers), CUSTOMERS).frame
    titles = save_table(loans.select("title").where("title IS NOT NULL").distinct(), TITLES).frame
    days = save_table(dashboard_days(loans), DAYS).frame
    check_once(loans.select("customer_pk"), cards, "customer_pk")
    check_once(loans.select("title"), titles, "title")
    check_once(loans.select(F.explode(F.array("book_checkout_date", "book_returned_date"))), days, "day")
    return loans, cards


def dashboard_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dashboard's tables; returns the loans with the names of their customers, one row per loan."""
    loans, cards = save_dashboard(keyed.enriched_loans(spark, data_dir), keyed.typed_customers(spark, data_dir))
    return left_join_default(loans, cards, "customer_pk", {"customer_name": UNKNOWN})


DASHBOARD_TABLES_SQL = f"""
WITH {q.keyed_ctes()},
names AS (SELECT customer_pk, min(customer_name) AS customer_name FROM customers_typed GROUP BY 1)
SELECT book_pk, {q.strip_ws("book_name")} AS title, book_checkout_date, book_returned_date, max_borrow_days, borrow_duration, returned_overdue,
  returned_before_checkout, book_customer_fk AS customer_pk, coalesce(customer_name, '{UNKNOWN}') AS customer_name
FROM loans_enriched LEFT JOIN names ON book_customer_fk = customer_pk"""
