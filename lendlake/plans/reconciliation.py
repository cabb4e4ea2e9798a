"""Reconciliation reports: do the keyed and strict jobs, and the summary, add up?

Every report is a handful of aggregates.  Where two aggregates must meet in
one row, they are stacked with ``unionByName`` and summed, rather than
cross-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.cleaning import any_missing, is_missing
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.plans.strict import CUSTOMER_COLUMNS, LOAN_COLUMNS
from lendlake.sources.tables import read_text_export

_EXPORTS = {keyed.LOANS: ("id", LOAN_COLUMNS), keyed.CUSTOMERS: ("customer_id", CUSTOMER_COLUMNS)}


def load_balance(raw: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: rows loaded, kept and removed under the keyed and the strict rules."""
    agg = raw.agg(
        F.count(F.lit(1)).cast("long").alias("rows_loaded"),
        F.count_if(~is_missing(raw, key)).cast("long").alias("keyed_kept"),
        F.count_if(~any_missing(raw)).cast("long").alias("strict_kept"),
    )
    loaded, keyed_kept, strict_kept = F.col("rows_loaded"), F.col("keyed_kept"), F.col("strict_kept")
    keyed_removed, strict_removed = loaded - keyed_kept, loaded - strict_kept
    return agg.select(
        F.lit(table_name).alias("table_name"),
        loaded.alias("rows_loaded"),
        keyed_kept.alias("keyed_kept"),
        keyed_removed.alias("keyed_removed"),
        strict_kept.alias("strict_kept"),
        strict_removed.alias("strict_removed"),
        (
            (keyed_kept + keyed_removed == loaded)
            & (strict_kept + strict_removed == loaded)
            & (strict_kept <= keyed_kept)
        ).alias("balanced"),
    )


def detail_counts(detail: DataFrame) -> DataFrame:
    """Rows of the joined detail: all, without a customer, with an unnamed one, and with a named one."""
    matched, named = F.col("customer_pk").isNotNull(), F.col("customer_name").isNotNull()
    return detail.agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(~matched).alias("unmatched_rows"),
        F.count_if(matched & ~named).alias("unnamed_rows"),
        F.count_if(matched & named).alias("summarised_rows"),
    )


def summary_balance(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """One row checking that the summary counts exactly the matched, named detail rows.

    ``counts`` holds the detail's row counts (``detail_counts``), ``summary``
    the per-customer summary.
    """
    zero = F.lit(0).cast("long")
    names = ["joined_rows", "unmatched_rows", "unnamed_rows", "summarised_rows", "summary_total", "summary_rows"]
    from_detail = counts.select(
        *[F.coalesce(F.col(c), zero).alias(c) for c in names[:4]], zero.alias("summary_total"), zero.alias("summary_rows")
    )
    from_summary = summary.agg(
        F.coalesce(F.sum("total_books_borrowed"), zero).cast("long").alias("summary_total"),
        F.count(F.lit(1)).cast("long").alias("summary_rows"),
    ).select(*[zero.alias(c) for c in names[:4]], "summary_total", "summary_rows")
    totals = from_detail.unionByName(from_summary).agg(*[F.sum(c).cast("long").alias(c) for c in names])
    return totals.withColumn(
        "consistent",
        (F.col("summary_total") == F.col("summarised_rows"))
        & (F.col("unmatched_rows") + F.col("unnamed_rows") + F.col("summarised_rows") == F.col("joined_rows")),
    )


def key_fanout(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Card numbers listed two or more times, with the extra joined rows they cause.

    Loans are counted per card first (one row per card), then joined to the
    repeated cards only.
    """
    repeated = (
        customers.where(F.col("customer_pk").isNotNull())
        .groupBy("customer_pk")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("customer_name").alias("distinct_names"))
        .where(F.col("listings") >= 2)
    )
    per_card = loans.where(F.col("book_customer_fk").isNotNull()).groupBy("book_customer_fk").agg(F.count(F.lit(1)).alias("loans"))
    joined = repeated.join(per_card, repeated["customer_pk"] == per_card["book_customer_fk"], "left")
    n_loans = F.coalesce(F.col("loans"), F.lit(0)).cast("long")
    return joined.select(
        "customer_pk",
        F.col("listings").cast("long"),
        F.col("distinct_names").cast("long"),
        n_loans.alias("loans"),
        (n_loans * (F.col("listings") - 1)).cast("long").alias("extra_joined_rows"),
    )


# ---------------------------------------------------------------- jobs over a folder of exports


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, kept and removed per export under the keyed and the strict rules."""
    parts = [load_balance(read_text_export(spark, data_dir, t), key, t) for t, (key, _) in _EXPORTS.items()]
    return parts[0].unionByName(parts[1])


def summary_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the per-customer summary counts exactly the matched, named rows of the joined detail.

    The detail is joined row by row and the summary is not, so neither can
    hide a fault of the other.
    """
    detail = keyed.join_customers(keyed.typed_loans(spark, data_dir), keyed.typed_customers(spark, data_dir))
    return summary_balance(detail_counts(detail), keyed.books_per_customer(spark, data_dir))


def customer_key_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers listed more than once and the extra joined rows they cause."""
    return key_fanout(keyed.typed_customers(spark, data_dir), keyed.typed_loans(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the same rules


def _balance_sql(table: str) -> str:
    key, cols = _EXPORTS[table]
    strict = " AND ".join(f"NOT {q.missing(c)}" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, rows_loaded, keyed_kept, rows_loaded - keyed_kept AS keyed_removed, "
        f"strict_kept, rows_loaded - strict_kept AS strict_removed, strict_kept <= keyed_kept AS balanced FROM ("
        f"SELECT CAST(count(*) AS BIGINT) AS rows_loaded, "
        f"CAST(count(*) FILTER (WHERE NOT {q.missing(key)}) AS BIGINT) AS keyed_kept, "
        f"CAST(count(*) FILTER (WHERE {strict}) AS BIGINT) AS strict_kept FROM {table})"
    )


LOAD_RECONCILIATION_SQL = _balance_sql(keyed.LOANS) + " UNION ALL " + _balance_sql(keyed.CUSTOMERS)

_WITH = "WITH " + q.keyed_ctes()
SUMMARY_RECONCILIATION_SQL = (
    _WITH
    + """,
d AS (SELECT CAST(count(*) AS BIGINT) AS joined_rows,
             CAST(count(*) FILTER (WHERE customer_pk IS NULL) AS BIGINT) AS unmatched_rows,
             CAST(count(*) FILTER (WHERE customer_pk IS NOT NULL AND customer_name IS NULL) AS BIGINT) AS unnamed_rows,
             CAST(count(*) FILTER (WHERE customer_pk IS NOT NULL AND customer_name IS NOT NULL) AS BIGINT) AS summarised_rows
      FROM books_with_customers),
s AS (SELECT CAST(coalesce(sum(total_books_borrowed), 0) AS BIGINT) AS summary_total,
             CAST(count(*) AS BIGINT) AS summary_rows FROM books_per_customer)
SELECT joined_rows, unmatched_rows, unnamed_rows, summarised_rows, summary_total, summary_rows,
       summary_total = summarised_rows AND unmatched_rows + unnamed_rows + summarised_rows = joined_rows AS consistent
FROM d, s"""
)
CUSTOMER_KEY_FANOUT_SQL = (
    _WITH
    + """,
rep AS (SELECT customer_pk, count(*) AS listings, count(DISTINCT customer_name) AS distinct_names
        FROM customers_typed GROUP BY customer_pk HAVING count(*) >= 2),
per AS (SELECT book_customer_fk, count(*) AS loans FROM loans_typed WHERE book_customer_fk IS NOT NULL GROUP BY 1)
SELECT r.customer_pk, CAST(r.listings AS BIGINT) AS listings, CAST(r.distinct_names AS BIGINT) AS distinct_names,
       CAST(coalesce(p.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(p.loans, 0) * (r.listings - 1) AS BIGINT) AS extra_joined_rows
FROM rep r LEFT JOIN per p ON r.customer_pk = p.book_customer_fk"""
)
