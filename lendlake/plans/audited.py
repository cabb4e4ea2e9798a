"""The audited keyed job: save the joined detail and keep an audit log of each step.

The log has ten cleaning entries (four per input load, the quote count and
the flagged count) and one entry per sink that succeeded.  The cleaning
counts of each input come from one aggregate over that input, turned into
log rows; sink counts are observed while the sink writes.  The log is
written as CSV after the sinks, whether or not they succeeded, and the job
then fails if any selected sink failed.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.dates import parse_day_month_year, parse_padded_day_month_year
from lendlake.functions.loans import date_order_flag
from lendlake.functions.text import quote_count, strip_quotes
from lendlake.operators.audit import AUDIT_SCHEMA, AuditEntry, audit_entries, audit_log, literal_entries
from lendlake.operators.cleaning import normalize_headers, null_missing_values
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.sources.csv import check_csv_target, read_csv_copy
from lendlake.sources.sinks import SinkResult, multi_sink, save_csv
from lendlake.sources.tables import job_dir, read_text_export

DETAIL_TABLE = "books_with_customer"
LOAD = "load_and_clean_csv"

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("book_pk", T.LongType()),
        T.StructField("book_name", T.StringType()),
        T.StructField("book_checkout_date", T.DateType()),
        T.StructField("book_returned_date", T.DateType()),
        T.StructField("maximum_days_to_borrow", T.StringType()),
        T.StructField("max_borrow_days", T.LongType()),
        T.StructField("borrow_duration", T.LongType()),
        T.StructField("returned_overdue", T.BooleanType()),
        T.StructField("returned_before_checkout", T.BooleanType()),
        T.StructField("customer_pk", T.LongType()),
        T.StructField("customer_name", T.StringType()),
    ]
)


def _load_entries(first_step: int, name: str) -> list[AuditEntry]:
    return [
        AuditEntry(first_step, LOAD, f"{name} loaded rows", "rows_loaded"),
        AuditEntry(first_step + 1, LOAD, f"{name} columns renamed", "columns_renamed"),
        AuditEntry(first_step + 2, LOAD, f"{name} filtered rows", "rows_removed"),
        AuditEntry(first_step + 3, LOAD, f"{name} rows with pk violation", "pk_violations"),
    ]


def _load_metrics(normalized: DataFrame, key: str, **per_key_sums) -> DataFrame:
    """One row of load counts from a single grouping by key value.

    Rows are first counted per key (a missing key forms the null group), with
    ``per_key_sums`` (name -> expression) summed alongside; the global totals
    follow from those partial rows: loaded rows, rows without a key, and rows
    kept minus distinct keys.  This avoids mixing a distinct count with other
    aggregates, which Spark evaluates by doubling every input row.
    """
    kept = F.col(key).isNotNull()
    grouped = normalized.groupBy(F.when(kept, keyed.integer_key(key)).alias("__key")).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.sum(e).alias(n) for n, e in per_key_sums.items()]
    )
    with_key = F.col("__key").isNotNull()
    zero = F.lit(0).cast("long")
    return grouped.agg(
        F.coalesce(F.sum("__rows"), zero).alias("rows_loaded"),
        F.lit(len(normalized.columns)).alias("columns_renamed"),
        F.coalesce(F.sum(F.when(~with_key, F.col("__rows"))), zero).alias("rows_removed"),
        (F.coalesce(F.sum(F.when(with_key, F.col("__rows"))), zero) - F.count("__key")).alias("pk_violations"),
        *[F.coalesce(F.sum(n), zero).alias(n) for n in per_key_sums],
    )


def loan_audit(loans_raw: DataFrame, name: str) -> DataFrame:
    """Entries 1-4, 9 and 10 from one grouping of the loans by id."""
    loans = normalize_headers(null_missing_values(loans_raw))
    kept = F.col("id").isNotNull()
    checkout = parse_padded_day_month_year(strip_quotes("book_checkout"))
    returned = parse_day_month_year("book_returned")
    metrics = _load_metrics(
        loans,
        "id",
        quotes=F.when(kept, quote_count("book_checkout")),
        flagged=F.when(kept & date_order_flag(checkout, returned), 1).otherwise(0),
    )
    entries = _load_entries(1, name) + [
        AuditEntry(9, "remove_quotes_from_field", "column book_checkout bad data cleaned", "quotes"),
        AuditEntry(
            10,
            "flag_returned_before_checkout",
            "returned_before_checkout flagged as returned before checkout",
            "flagged",
        ),
    ]
    return audit_entries(metrics, entries)


def customer_audit(customers_raw: DataFrame, name: str) -> DataFrame:
    """Entries 5-8 from one grouping of the customers by card number."""
    customers = normalize_headers(null_missing_values(customers_raw))
    return audit_entries(_load_metrics(customers, "customer_id"), _load_entries(5, name))


def sink_entries(spark: SparkSession, result: SinkResult, table_name: str, first_step: int = 11) -> DataFrame:
    """One entry per sink that succeeded, SQL before CSV, numbered on from ``first_step``."""
    rows = []
    step = first_step
    for target, function_name, where in (("sql", "_save_to_sql", "SQL"), ("csv", "_save_to_csv", "CSV")):
        if target in result.written:
            rows.append((step, function_name, f"{table_name} saved to {where}", result.written[target]))
            step += 1
    return literal_entries(spark, rows)


@dataclass
class AuditedRun:
    """Outputs of one audited run: the saved detail, the audit log read back, and what each sink did."""
    detail: DataFrame
    log: DataFrame
    sinks: SinkResult


def run_audited_job(
    loans_raw: DataFrame,
    customers_raw: DataFrame,
    output_dir: str,
    loans_name: str = keyed.LOANS,
    customers_name: str = keyed.CUSTOMERS,
    to_sql: bool = False,
    to_csv: bool = False,
    detail_table: str = DETAIL_TABLE,
    detail_name: str | None = None,
    on_period_error: str = "null",
) -> AuditedRun:
    """Build the joined detail, save it to the selected sinks and write the audit log.

    The log calls the detail ``detail_name``, by default the table's name.
    Selecting neither sink means both.  The CSV copy goes to
    ``<output_dir>/<detail_table>`` and the log to ``<output_dir>/audit_log``,
    where they replace those of earlier runs (see ``save_csv``).  If either
    place holds something else, ``FileExistsError`` is raised before anything
    is saved.  With ``on_period_error='raise'`` an unreadable loan period stops
    every save.
    """
    spark = loans_raw.sparkSession
    csv_path, log_path = (posixpath.join(output_dir, name) for name in (detail_table, "audit_log"))
    for path in (csv_path, log_path):
        check_csv_target(spark, path)
    loans = keyed.load_clean_loans(loans_raw)
    customers = keyed.load_clean_customers(customers_raw)
    detail = keyed.enriched_detail(keyed.type_loans(loans.table), keyed.type_customers(customers.table), on_period_error)
    result = multi_sink(detail, detail_table, csv_path, to_sql=to_sql, to_csv=to_csv, raise_on_error=False)
    log = audit_log(
        [
            loan_audit(loans_raw, loans_name),
            customer_audit(customers_raw, customers_name),
            sink_entries(spark, result, detail_name or detail_table),
        ]
    )
    save_csv(log.coalesce(1).sortWithinPartitions("step"), log_path)
    result.raise_if_failed()
    saved = result.table if result.table is not None else read_csv_copy(spark, csv_path, DETAIL_SCHEMA)
    return AuditedRun(saved, read_csv_copy(spark, log_path, AUDIT_SCHEMA), result)


def _output_dir(spark: SparkSession, output_dir: str | None, data_dir: str) -> str:
    return output_dir or job_dir(spark, "audited_run", data_dir)


def audited_run_job(
    spark: SparkSession, data_dir: str, to_sql: bool = False, to_csv: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The audited keyed job over a folder of exports; returns the saved detail."""
    run = run_audited_job(
        read_text_export(spark, data_dir, keyed.LOANS),
        read_text_export(spark, data_dir, keyed.CUSTOMERS),
        _output_dir(spark, output_dir, data_dir),
        to_sql=to_sql,
        to_csv=to_csv,
    )
    return run.detail


def audit_log_job(
    spark: SparkSession, data_dir: str, to_sql: bool = False, to_csv: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The audit log written by one audited run, read back from its CSV."""
    run = run_audited_job(
        read_text_export(spark, data_dir, keyed.LOANS),
        read_text_export(spark, data_dir, keyed.CUSTOMERS),
        _output_dir(spark, output_dir, data_dir),
        to_sql=to_sql,
        to_csv=to_csv,
    )
    return run.log


# ---------------------------------------------------------------- DuckDB statements of the same rules


def audit_log_sql(loans: str = "loan_export", customers: str = "customer_export", loans_name: str | None = None,
                  customers_name: str | None = None) -> str:
    """The audit log with both sinks succeeding, as DuckDB SQL."""
    ln, cn = loans_name or loans, customers_name or customers
    with_ = "WITH " + q.keyed_ctes(loans, customers)

    def load_rows(table: str, key: str, name: str, first: int, ncols: int) -> str:
        kept = f"NOT {q.missing(key)}"
        return f"""
SELECT {first} AS step, '{LOAD}' AS function_name, '{name} loaded rows' AS action, CAST(count(*) AS BIGINT) AS records_effected FROM {table}
UNION ALL SELECT {first + 1}, '{LOAD}', '{name} columns renamed', CAST({ncols} AS BIGINT)
UNION ALL SELECT {first + 2}, '{LOAD}', '{name} filtered rows', CAST(count(*) FILTER (WHERE NOT ({kept})) AS BIGINT) FROM {table}
UNION ALL SELECT {first + 3}, '{LOAD}', '{name} rows with pk violation', CAST(count(k) - count(DISTINCT k) AS BIGINT)
  FROM (SELECT {q.whole_int(key)} AS k FROM {table} WHERE {kept})"""

    return (
        with_
        + "SELECT CAST(step AS BIGINT) AS step, function_name, action, records_effected FROM ("
        + load_rows(loans, "id", ln, 1, 6)
        + " UNION ALL "
        + load_rows(customers, "customer_id", cn, 5, 2)
        + f"""
UNION ALL SELECT 9, 'remove_quotes_from_field', 'column book_checkout bad data cleaned',
  CAST(coalesce(sum(length(book_checkout) - length(replace(book_checkout, '"', ''))), 0) AS BIGINT) FROM loans_clean
UNION ALL SELECT 10, 'flag_returned_before_checkout', 'returned_before_checkout flagged as returned before checkout',
  CAST(count(*) FILTER (WHERE returned_before_checkout) AS BIGINT) FROM loans_enriched
UNION ALL SELECT 11, '_save_to_sql', '{DETAIL_TABLE} saved to SQL', CAST(count(*) AS BIGINT) FROM books_with_customers
UNION ALL SELECT 12, '_save_to_csv', '{DETAIL_TABLE} saved to CSV', CAST(count(*) AS BIGINT) FROM books_with_customers)"""
    )


AUDIT_LOG_SQL = audit_log_sql()
AUDITED_RUN_SQL = "WITH " + q.keyed_ctes() + "SELECT * FROM books_with_customers"
