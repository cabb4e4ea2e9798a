"""Save-mode jobs: append to a table, or save only when no table of the name exists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans import keyed
from lendlake.sources.tables import clear_old_versions, read_table, read_text_export, save_table, versions


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_sink_append_job(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """Save the summary to a new table, append it once more, and read the table back.

    Every summary row comes back exactly twice; nothing is de-duplicated.
    """
    name = table_name or _fresh_name("books_per_customer_appended")
    summary = keyed.books_per_customer(spark, data_dir)
    save_table(summary, name, "replace")
    save_table(summary, name, "append")
    return read_table(spark, name)


def table_sink_fail_if_exists_job(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """Save the summary in fail-if-exists mode twice: the first save succeeds, the second must fail.

    Returns the table read back, which holds the summary rows once.
    """
    name = table_name or _fresh_name("books_per_customer_guarded")
    summary = keyed.books_per_customer(spark, data_dir)
    save_table(summary, name, "fail")
    try:
        save_table(summary, name, "fail")
    except FileExistsError:
        return read_table(spark, name)
    raise RuntimeError(f"saving {name} a second time in fail-if-exists mode did not fail")


def clear_old_table_versions_job(spark: SparkSession, data_dir: str, keep: int = 1) -> DataFrame:
    """Run the keyed job three times in a new database, then clear its tables' versions but the newest ``keep``.

    One row per table: ``table_name``, ``versions_before``, ``versions_cleared``
    and the ``rows`` that it still holds.
    """
    database = _fresh_name("daily")
    spark.sql(f"CREATE DATABASE {database}")
    names = (keyed.DETAIL_TABLE, keyed.SUMMARY_TABLE)
    tables = [f"{database}.{name}" for name in names]
    exports = [read_text_export(spark, data_dir, name) for name in (keyed.LOANS, keyed.CUSTOMERS)]
    for _ in range(3):
        keyed.run_keyed_job(*exports, *tables)
    found = []
    for name, table in zip(names, tables, strict=True):
        before = len(versions(spark, table))
        found.append((name, before, clear_old_versions(spark, table, keep), read_table(spark, table).count()))
    return spark.createDataFrame(found, "table_name string, versions_before long, versions_cleared long, rows long")


# ---------------------------------------------------------------- DuckDB statements of the same rules

TABLE_SINK_APPEND_SQL = keyed.BOOKS_PER_CUSTOMER_SQL.replace(
    "SELECT * FROM books_per_customer", "SELECT * FROM books_per_customer UNION ALL SELECT * FROM books_per_customer"
)
TABLE_SINK_FAIL_IF_EXISTS_SQL = keyed.BOOKS_PER_CUSTOMER_SQL
