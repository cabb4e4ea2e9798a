"""Jobs over the Parquet exports, compared with their DuckDB statements of the same rules, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.plans import audited, keyed, quality, reconciliation, reports, storage, strict, validation

from frame_checks import assert_same, data_dir, duck_rows, plan_text, rows_of, runs_python

# (job, DuckDB statement) pairs; each job takes (spark, data_dir).
JOBS = {
    "loans_typed": (keyed.loans_typed_job, keyed.LOANS_TYPED_SQL),
    "loans_enriched": (keyed.loans_enriched_job, keyed.LOANS_ENRICHED_SQL),
    "customers_typed": (keyed.customers_typed_job, keyed.CUSTOMERS_TYPED_SQL),
    "books_with_customers": (keyed.books_with_customers_job, keyed.BOOKS_WITH_CUSTOMERS_SQL),
    "books_per_customer": (keyed.books_per_customer_job, keyed.BOOKS_PER_CUSTOMER_SQL),
    "frequent_borrowers": (keyed.frequent_borrowers_job, keyed.FREQUENT_BORROWERS_SQL),
    "loans_typed_export": (keyed.loans_typed_export_job, keyed.LOANS_TYPED_SQL),
    "customer_summary_export": (keyed.customer_summary_export_job, keyed.BOOKS_PER_CUSTOMER_SQL),
    "saved_table_read_back": (keyed.saved_table_read_back_job, keyed.BOOKS_WITH_CUSTOMERS_SQL),
    "load_clean_extract": (keyed.load_clean_extract_job, keyed.LOAD_CLEAN_EXTRACT_SQL),
    "load_clean_loans": (keyed.load_clean_loans_job, keyed.LOAD_CLEAN_LOANS_SQL),
    "load_clean_customers": (keyed.load_clean_customers_job, keyed.LOAD_CLEAN_CUSTOMERS_SQL),
    "load_metrics": (quality.load_metrics_job, quality.LOAD_METRICS_SQL),
    "quote_count": (quality.quote_count_job, quality.QUOTE_COUNT_SQL),
    "flagged_count": (quality.flagged_count_job, quality.FLAGGED_COUNT_SQL),
    "duplicate_loan_ids": (quality.duplicate_loan_ids_job, quality.DUPLICATE_LOAN_IDS_SQL),
    "duplicate_customer_ids": (quality.duplicate_customer_ids_job, quality.DUPLICATE_CUSTOMER_IDS_SQL),
    "duplicate_extract_ids": (quality.duplicate_extract_ids_job, quality.DUPLICATE_EXTRACT_IDS_SQL),
    "duplicate_key_count": (quality.duplicate_key_count_job, quality.DUPLICATE_KEY_COUNT_SQL),
    "missing_value_counts": (quality.missing_value_counts_job, quality.MISSING_VALUE_COUNTS_SQL),
    "normalize_headers": (quality.normalize_headers_job, quality.NORMALIZE_HEADERS_SQL),
    "load_reconciliation": (reconciliation.load_reconciliation_job, reconciliation.LOAD_RECONCILIATION_SQL),
    "summary_reconciliation": (reconciliation.summary_reconciliation_job, reconciliation.SUMMARY_RECONCILIATION_SQL),
    "customer_key_fanout": (reconciliation.customer_key_fanout_job, reconciliation.CUSTOMER_KEY_FANOUT_SQL),
    "loan_period_days": (validation.loan_period_days_job, validation.LOAN_PERIOD_DAYS_SQL),
    "period_parse_errors": (validation.period_parse_errors_job, validation.PERIOD_PARSE_ERRORS_SQL),
    "date_text_parse": (validation.date_text_parse_job, validation.DATE_TEXT_PARSE_SQL),
    "invalid_checkout_dates": (validation.invalid_checkout_dates_job, validation.INVALID_CHECKOUT_DATES_SQL),
    "invalid_id_texts": (validation.invalid_id_texts_job, validation.INVALID_ID_TEXTS_SQL),
    "orphan_loans": (validation.orphan_loans_job, validation.ORPHAN_LOANS_SQL),
    "returned_before_checkout_loans": (
        validation.returned_before_checkout_loans_job,
        validation.RETURNED_BEFORE_CHECKOUT_LOANS_SQL,
    ),
    "overdue_loans": (validation.overdue_loans_job, validation.OVERDUE_LOANS_SQL),
    "overdue_per_customer": (validation.overdue_per_customer_job, validation.OVERDUE_PER_CUSTOMER_SQL),
    "loans_per_month": (reports.loans_per_month_job, reports.LOANS_PER_MONTH_SQL),
    "customer_name_variants": (reports.customer_name_variants_job, reports.CUSTOMER_NAME_VARIANTS_SQL),
    "drop_incomplete_rows": (strict.drop_incomplete_rows_job, strict.DROP_INCOMPLETE_ROWS_SQL),
    "incomplete_loan_rows": (strict.incomplete_loan_rows_job, strict.INCOMPLETE_LOAN_ROWS_SQL),
    "keyed_strict_difference": (strict.keyed_strict_difference_job, strict.KEYED_STRICT_DIFFERENCE_SQL),
    "strict_loans": (strict.strict_loans_job, strict.STRICT_LOANS_SQL),
    "strict_customers": (strict.strict_customers_job, strict.STRICT_CUSTOMERS_SQL),
    "library_records": (strict.library_records_job, strict.LIBRARY_RECORDS_SQL),
    "library_records_preview": (strict.library_records_preview_job, strict.LIBRARY_RECORDS_PREVIEW_SQL),
    "audited_run": (audited.audited_run_job, audited.AUDITED_RUN_SQL),
    "audit_log": (audited.audit_log_job, audited.AUDIT_LOG_SQL),
    "table_sink_append": (storage.table_sink_append_job, storage.TABLE_SINK_APPEND_SQL),
    "table_sink_fail_if_exists": (storage.table_sink_fail_if_exists_job, storage.TABLE_SINK_FAIL_IF_EXISTS_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql_on_smallest_tables(spark, sf001, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize(
    "name",
    [
        "books_with_customers",
        "books_per_customer",
        "audit_log",
        "library_records",
        "duplicate_loan_ids",
        "missing_value_counts",
        "loans_per_month",
        "customer_name_variants",
    ],
)
def test_job_matches_duckdb_sql_on_odd_tables(spark, odd, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd), sql, odd)


def test_keyed_and_strict_jobs_part_as_designed(spark, sf001):
    typed = keyed.typed_loans(spark, sf001).count()
    strict_rows = strict.strict_loans_job(spark, sf001).count()
    difference = strict.keyed_strict_difference_job(spark, sf001).count()
    assert typed == strict_rows + difference
    quarantined = strict.incomplete_loan_rows_job(spark, sf001).count()
    assert strict_rows + quarantined == spark.read.parquet(f"{sf001}/loan_export.parquet").count()


def test_loaded_equals_kept_plus_removed(spark, sf001):
    for r in quality.load_metrics_job(spark, sf001).collect():
        assert r.rows_loaded == r.rows_kept + r.rows_removed
    for r in reconciliation.load_reconciliation_job(spark, sf001).collect():
        assert r.balanced


def test_summary_accounts_for_matched_named_loans(spark, sf001):
    row = reconciliation.summary_reconciliation_job(spark, sf001).collect()[0]
    assert row.consistent and row.summary_total == row.summarised_rows


def test_results_do_not_depend_on_partitioning(spark, sf001):
    loans = keyed.typed_loans(spark, sf001)
    customers = keyed.typed_customers(spark, sf001)
    base = rows_of(keyed.summarise_per_customer(loans, customers))
    shuffled = rows_of(keyed.summarise_per_customer(loans.repartition(13), customers.repartition(3)))
    assert base == shuffled


def test_audited_run_log_has_sink_entries_only_for_selected_sinks(spark, sf001, scratch):
    loans = spark.read.parquet(f"{sf001}/loan_export.parquet")
    customers = spark.read.parquet(f"{sf001}/customer_export.parquet")
    run = audited.run_audited_job(loans, customers, f"{scratch}/audited_csv_only", to_csv=True)
    steps = [r.step for r in run.log.orderBy("step").collect()]
    assert steps == list(range(1, 12))
    assert run.log.where("step = 11").collect()[0].function_name == "_save_to_csv"


def test_audit_log_counts_match_the_detail(spark, sf001):
    log = {r.step: r.records_effected for r in audited.audit_log_job(spark, sf001).collect()}
    detail_rows = keyed.books_with_customers_job(spark, sf001).count()
    assert log[11] == log[12] == detail_rows
    assert log[1] == log[3] + keyed.typed_loans(spark, sf001).count()


def test_frequent_borrowers_read_back_respects_threshold(spark, sf001):
    for n in (2, 5):
        got = keyed.frequent_borrowers_job(spark, sf001, n)
        assert got.where(F.col("total_books_borrowed") <= n).count() == 0
        want = keyed.books_per_customer(spark, sf001).where(F.col("total_books_borrowed") > n)
        assert rows_of(got) == rows_of(want)


def test_table_sink_fail_if_exists_leaves_table_unchanged(spark, sf001):
    got = storage.table_sink_fail_if_exists_job(spark, sf001, "guarded_summary_test")
    assert rows_of(got) == rows_of(keyed.books_per_customer(spark, sf001))


def test_keyed_scan_prunes_columns_and_pushes_filters(spark, sf001):
    summary = keyed.books_per_customer(spark, sf001)
    assert not runs_python(summary)
    plan = plan_text(summary)
    assert "ReadSchema: struct<id:string,book_checkout:string,book_returned:string,customer_id:string>" in plan
    assert "PushedFilters" in plan


def test_data_dir_helper_points_at_test_tables():
    assert data_dir("sf0.001").endswith("sf0.001")


def test_csv_only_exports_return_the_csv_copy(spark, sf001, scratch):
    summary = keyed.customer_summary_export_job(spark, sf001, to_csv=True, csv_path=f"{scratch}/summary_csv_only")
    assert_same(summary, keyed.BOOKS_PER_CUSTOMER_SQL, sf001)
    detail = audited.audited_run_job(spark, sf001, to_csv=True, output_dir=f"{scratch}/audited_csv_copy")
    assert_same(detail, audited.AUDITED_RUN_SQL, sf001)


def test_sql_only_export_saves_the_table(spark, sf001):
    got = keyed.customer_summary_export_job(spark, sf001, to_sql=True)
    assert_same(got, keyed.BOOKS_PER_CUSTOMER_SQL, sf001)
    assert_same(spark.table(keyed.SUMMARY_TABLE), keyed.BOOKS_PER_CUSTOMER_SQL, sf001)


def test_distinct_key_estimate_is_within_two_percent_of_exact(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {r.table_name: r for r in quality.duplicate_key_count_job(spark, folder).collect()}
        metrics = {r.table_name: r for r in quality.load_metrics_job(spark, folder).collect()}
        for r in quality.approx_duplicate_key_count_job(spark, folder).collect():
            assert r.rows_kept == metrics[r.table_name].rows_kept
            distinct = r.rows_kept - exact[r.table_name].surplus_rows
            assert abs(r.distinct_keys_estimate - distinct) <= 0.02 * distinct
            assert r.distinct_keys_estimate <= r.rows_kept


def test_audited_run_logs_only_successful_sinks_then_fails(spark, sf001, scratch):
    import os

    import pytest

    from lendlake.operators.audit import AUDIT_SCHEMA
    from lendlake.sources.csv import read_csv_copy

    loans = spark.read.parquet(f"{sf001}/loan_export.parquet")
    customers = spark.read.parquet(f"{sf001}/customer_export.parquet")
    out = f"{scratch}/audited_failing_sql"
    with pytest.raises(RuntimeError, match="sql"):
        audited.run_audited_job(loans, customers, out, to_sql=True, to_csv=True, detail_table="not a valid name")
    log = read_csv_copy(spark, os.path.join(out, "audit_log"), AUDIT_SCHEMA).orderBy("step").collect()
    assert [r.step for r in log] == list(range(1, 12))
    assert (log[-1].function_name, log[-1].records_effected) == ("_save_to_csv", keyed.books_with_customers_job(spark, sf001).count())


def test_audit_entries_on_empty_inputs_are_zero(spark):
    cols = "id string, books string, book_checkout string, book_returned string, days_allowed_to_borrow string, customer_id string"
    loans = spark.createDataFrame([], cols)
    customers = spark.createDataFrame([], "customer_id string, customer_name string")
    counts = {r.step: r.records_effected for r in audited.loan_audit(loans, "L").union(audited.customer_audit(customers, "C")).collect()}
    assert counts == {1: 0, 2: 6, 3: 0, 4: 0, 5: 0, 6: 2, 7: 0, 8: 0, 9: 0, 10: 0}


def test_rerun_of_each_exporting_job_replaces_its_csv_copy(spark, sf001, scratch):
    from lendlake.sources.csv import read_csv_copy

    loans = spark.read.parquet(f"{sf001}/loan_export.parquet")
    customers = spark.read.parquet(f"{sf001}/customer_export.parquet")
    out = f"{scratch}/rerun_audited"
    for part in (loans, loans.limit(50)):
        run = audited.run_audited_job(part, customers, out, to_csv=True)
    detail = read_csv_copy(spark, f"{out}/{audited.DETAIL_TABLE}", audited.DETAIL_SCHEMA)
    assert rows_of(detail) == rows_of(run.detail) and detail.count() <= 60
    assert run.log.count() == 11
    for _ in range(2):
        summary = keyed.customer_summary_export_job(spark, sf001, csv_path=f"{scratch}/rerun_summary")
    assert rows_of(read_csv_copy(spark, f"{scratch}/rerun_summary", keyed.SUMMARY_SCHEMA)) == rows_of(summary)
