"""Plan shapes that keep the jobs cheap at scale, checked with ``explain``."""

from __future__ import annotations

import re

from lendlake.plans import audited, keyed, quality, strict, validation
from lendlake.sources.tables import read_text_export

from frame_checks import plan_text, runs_python


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def test_duplicate_report_uses_an_aggregate_and_a_semi_join(spark, sf001):
    plan = plan_text(quality.duplicate_loan_ids_job(spark, sf001))
    assert "Window" not in plan
    assert "LeftSemi" in plan
    assert "partial_count" in plan


def test_per_customer_reports_aggregate_loans_before_the_join(spark, sf001):
    for df in (keyed.books_per_customer(spark, sf001), validation.overdue_per_customer_job(spark, sf001)):
        plan = plan_text(df)
        # Formatted plans number operators children first, so a smaller number runs earlier.
        per_card = re.search(r"^\((\d+)\) HashAggregate\n(?:.*\n)*?Keys \[1\]: \[book_customer_fk", plan, re.M)
        join = re.search(r"^\((\d+)\) (?:BroadcastHashJoin|SortMergeJoin)", plan, re.M)
        assert per_card and join and int(per_card.group(1)) < int(join.group(1))


def test_only_typed_columns_of_loans_reach_the_join(spark, sf001):
    plan = plan_text(keyed.enriched_detail(keyed.typed_loans(spark, sf001), keyed.typed_customers(spark, sf001)))
    before_join = re.split(r"^\(\d+\) (?:BroadcastHash|SortMerge|ShuffledHash)Join", plan, flags=re.M)
    assert len(before_join) == 2 and "returned_overdue" in before_join[1]
    assert not re.search("returned_overdue|borrow_duration|max_borrow_days", before_join[0])


def test_audit_counts_scan_each_input_once(spark, sf001):
    loans = read_text_export(spark, sf001, "loan_export")
    customers = read_text_export(spark, sf001, "customer_export")
    assert scans(plan_text(audited.loan_audit(loans, "L"))) == 1
    assert scans(plan_text(audited.customer_audit(customers, "C"))) == 1


def test_missing_value_counts_scan_each_table_once(spark, sf001):
    assert scans(plan_text(quality.missing_value_counts_job(spark, sf001))) == 3


def test_strict_job_pushes_its_completeness_filter(spark, sf001):
    plan = plan_text(strict.strict_loans_job(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for column in ("id", "books", "book_checkout", "book_returned", "days_allowed_to_borrow", "customer_id"):
        assert f"IsNotNull({column})" in pushed
    assert not runs_python(strict.strict_loans_job(spark, sf001))


def test_no_job_plan_uses_nested_loops_or_python(spark, sf001):
    frames = [
        keyed.books_with_customers_job(spark, sf001),
        validation.orphan_loans_job(spark, sf001),
        strict.library_records_job(spark, sf001),
        quality.duplicate_key_count_job(spark, sf001),
    ]
    for df in frames:
        plan = plan_text(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert not runs_python(df)
