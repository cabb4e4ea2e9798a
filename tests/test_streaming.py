"""Streaming jobs over loan export files arriving in several batches, with a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from lendlake.plans import keyed, strict
from lendlake.streaming import jobs

from frame_checks import assert_same, duck_rows, rows_of


@pytest.fixture(scope="module")
def loan_parts(spark, sf001, scratch):
    """The smallest loans export split into six files, in a shuffled order."""
    folder = tempfile.mkdtemp(dir=scratch, prefix="parts-")
    spark.read.parquet(f"{sf001}/loan_export.parquet").repartition(6).write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) == 6
    return [os.path.join(folder, f) for f in reversed(files)]


def feed(files, into: str) -> None:
    for f in files:
        shutil.copy(f, os.path.join(into, os.path.basename(f)))


def new_source(scratch: str) -> jobs.StreamSource:
    return jobs.StreamSource(tempfile.mkdtemp(dir=scratch, prefix="arrivals-"))


def test_enriched_stream_equals_batch_in_any_batching(spark, sf001, scratch, loan_parts):
    source = new_source(scratch)
    feed(loan_parts, source.folder)
    base = tempfile.mkdtemp(dir=scratch)
    out = jobs.loans_enriched_stream(spark, source, base=base, max_files_per_trigger=1)
    assert_same(out, keyed.LOANS_ENRICHED_SQL, sf001)


def test_row_streams_survive_a_restart_without_repeats(spark, sf001, scratch, loan_parts):
    source = new_source(scratch)
    base = tempfile.mkdtemp(dir=scratch)
    customers = keyed.typed_customers(spark, sf001)
    feed(loan_parts[:2], source.folder)
    first = jobs.books_with_customers_stream(spark, source, customers, base=base).count()
    quarantine_first = jobs.incomplete_loan_rows_stream(spark, source, base=base).count()
    assert 0 < first
    feed(loan_parts[2:], source.folder)
    out = jobs.books_with_customers_stream(spark, source, customers, base=base, max_files_per_trigger=2)
    assert_same(out, keyed.BOOKS_WITH_CUSTOMERS_SQL, sf001)
    quarantined = jobs.incomplete_loan_rows_stream(spark, source, base=base)
    assert quarantined.count() > quarantine_first
    assert_same(quarantined, strict.INCOMPLETE_LOAN_ROWS_SQL, sf001)
    again = jobs.books_with_customers_stream(spark, source, customers, base=base)
    assert rows_of(again) == rows_of(out)


def test_running_aggregates_resume_without_double_counting(spark, sf001, scratch, loan_parts):
    source = new_source(scratch)
    base = tempfile.mkdtemp(dir=scratch)
    customers = keyed.typed_customers(spark, sf001)
    feed(loan_parts[:3], source.folder)
    partial = jobs.books_per_customer_stream(spark, source, customers, base=base, max_files_per_trigger=1)
    partial_metrics = jobs.load_metrics_stream(spark, source, base=base).collect()[0]
    assert partial.count() > 0
    feed(loan_parts[3:], source.folder)
    summary = jobs.books_per_customer_stream(spark, source, customers, base=base, max_files_per_trigger=1)
    assert_same(summary, keyed.BOOKS_PER_CUSTOMER_SQL, sf001)
    frequent = jobs.frequent_borrowers_stream(spark, source, customers, base=base)
    assert_same(frequent, keyed.FREQUENT_BORROWERS_SQL, sf001)
    metrics = jobs.load_metrics_stream(spark, source, base=base)
    assert_same(metrics, jobs.LOAD_METRICS_STREAM_SQL, sf001)
    assert metrics.collect()[0].rows_loaded >= partial_metrics.rows_loaded
    dups = jobs.duplicate_loan_ids_stream(spark, source, base=base, max_files_per_trigger=3)
    assert_same(dups, jobs.DUPLICATE_LOAN_IDS_STREAM_SQL, sf001)


def test_export_source_of_a_single_file(spark, sf001):
    source = jobs.export_source(spark, sf001)
    assert source.folder == sf001 and source.pattern == "loan_export.parquet"
    assert source.identity == jobs.export_source(spark, sf001 + "/").identity


def test_duplicate_stream_sql_lists_repeated_ids(sf001):
    assert sum(duck_rows(jobs.DUPLICATE_LOAN_IDS_STREAM_SQL, sf001).values()) > 0


def test_strict_stream_and_quarantine_account_for_every_line(spark, sf001, scratch, loan_parts):
    source = new_source(scratch)
    base = tempfile.mkdtemp(dir=scratch)
    feed(loan_parts, source.folder)
    customers_raw = spark.read.parquet(f"{sf001}/customer_export.parquet")
    records = jobs.library_records_stream(spark, source, customers_raw, base=base, max_files_per_trigger=2)
    assert_same(records, strict.LIBRARY_RECORDS_SQL, sf001)
    quarantined = jobs.incomplete_loan_rows_stream(spark, source, base=base).count()
    complete = strict.strict_loans_job(spark, sf001).count()
    assert complete + quarantined == spark.read.parquet(f"{sf001}/loan_export.parquet").count()


def test_streams_read_csv_exports(spark, sf001, scratch):
    from lendlake.sources.csv import write_csv

    folder = os.path.join(tempfile.mkdtemp(dir=scratch, prefix="csv-arrivals-"), "lines")
    write_csv(spark.read.parquet(f"{sf001}/loan_export.parquet").repartition(3), folder, quote_all=True)
    source = jobs.StreamSource(folder, pattern="*.csv", file_format="csv")
    base = tempfile.mkdtemp(dir=scratch)
    out = jobs.loans_enriched_stream(spark, source, base=base, max_files_per_trigger=1)
    assert_same(out, keyed.LOANS_ENRICHED_SQL, sf001)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_file_and_folder_exports_read_alike_and_afresh_when_replaced(spark, sf001, scratch, scheme):
    lines = spark.read.parquet(f"{sf001}/loan_export.parquet")
    folder = tempfile.mkdtemp(dir=scratch, prefix="replaced-")
    shutil.copy(f"{sf001}/loan_export.parquet", folder)
    assert jobs.load_metrics_stream_job(spark, scheme + folder).first().rows_loaded == lines.count()
    os.remove(f"{folder}/loan_export.parquet")
    for n in (700, 300):
        lines.limit(n).repartition(2).write.mode("overwrite").parquet(f"{folder}/loan_export.parquet")
        assert jobs.load_metrics_stream_job(spark, scheme + folder).first().rows_loaded == n
    with pytest.raises(FileNotFoundError):
        jobs.export_source(spark, scheme + folder, "no_such_export")


def test_empty_export_has_zero_load_counts(spark, sf001, scratch):
    folder = tempfile.mkdtemp(dir=scratch, prefix="empty-")
    spark.read.parquet(f"{sf001}/loan_export.parquet").limit(0).write.parquet(f"{folder}/loan_export.parquet")
    assert [tuple(r) for r in jobs.load_metrics_stream_job(spark, folder).collect()] == [("loan_export", 0, 6, 0, 0)]


def test_row_streams_fill_their_own_tables(spark, sf001, scratch):
    source = jobs.export_source(spark, sf001)
    for _ in range(2):  # the same source with another base has a table of its own
        base = tempfile.mkdtemp(dir=scratch)
        out = jobs.loans_enriched_stream(spark, source, base=base)
        table = jobs.stream_table("loans_enriched", jobs.stream_dir(spark, "loans_enriched", source, base, out.schema))
        assert rows_of(spark.table(table)) == rows_of(out)


def test_half_written_batches_do_not_stop_a_running_aggregate(spark, sf001, scratch, loan_parts):
    """A stopped run leaves folders without a success mark; the next one goes on beside them."""
    source, base = new_source(scratch), tempfile.mkdtemp(dir=scratch)
    feed(loan_parts[:3], source.folder)
    jobs.duplicate_loan_ids_stream(spark, source, base=base)
    (home,) = os.scandir(os.path.join(base, "duplicate_loan_ids"))
    for kind in ("snapshots", "changelog"):
        os.makedirs(os.path.join(home.path, kind, "batch_id=1", "attempt-0", "_temporary"))
    feed(loan_parts[3:], source.folder)
    assert_same(jobs.duplicate_loan_ids_stream(spark, source, base=base), jobs.DUPLICATE_LOAN_IDS_STREAM_SQL, sf001)


def test_folded_changelog_reads_only_newer_batches(spark, sf001, scratch, loan_parts):
    source, base = new_source(scratch), tempfile.mkdtemp(dir=scratch)
    feed(loan_parts[:3], source.folder)
    jobs.duplicate_loan_ids_stream(spark, source, base=base, max_files_per_trigger=1)
    feed(loan_parts[3:], source.folder)
    dups = jobs.duplicate_loan_ids_stream(spark, source, base=base)
    assert all("/snapshots/batch_id=3/" in f for f in dups.inputFiles())
    assert_same(dups, jobs.DUPLICATE_LOAN_IDS_STREAM_SQL, sf001)
