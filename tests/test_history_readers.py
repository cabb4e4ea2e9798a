"""Loan history, durations, overlaps and readers: against DuckDB statements and plain versions on small rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from frame_checks import assert_same, data_dir, rows_of

from lendlake.plans import history, keyed, readers, storage

JOBS = {
    "loan_history": (history.loan_history_job, history.LOAN_HISTORY_SQL),
    "share_returned_by_day": (history.share_returned_by_day_job, history.SHARE_RETURNED_BY_DAY_SQL),
    "overlapping_loans": (history.overlapping_loans_job, history.OVERLAPPING_LOANS_SQL),
    "titles_borrowed_together": (readers.titles_borrowed_together_job, readers.TITLES_BORROWED_TOGETHER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_duckdb_statement(spark, name, folder):
    job, sql = JOBS[name]
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_quantiles_hold_the_promised_error_and_merge(spark, sf001):
    got = history.loan_duration_quantiles_job(spark, sf001).collect()
    kept = defaultdict(list)
    loans = keyed.enriched_loans(spark, sf001).where("book_name IS NOT NULL AND borrow_duration >= 0")
    for r in loans.collect():
        title = r.book_name.strip()
        for month in (r.book_checkout_date.replace(day=1), None):
            kept[title, month].append(r.borrow_duration)
    assert {(r.title, r.month): r.loans for r in got} == {k: len(v) for k, v in kept.items()}
    for r in got:
        days = kept[r.title, r.month]
        for value, share in ((r.median_days, 0.5), (r.p90_days, 0.9)):
            assert value in days
            assert sum(d < value for d in days) <= (share + 0.01) * len(days)
            assert sum(d <= value for d in days) >= (share - 0.01) * len(days)


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(rows):
    names = defaultdict(set)
    for card, name in rows:
        if name and name.split():
            names[" ".join(name.lower().split())].add(card)
    group = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if group[b] < group[a] and one_error(a, b):
                    group[a], changed = group[b], True
    cards = defaultdict(set)
    for n, found in names.items():
        cards[group[n]] |= found
    return Counter((group[n], n, card, len(cards[group[n]])) for n, found in names.items() for card in found if len(cards[group[n]]) > 1)


def test_cards_of_names_with_typing_errors(spark, sf001):
    # Names made up for the test.
    rows = [
        (1, "Anna Berg"), (2, "ana  BERG "), (3, "Anna Breg"), (4, "Anna Bergs"), (5, "Hanna Bergs"), (6, "Hanna Borgs"), (6, "Zoë"),
        (7, "Zoe"), (8, "Zo"), (9, "A"), (10, "b"), (11, None), (12, " \t"), (13, "Otto"), (13, "Oto"), (1, "Anna Berg"), (14, "漢字"), (15, "字漢"),
    ]
    frame = spark.createDataFrame(rows, "customer_pk long, customer_name string")
    assert rows_of(readers.same_person_cards(frame)) == plain_groups(rows)
    customers = keyed.typed_customers(spark, sf001)
    assert rows_of(readers.same_person_cards(customers)) == plain_groups([tuple(r) for r in customers.collect()])
    assert readers.same_person_cards(frame.limit(0)).count() == 0


def test_old_versions_are_cleared_and_tables_stay_whole(spark, sf001):
    got = {r.table_name: tuple(r)[1:] for r in storage.clear_old_table_versions_job(spark, sf001).collect()}
    detail, summary = keyed.books_with_customers_job(spark, sf001).count(), keyed.books_per_customer(spark, sf001).count()
    assert got == {"books_with_customers": (3, 2, detail), "books_per_customer": (3, 2, summary)}


def test_only_loans_of_repeated_ids_are_searched_for_overlaps(spark):
    """A loan whose book id is on no other line overlaps nothing, and must not be sent to every month it was out."""
    loans = spark.range(500).selectExpr(
        "CASE WHEN id < 3 THEN 1 ELSE id END AS book_pk", "'A Title' AS book_name", "date_add(DATE '2024-01-01', CAST(id AS int)) AS book_checkout_date",
        "CAST(NULL AS date) AS book_returned_date", "'1 week' AS maximum_days_to_borrow", "id AS book_customer_fk", "false AS returned_before_checkout",
    )
    pairs = history.overlapping_loans(loans)
    assert sorted((r.first_customer_fk, r.second_customer_fk) for r in pairs.collect()) == [(0, 1), (0, 2), (1, 2)]
    assert spark.read.parquet(*pairs.inputFiles()).count() == 3
