"""Reports and checks on small made-up exports, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lendlake.plans import keyed, reconciliation, reports, validation

LINES = "id string, books string, book_checkout string, book_returned string, days_allowed_to_borrow string, customer_id string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [
            ("1", "Emma", '"01/02/2023"', "20/02/2023", "2 weeks", "7"),
            ("2", "Emma ", '" 05/02/2023"', "06/02/2023", "2 weeks", "7.0"),
            ("3", "\tEmma", '"32/02/2023"', None, "1 week", "8"),
            ("4", "Ulysses", '"03/03/2023"', "01/03/2023", "10 days", None),
            ("5", None, '"06/02/2023"', None, "N/A", "9"),
            (None, "Dune", '"01/01/2023"', None, "1 week", "7"),
        ],
        LINES,
    )


@pytest.fixture(scope="module")
def enriched(lines):
    return keyed.enrich_loans(keyed.type_loans(keyed.load_clean_loans(lines).table))


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(7, "Ann"), (7, "Anne"), (9, None), (5, "Cy"), (5, "Cy")], "customer_pk long, customer_name string")


def test_invalid_id_texts(spark):
    loans = spark.createDataFrame([("12.5", " 12"), ("12", "7.0"), ("12.5", "NaN"), ("99999999999999999999", None)], "id string, customer_id string")
    table = validation.invalid_id_table({"loans": (loans, ["id", "customer_id"])})
    assert found(table) == [("loans", "customer_id", " 12", 1), ("loans", "id", "12.5", 2), ("loans", "id", "99999999999999999999", 1)]


def test_checkout_texts(lines):
    parsed = {r[0]: tuple(r)[1:3] for r in validation.checkout_text_parse(lines).collect()}
    assert parsed['"01/02/2023"'] == (day("2023-02-01"), day("2023-02-01"))
    assert parsed['" 05/02/2023"'] == (day("2023-02-05"), None)
    assert parsed['"32/02/2023"'] == (None, None)
    assert [r[0] for r in validation.invalid_checkouts(keyed.load_clean_loans(lines).table).collect()] == ["3"]


def test_loans_without_a_customer(enriched, customers):
    assert sorted(r.book_pk for r in validation.orphans(enriched, customers).collect()) == [3, 4]


def test_flags_per_customer(enriched, customers):
    got = sorted(tuple(r) for r in validation.flag_counts_per_customer(enriched, customers).collect())
    assert got == [(7, "Ann", 2, 1, 0), (7, "Anne", 2, 1, 0)]


def test_cards_listed_more_than_once(enriched, customers):
    assert found(reconciliation.key_fanout(customers, enriched)) == [(5, 2, 1, 0, 0), (7, 2, 2, 2, 2)]


def test_monthly_activity(enriched):
    assert found(reports.monthly_activity(enriched)) == [(day("2023-02-01"), 3, 1, 0, 1), (day("2023-03-01"), 1, 0, 1, 0)]


def test_books_on_loan_per_day(enriched):
    assert sorted(map(tuple, reports.on_loan_per_day(enriched).collect())) == [
        (day("2023-02-01"), 1, 0, 1),
        (day("2023-02-05"), 1, 0, 2),
        (day("2023-02-06"), 1, 1, 2),
        (day("2023-02-20"), 0, 1, 1),
    ]


def test_title_demand(enriched):
    assert found(reports.title_demand(enriched)) == [("Emma", 3, 2, 1), ("Ulysses", 1, 0, 0)]


@pytest.fixture(scope="module")
def weekly(spark):
    received = {1: day("2023-02-10"), 2: day("2023-03-20"), 3: day("2023-03-01")}
    rows = [
        (1, "1", "Emma", "01/02/2023", None, "2 weeks", "7"),
        (3, "1.0", "Emma", "01/02/2023", None, "2 weeks", "9"),
        (3, "1.0", "Emma", "01/02/2023", None, "2 weeks", "9"),
        (2, "1", "Emma", "01/02/2023", "15/02/2023", "2 weeks", "7"),
        (2, "2", "Dune", "01/03/2023", None, "1 week", "7"),
        (2, "2", "Dune II", "01/03/2023", "someday", "1 week", "7"),
        (2, "NaN", "Blank", "17/02/2023", None, "1 week", "7"),
    ]
    return spark.createDataFrame([(r[0], received[r[0]], *r[1:]) for r in rows], "export_batch long, received_on date, " + LINES)
