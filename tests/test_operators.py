"""DataFrame operators on hand-built frames: headers, keys, duplicates, joins, counts, audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendlake.operators import audit, cleaning, joins, quality
from lendlake.plans import keyed, reconciliation

from frame_checks import plan_text

# Names, titles, card numbers and dates in these tests are made up for the tests.


def test_normalize_headers_like_the_keyed_load(spark):
    df = spark.createDataFrame([(1, "a", 2)], ["  ID ", " Book  Title", "Customer ID"])
    assert cleaning.normalize_headers(df).columns == ["id", "book__title", "customer_id"]


def test_normalize_headers_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["A B", "a_b"])
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_headers(df)


def test_load_clean_drops_only_missing_keys_and_reports_duplicates(spark):
    rows = [("1", "x"), ("1.0", "y"), ("1", "z"), ("2", "w"), (None, "v"), ("NaN", "u"), ("", "t")]
    raw = spark.createDataFrame(rows, [" ID ", "Book Title"])
    load = keyed.load_clean(raw, "id", keyed.integer_key("id"))
    assert load.table.columns == ["id", "book_title"]
    assert sorted(r.book_title for r in load.table.collect()) == ["w", "x", "y", "z"]
    assert sorted(r.book_title for r in load.duplicates.collect()) == ["x", "y", "z"]


def test_duplicate_key_count_counts_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    row = quality.duplicate_key_count(df.where("k is not null"), F.col("k"), "t").collect()[0]
    assert (row.surplus_rows, row.has_duplicates) == (2, True)


def test_counts_on_empty_input_are_zero_not_null(spark):
    empty = spark.createDataFrame([], "id string, book_checkout string")
    assert quality.duplicate_key_count(empty, F.col("id"), "t").collect()[0][1:] == (0, False)
    assert quality.quote_count(empty, "book_checkout").collect()[0].quotes_removed == 0
    m = quality.load_metrics(empty, "id", "t").collect()[0]
    assert (m.rows_loaded, m.columns_renamed, m.rows_removed, m.rows_kept) == (0, 2, 0, 0)
    flags = spark.createDataFrame([], "f boolean")
    assert quality.flagged_count(flags, "f").collect()[0].flagged_rows == 0


def test_drop_incomplete_rows_default_and_subset(spark):
    df = spark.createDataFrame([("1", "a"), ("2", None), ("NaN", "c"), ("4", "N/A")], "id string, name string")
    assert cleaning.drop_incomplete_rows(df).count() == 1
    assert sorted(r.id for r in cleaning.drop_incomplete_rows(df, ["id"]).collect()) == ["1", "2", "4"]


def test_missing_columns_lists_names_in_order(spark):
    df = spark.createDataFrame([("1", None, "NaN"), ("2", "b", "c")], "a string, b string, c string")
    got = [r.m for r in df.select(cleaning.missing_columns(df).alias("m")).collect()]
    assert got == [["b", "c"], []]


def test_missing_value_counts(spark):
    df = spark.createDataFrame([("x", 1.0), (None, float("nan")), ("NaN", None)], "t string, d double")
    got = {r.column_name: r for r in quality.missing_value_counts(df, "tab").collect()}
    assert (got["t"].rows, got["t"].missing_rows, got["t"].null_rows, got["t"].token_rows) == (3, 2, 1, 1)
    assert (got["d"].missing_rows, got["d"].null_rows, got["d"].token_rows) == (2, 1, 1)


def test_left_join_fk_multiplies_on_repeated_cards_and_drops_the_key(spark):
    loans = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None)], "book_pk long, book_customer_fk long")
    customers = spark.createDataFrame([(10, "Ann"), (10, "Ann B"), (11, "Bo")], "customer_pk long, customer_name string")
    out = joins.left_join_fk(loans, customers, "book_customer_fk", "customer_pk")
    assert out.columns == ["book_pk", "customer_pk", "customer_name"]
    rows = sorted(out.collect(), key=lambda r: (r.book_pk, r.customer_name or ""))
    assert [(r.book_pk, r.customer_pk) for r in rows] == [(1, 10), (1, 10), (2, 10), (2, 10), (3, None), (4, None)]


def test_left_join_default_keeps_key_in_place_and_fills(spark):
    loans = spark.createDataFrame([(1, 10, "x"), (2, 99, "y")], "id long, `Customer ID` long, b string")
    customers = spark.createDataFrame([(10, "Ann")], "`Customer ID` long, `Customer Name` string")
    out = joins.left_join_default(loans, customers, "Customer ID", {"Customer Name": "Unknown Customer"})
    assert out.columns == ["id", "Customer ID", "b", "Customer Name"]
    assert sorted((r[0], r[1], r[3]) for r in out.collect()) == [(1, 10, "Ann"), (2, 99, "Unknown Customer")]


def test_summary_aggregates_before_joining_and_matches_the_detail(spark):
    d = dt.date
    loans = spark.createDataFrame(
        [
            (1, d(2020, 1, 1), d(2020, 1, 9), 10),
            (2, None, None, 10),
            (3, d(2019, 5, 1), None, 10),
            (4, d(2021, 1, 1), d(2021, 2, 1), 11),
            (5, d(2021, 1, 1), d(2021, 2, 1), 12),
            (6, d(2021, 1, 1), d(2021, 2, 1), None),
        ],
        "book_pk long, book_checkout_date date, book_returned_date date, book_customer_fk long",
    )
    customers = spark.createDataFrame(
        [(10, "Ann"), (10, "ann"), (11, None), (13, "Cy")], "customer_pk long, customer_name string"
    )
    fast = keyed.summarise_per_customer(loans, customers)
    slow = keyed.summarise_detail(keyed.join_customers(loans, customers))
    assert sorted(fast.collect()) == sorted(slow.collect())
    assert sorted((r.customer_name, r.total_books_borrowed) for r in fast.collect()) == [("Ann", 3), ("ann", 3)]
    plan = plan_text(fast)
    assert plan.index("HashAggregate") < plan.rindex("Join")


def test_audit_entries_from_one_metrics_row(spark):
    metrics = spark.createDataFrame([(5, None)], "a long, b long")
    entries = [audit.AuditEntry(1, "f", "first", "a"), audit.AuditEntry(2, "g", "second", "b")]
    log = audit.audit_log([audit.audit_entries(metrics, entries), audit.literal_entries(spark, [(3, "h", "saved", 7)])])
    assert sorted(tuple(r) for r in log.collect()) == [(1, "f", "first", 5), (2, "g", "second", 0), (3, "h", "saved", 7)]


def test_preview_rows_uses_a_total_order(spark):
    df = spark.createDataFrame([(3, "c"), (1, "b"), (1, "a"), (2, "z")], "k long, v string")
    assert [tuple(r) for r in cleaning.preview_rows(df, 3).collect()] == [(1, "a"), (1, "b"), (2, "z")]


def test_approx_distinct_keys_is_close_and_capped(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7000).alias("k"))
    row = quality.approx_distinct_keys(df, F.col("k"), "t").collect()[0]
    assert row.rows_kept == 20000
    assert abs(row.distinct_keys_estimate - 7000) <= 0.02 * 7000


def test_detail_counts_equal_counting_the_joined_rows(spark):
    loans = spark.createDataFrame(
        [(1, 10), (2, 10), (3, 11), (4, 12), (5, None), (6, 13)], "book_pk long, book_customer_fk long"
    ).withColumns({"book_checkout_date": F.lit(None).cast("date"), "book_returned_date": F.lit(None).cast("date")})
    customers = spark.createDataFrame(
        [(10, "Ann"), (10, None), (10, "Ann"), (11, None), (13, "Cy"), (None, "Nobody")], "customer_pk long, customer_name string"
    )
    detail = keyed.join_customers(loans, customers)
    got = reconciliation.detail_counts(detail).first()
    assert got.joined_rows == detail.count() == 10
    assert got.unmatched_rows == detail.where("customer_pk is null").count() == 2
    assert got.unnamed_rows == detail.where("customer_pk is not null and customer_name is null").count() == 3
    assert got.summarised_rows == detail.where("customer_pk is not null and customer_name is not null").count() == 5
    summary = keyed.summarise_per_customer(loans, customers)
    damaged = summary.where("customer_name <> 'Cy'")
    counts = reconciliation.detail_counts(detail)
    assert [reconciliation.summary_balance(counts, s).first().consistent for s in (summary, damaged)] == [True, False]


def test_project_columns_renames_computes_adds_and_drops(spark):
    df = spark.createDataFrame([(1, "a", "x")], "k long, v string, w string")
    out = cleaning.project_columns(df, {"key": "k", "twice": F.col("k") * 2, "v": "v"}, {"allowed": 14}, drop=["v"])
    assert out.columns == ["key", "twice", "allowed"]
    assert tuple(out.collect()[0]) == (1, 2, 14)


def test_strict_loans_drop_before_parsing_and_fix_the_allowance(spark):
    from lendlake.plans import strict

    cols = "id string, books string, book_checkout string, book_returned string, days_allowed_to_borrow string, customer_id string"
    raw = spark.createDataFrame(
        [
            ("1", "A", '"32/01/2020"', "01/02/2020", "2 weeks", "7"),
            ("2", "B", '"01/01/2020"', "20/01/2020", "1 month", "7.0"),
            ("3", "C", '"01/01/2020"', "02/01/2020", None, "7"),
            ("4", "D", '" 01/01/2020"', "02/01/2020", "2 weeks", "8"),
            ("5.7", "E", '"05/01/2020"', "01/01/2020", "2 weeks", "9"),
        ],
        cols,
    )
    rows = {r.id: r for r in strict.strict_loans(raw).collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    assert rows[1]["book_checkout"] is None and rows[1]["Overdue"] == "No" and rows[1]["Date error"] is False
    assert rows[2]["days_allowed_to_borrow"] == 14 and rows[2]["Overdue"] == "Yes" and rows[2]["customer_id"] == 7
    assert rows[4]["book_checkout"] is None
    assert rows[5]["Date error"] is True and rows[5]["Loan duration (days)"] == -4
    customers = spark.createDataFrame([("7", "Ann")], "customer_id string, customer_name string")
    records = strict.library_records(strict.strict_loans(raw), strict.strict_customers(customers))
    assert records.columns[-1] == "customer_name" and records.columns[5] == "customer_id"
    named = {r.id: r.customer_name for r in records.collect()}
    assert named == {1: "Ann", 2: "Ann", 4: "Unknown Customer", 5: "Unknown Customer"}


def test_name_variants_ignore_case_and_spaces_only(spark):
    from lendlake.plans import reports

    customers = spark.createDataFrame(
        [(1, "Ann Lee"), (2, "ann  lee "), (2, "Ann Lee"), (3, "Bo"), (4, "\tDee\u00a0"), (4, "Dee"), (5, None), (6, "Cy")],
        "customer_pk long, customer_name string",
    )
    got = {r.comparable_name: (r.spellings, r.cards, r.listings) for r in reports.name_variants(customers).collect()}
    assert got == {"ann lee": (2, 2, 3), "dee": (2, 1, 2)}


def test_joins_divide_the_loans_of_one_card_and_those_without_a_card(spark):
    """One card has half of the loans and a third have none; each must reach many tasks, and every pair must come out once."""
    loans = spark.range(6000).selectExpr("id AS book_pk", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 != 0 THEN NULL ELSE id END AS card")
    customers = spark.createDataFrame([(7, "A"), (7, "B"), (9, "C"), (None, "D")], "customer_pk long, customer_name string")
    left, right, same = joins.spread(loans, customers, "card", "customer_pk")
    largest = left.groupBy("card", joins.PART).count().agg(F.max("count")).first()[0]
    assert largest < 6000 / 2 / joins.PARTS * 2
    out = joins.left_join_fk(loans, customers, "card", "customer_pk").groupBy("customer_name").count().collect()
    assert {r.customer_name: r["count"] for r in out} == {"A": 3000, "B": 3000, "C": 1, None: 2999}
    assert left.join(right, same, "left_anti").count() == 2999
    assert joins.left_join_fk(loans, customers, "card", "customer_pk", frequent=[]).count() == 9000
