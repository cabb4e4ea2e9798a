"""The command-line entry runs the jobs over CSV export folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from lendlake.__main__ import main, parse_args
from lendlake.sources.csv import newest_copy, read_csv_copy, write_csv

from frame_checks import rows_of


def write_exports(spark, sf001: str, scratch: str) -> tuple[str, str]:
    folder = tempfile.mkdtemp(dir=scratch, prefix="cli-")
    paths = []
    for name in ("loan_export", "customer_export"):
        path = os.path.join(folder, name)
        write_csv(spark.read.parquet(f"{sf001}/{name}.parquet"), path, quote_all=True)
        paths.append(path)
    return paths[0], paths[1]


def test_parse_args_defaults():
    args = parse_args(["audited", "l", "c", "--output", "out", "--csv"])
    assert (args.job, args.loans, args.customers, args.output, args.csv, args.sql) == ("audited", "l", "c", "out", True, False)


def test_keyed_and_audited_commands(spark, sf001, scratch):
    from lendlake.plans import keyed

    loans, customers = write_exports(spark, sf001, scratch)
    main(["keyed", loans, customers])
    assert rows_of(spark.table("books_per_customer")) == rows_of(keyed.books_per_customer(spark, sf001))
    out = tempfile.mkdtemp(dir=scratch, prefix="cli-audit-")
    main(["audited", loans, customers, "--output", out, "--csv"])
    main(["audited", loans, customers, "--output", out, "--csv"])
    log = spark.read.option("header", True).csv(newest_copy(spark, os.path.join(out, "audit_log")))
    assert log.count() == 11
    assert log.where("step = '1'").collect()[0].action == "loan_export loaded rows"
    main(["summary", loans, customers, "--output", os.path.join(out, "summary"), "--csv"])
    copy = read_csv_copy(spark, os.path.join(out, "summary"), keyed.SUMMARY_SCHEMA)
    assert rows_of(copy) == rows_of(keyed.books_per_customer(spark, sf001))


def test_strict_command_on_headers_as_exported(spark, scratch, capsys):
    """Made-up exports with spaced headers, a blank line and an unknown card."""
    folder = tempfile.mkdtemp(dir=scratch, prefix="cli-strict-")
    loans = 'Id,Books,Book checkout,Book Returned,Days allowed to borrow,Customer ID\n1,Emma,"""01/02/2023""",20/02/2023,2 weeks,7\n,,,,,\n2,Ulysses,"""03/02/2023""",05/02/2023,2 weeks,8\n'
    for name, text in (("loans.csv", loans), ("customers.csv", "Customer ID,Customer Name\n7,Ann\n,\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    main(["strict", os.path.join(folder, "loans.csv"), os.path.join(folder, "customers.csv"), "--preview", "5"])
    shown = capsys.readouterr().out
    assert "|Book checkout|" in shown and "|Unknown Customer|" in shown and "|Ann" in shown


def test_raise_mode_stops_before_anything_is_saved(spark, scratch):
    """Made-up loan with a period written in words."""
    from lendlake.plans import keyed

    loans = spark.createDataFrame([("1", "Emma", "01/02/2023", None, "two weeks", "7")], "id string, books string, book_checkout string, book_returned string, days_allowed_to_borrow string, customer_id string")
    customers = spark.createDataFrame([("7", "Ann")], "customer_id string, customer_name string")
    run = keyed.run_keyed_job(loans, customers, "period_detail", "period_summary")
    assert run.detail.first().max_borrow_days is None
    with pytest.raises(Exception, match="two"):
        keyed.run_keyed_job(loans, customers, "raised_detail", "raised_summary", on_period_error="raise")
    assert not spark.catalog.tableExists("raised_detail")
