"""Run a library job over CSV export folders.

    python -m lendlake keyed    LOANS_CSV CUSTOMERS_CSV [--threshold 2] [--raise-on-period]
    python -m lendlake strict   LOANS_CSV CUSTOMERS_CSV [--preview 10] [--jdbc-url URL --table NAME]
    python -m lendlake audited  LOANS_CSV CUSTOMERS_CSV --output DIR [--sql | --csv]

On a cluster, ship the package with ``spark-submit --py-files lendlake.zip
lendlake/__main__.py keyed ...``.  The keyed job replaces
the tables books_with_customers and books_per_customer; the strict job writes
library_records to a database when a JDBC URL is given (user and password come
from the LENDLAKE_JDBC_USER and LENDLAKE_JDBC_PASSWORD environment variables);
the audited job saves the joined detail and writes its audit log under
``--output``.  Failures exit with an error.
"""

from __future__ import annotations

import argparse
import os
import posixpath

from lendlake.plans import audited, keyed, strict
from lendlake.session import build_session
from lendlake.sources.csv import csv_scan


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lendlake", description="Clean, join and summarise library loan exports.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("keyed", "summary", "strict", "audited"):
        job = jobs.add_parser(name)
        job.add_argument("loans", help="folder or file of the loans CSV export")
        job.add_argument("customers", help="folder or file of the customers CSV export")
    jobs.choices["keyed"].add_argument("--threshold", type=int, default=keyed.FREQUENT_THRESHOLD)
    jobs.choices["strict"].add_argument("--preview", type=int, default=0, help="show the first N records")
    jobs.choices["strict"].add_argument("--jdbc-url", help="database to replace the records table in")
    jobs.choices["strict"].add_argument("--table", default=strict.RECORDS_TABLE)
    for name in ("keyed", "audited"):
        jobs.choices[name].add_argument(
            "--raise-on-period", action="store_true", help="stop if a loan period cannot be read, before anything is saved"
        )
    jobs.choices["summary"].add_argument("--output", required=True, help="folder for the CSV copy of the summary")
    jobs.choices["audited"].add_argument("--output", required=True, help="folder for the CSV copy and the audit log")
    for name in ("summary", "audited"):
        sinks = jobs.choices[name].add_mutually_exclusive_group()
        sinks.add_argument("--sql", action="store_true", help="save to the catalog table only")
        sinks.add_argument("--csv", action="store_true", help="save to CSV only")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session()
    loans = csv_scan(spark, args.loans, mode="FAILFAST")
    customers = csv_scan(spark, args.customers, mode="FAILFAST")
    on_period_error = "raise" if getattr(args, "raise_on_period", False) else "null"
    if args.job == "keyed":
        run = keyed.run_keyed_job(loans, customers, threshold=args.threshold, on_period_error=on_period_error)
        print(f"{run.frequent_count} customers with more than {args.threshold} loans")
    elif args.job == "summary":
        summary = keyed.customer_summary_export_from_csv(spark, args.loans, args.customers, args.output, args.sql, args.csv)
        print(f"{summary.count()} customers with loans")
    elif args.job == "strict":
        jdbc = None
        if args.jdbc_url:
            props = {"user": os.environ.get("LENDLAKE_JDBC_USER", ""), "password": os.environ.get("LENDLAKE_JDBC_PASSWORD", "")}
            jdbc = {"url": args.jdbc_url, "properties": props}
        _, shown = strict.run_strict_job(loans, customers, preview=args.preview or None, jdbc=jdbc, table_name=args.table)
        if shown is not None:
            shown.show(truncate=False)
    else:
        loan_name = posixpath.basename(args.loans.rstrip("/"))
        customer_name = posixpath.basename(args.customers.rstrip("/"))
        run = audited.run_audited_job(
            loans, customers, args.output, loan_name, customer_name, to_sql=args.sql, to_csv=args.csv, on_period_error=on_period_error
        )
        run.log.orderBy("step").show(truncate=False)


if __name__ == "__main__":
    main()
