"""Loans over time: the register as it stood on any past day, and how soon books come back."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import strip_whitespace
from lendlake.operators.cleaning import drop_null_keys, null_missing_values
from lendlake.operators.joins import spread
from lendlake.plans import duckdb_sql as q
from lendlake.plans import keyed
from lendlake.plans.arrivals import _REGISTER, ARRIVALS, current_register
from lendlake.plans.strict import LOAN_COLUMNS
from lendlake.sources.tables import read_export, save_table, work_dir

HISTORY_TABLE = "loan_history"
DURATIONS_TABLE = "loan_durations_per_month"
SKETCH_SIZE = 800  # rank errors stay well below 1 %


def loan_history(arrivals: DataFrame) -> DataFrame:
    """Every line that was ever the current one of its loan, with its first day as such and the first day after.

    A line is current from its receipt until a newer export brings its loan;
    ``valid_to`` is null while none has.  Lines received later than that never
    were current.  Equal lines of one export share a row, from the first
    receipt on.  A loan's exports are reduced to one row each before they are
    put in order, so a loan number used by very many lines needs no more room
    than there are exports.
    """
    lines = null_missing_values(drop_null_keys(arrivals, "id"), LOAN_COLUMNS).withColumn("loan", keyed.integer_key("id"))
    received = lines.groupBy("loan", "export_batch").agg(F.min("received_on").alias("received_on"))
    newer = Window.partitionBy("loan").orderBy(F.desc("export_batch")).rowsBetween(Window.unboundedPreceding, -1)
    ends = received.select("loan", "export_batch", F.min("received_on").over(newer).alias("valid_to"))
    starts = lines.groupBy("loan", "export_batch", *LOAN_COLUMNS).agg(F.min("received_on").alias("valid_from"))
    held = starts.join(ends, ["loan", "export_batch"]).where("valid_to IS NULL OR valid_from < valid_to")
    return held.select("export_batch", *LOAN_COLUMNS, "valid_from", "valid_to")


def register_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The current lines of all loans as they stood at the end of ``day``, from ``loan_history`` rows."""
    then = F.lit(day)
    current = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    return current.select("export_batch", *LOAN_COLUMNS)


def share_returned(register: DataFrame, day: dt.date | None) -> DataFrame:
    """Share of books back after n days, by the product-limit estimator: loans still out on ``day`` count while they last.

    One row per number of days after which a loan came back: ``days``,
    ``at_risk`` (loans that lasted at least as long), ``returned`` and
    ``share_returned``.  Left out are loans without a checkout date, with an
    unreadable return date, or with negative days.  Loans are counted per
    number of days first; the running figures go over those few rows.
    """
    still_out = register.where("book_returned IS NULL")
    sent_back = register.where("book_returned IS NOT NULL")
    timed = keyed.type_loans(still_out).select("book_checkout_date", F.lit(day).cast("date").alias("end"), F.lit(False).alias("back"))
    timed = timed.union(keyed.type_loans(sent_back).select("book_checkout_date", "book_returned_date", F.lit(True)))
    per_day = (
        timed.select(F.datediff("end", "book_checkout_date").cast("long").alias("days"), "back")
        .where("days >= 0")
        .groupBy("days")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("back").alias("returned"))
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("loans").over(longer)).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return at_risk.select("days", "at_risk", "returned", (1 - left).alias("share_returned"))


def duration_summaries(enriched: DataFrame) -> DataFrame:
    """One summary of loan durations per title and month of checkout: ``loans`` and a quantile ``sketch``.

    Summaries of further months can be appended; no loan is read again.
    """
    kept = enriched.where("book_name IS NOT NULL AND borrow_duration >= 0")
    groups = kept.groupBy(strip_whitespace("book_name").alias("title"), F.trunc("book_checkout_date", "month").alias("month"))
    return groups.agg(F.count(F.lit(1)).alias("loans"), F.kll_sketch_agg_bigint("borrow_duration", SKETCH_SIZE).alias("sketch"))


def duration_quantiles(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Median and 90 % quantile of each title's loan durations, per month and (null month) over all months given.

    ``first`` and ``last`` limit the months.  Only ``duration_summaries`` are
    read, and merged for the rows over all months.
    """
    if first:
        summaries = summaries.where(F.col("month") >= F.lit(first))
    if last:
        summaries = summaries.where(F.col("month") <= F.lit(last))
    overall = summaries.groupBy("title").agg(F.sum("loans").alias("loans"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    both = summaries.select("title", "month", "loans", "sketch").unionByName(overall, allowMissingColumns=True)
    median, p90 = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(n) for share, n in ((0.5, "median_days"), (0.9, "p90_days")))
    return both.select("title", "month", "loans", median, p90)


def overlapping_loans(enriched: DataFrame) -> DataFrame:
    """Pairs of loans of one book id that were out at the same time, which one book cannot be.

    Exact repeats count once; loans without a checkout date or returned before
    it are left out.  The second loan of a pair starts while the first is out,
    so each loan is sent only to the months in its time in which that book was
    lent: nearly every meeting there is an overlap, and books that were lent
    very often are divided by month.  Only the loans of book ids on more than
    one line can overlap; they are saved in the work folder first, so that the
    export is typed and sent around once.
    """
    spark = enriched.sparkSession
    forever = F.to_date(F.lit("9999-12-31"))
    timely = enriched.where("book_pk IS NOT NULL AND book_checkout_date IS NOT NULL AND NOT returned_before_checkout").select(
        "book_pk", "book_name", "book_checkout_date", "book_returned_date", "maximum_days_to_borrow", "book_customer_fk"
    )
    again = timely.groupBy(F.col("book_pk").alias("lent_again")).agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    left, right, same_book = spread(timely, again, "book_pk", "lent_again")
    folder = posixpath.join(work_dir(spark), "overlapping_loans", uuid.uuid4().hex)
    left.join(right, same_book, "left_semi").select(timely.columns).distinct().write.parquet(folder)
    loans = spark.read.schema(timely.schema).parquet(folder)
    rest = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("book_name", "maximum_days_to_borrow")]
    known = [F.col(c).isNotNull() for c in ("book_name", "maximum_days_to_borrow")]
    order = F.struct(
        "book_checkout_date", F.col("book_returned_date").isNull(), F.coalesce("book_returned_date", forever),
        F.col("book_customer_fk").isNull(), F.coalesce("book_customer_fk", F.lit(0)), *rest, *known,
    )
    timed = loans.select(
        "book_pk", F.col("book_checkout_date").alias("checkout"), F.col("book_returned_date").alias("returned"), F.col("book_customer_fk").alias("customer"),
        order.alias("place"), F.trunc("book_checkout_date", "month").alias("month"),
    )
    months = timed.select("book_pk", "month").distinct()
    first = timed.drop("month").join(months, "book_pk").where(
        (F.col("month") >= F.trunc("checkout", "month")) & (F.col("returned").isNull() | (F.col("month") <= F.col("returned")))
    )
    a, b = first.alias("a"), timed.alias("b")
    both_out = (F.col("a.returned").isNull() | (F.col("b.checkout") < F.col("a.returned"))) & (
        F.col("b.returned").isNull() | (F.col("a.checkout") < F.col("b.returned"))
    )
    same = (F.col("a.book_pk") == F.col("b.book_pk")) & (F.col("a.month") == F.col("b.month"))
    pairs = a.join(b, same & (F.col("a.place") < F.col("b.place")) & both_out)
    named = [F.col(f"{side}.{c}").alias(f"{name}_{as_}") for side, name in (("a", "first"), ("b", "second")) for c, as_ in (("checkout", "checkout_date"), ("returned", "returned_date"), ("customer", "customer_fk"))]
    days = F.datediff(F.least("a.returned", "b.returned"), "b.checkout").cast("long")
    return pairs.select("a.book_pk", *named, days.alias("overlap_days"))


# ---------------------------------------------------------------- jobs over a folder of exports


def loan_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all loans, saved as a table; ``register_on`` gives any day from it."""
    return save_table(loan_history(read_export(spark, data_dir, ARRIVALS)), HISTORY_TABLE).frame


def share_returned_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of books back after n days, to set loan periods and decide when a book counts as lost."""
    arrivals = read_export(spark, data_dir, ARRIVALS)
    return share_returned(current_register(arrivals), arrivals.agg(F.max("received_on")).first()[0])


def loan_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each title is kept, per month and overall, from saved monthly summaries."""
    return duration_quantiles(save_table(duration_summaries(keyed.enriched_loans(spark, data_dir)), DURATIONS_TABLE).frame)


def overlapping_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans of one book id that were out at the same time, to correct them."""
    return overlapping_loans(keyed.enriched_loans(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the same rules

LOAN_HISTORY_SQL = f"""
WITH lines AS (SELECT export_batch, {", ".join(f"{q.nulled(c)} AS {c}" for c in LOAN_COLUMNS)}, received_on, {q.whole_int("id")} AS loan
  FROM loan_arrivals WHERE NOT {q.missing("id")}),
starts AS (SELECT loan, export_batch, {", ".join(LOAN_COLUMNS)}, min(received_on) AS valid_from FROM lines GROUP BY ALL),
held AS (SELECT *, (SELECT min(received_on) FROM lines n WHERE n.loan = s.loan AND n.export_batch > s.export_batch) AS valid_to FROM starts s)
SELECT export_batch, {", ".join(LOAN_COLUMNS)}, valid_from, valid_to FROM held WHERE valid_to IS NULL OR valid_from < valid_to"""
SHARE_RETURNED_BY_DAY_SQL = f"""
WITH {_REGISTER}
timed AS (SELECT {q.dmy_date(q.strip_ws("replace(book_checkout, '\"', '')"))} AS checkout, book_returned IS NULL AS still_out,
  CASE WHEN book_returned IS NULL THEN (SELECT max(received_on) FROM loan_arrivals) ELSE {q.dmy_date("book_returned")} END AS until FROM loan_register),
lasted AS (SELECT CAST(date_diff('day', checkout, until) AS BIGINT) AS days, still_out FROM timed WHERE until >= checkout),
per_day AS (SELECT days, (SELECT count(*) FROM lasted l WHERE l.days >= d.days) AS at_risk, count(*) AS returned FROM lasted d WHERE NOT still_out GROUP BY days)
SELECT days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS share_returned FROM per_day"""
OVERLAPPING_LOANS_SQL = f"""
WITH {q.keyed_ctes()},
loans AS (SELECT DISTINCT * FROM loans_enriched WHERE book_checkout_date IS NOT NULL AND NOT returned_before_checkout),
timed AS (SELECT *, coalesce(book_returned_date, DATE '9999-12-31') AS until,
  row_number() OVER (ORDER BY book_checkout_date, book_returned_date NULLS LAST, book_customer_fk NULLS LAST) AS place FROM loans)
SELECT a.book_pk, a.book_checkout_date, a.book_returned_date, a.book_customer_fk, b.book_checkout_date, b.book_returned_date, b.book_customer_fk,
  CASE WHEN a.book_returned_date IS NOT NULL OR b.book_returned_date IS NOT NULL
    THEN CAST(date_diff('day', b.book_checkout_date, least(a.until, b.until)) AS BIGINT) END
FROM timed a JOIN timed b ON a.book_pk = b.book_pk AND a.place < b.place AND b.book_checkout_date < a.until AND a.book_checkout_date < b.until"""
