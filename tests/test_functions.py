"""Column expressions on small hand-built frames, one case per parsing or null rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendlake import functions as lf
from lendlake.functions.text import MISSING_TOKENS

from frame_checks import runs_python

# Names, titles, card numbers and dates in these tests are made up for the tests.


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    odd = ["Null", "NAN", "none", " NaN", "N.A.", "NaN ", "x"]
    df = one_col(spark, list(MISSING_TOKENS) + odd + [None])
    got = values_of(df, lf.is_missing_text("v"))
    assert got == [True] * len(MISSING_TOKENS) + [False] * len(odd) + [True]
    assert values_of(df, lf.null_missing_text("v")) == [None] * len(MISSING_TOKENS) + odd + [None]


def test_strip_quotes_and_quote_count(spark):
    df = one_col(spark, ['"01/02/2020"', '""01/02/2020""', "none", None])
    assert values_of(df, lf.strip_quotes("v")) == ["01/02/2020", "01/02/2020", "none", None]
    assert values_of(df, lf.quote_count("v")) == [2, 4, 0, 0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("7/8/2021", dt.date(2021, 8, 7)),
        ("07/08/2021", dt.date(2021, 8, 7)),
        ("29/02/2020", dt.date(2020, 2, 29)),
        ("29/02/2021", None),
        ("32/01/2000", None),
        ("01/13/2021", None),
        ("07/08/21", None),
        ("2021-08-07", None),
        (" 07/08/2021", None),
        ("01/01/12021", None),
        ("1/1/2063", dt.date(2063, 1, 1)),
        (None, None),
    ],
)
def test_parse_day_month_year(spark, text, expected):
    df = one_col(spark, [text])
    assert values_of(df, lf.parse_day_month_year("v")) == [expected]


def test_cast_nullable_int_accepts_zero_fraction_and_keeps_64_bits(spark):
    df = one_col(spark, ["12", "12.0", "-3.00", "9223372036854775807", "5100000000000000419", None])
    assert values_of(df, lf.cast_nullable_int("v")) == [12, 12, -3, 9223372036854775807, 5100000000000000419, None]


@pytest.mark.parametrize("bad", ["1.5", " 12", "12a", "1e3", "9223372036854775808"])
def test_cast_nullable_int_fails_on_other_text(spark, bad):
    with pytest.raises(PySparkException):
        one_col(spark, [bad]).select(lf.cast_nullable_int("v")).collect()


def test_cast_strict_int_truncates_and_rejects_null(spark):
    assert values_of(one_col(spark, ["1.0", "1.5", "-2.9"]), lf.cast_strict_int("v")) == [1, 1, -2]
    with pytest.raises(PySparkException):
        one_col(spark, [None]).select(lf.cast_strict_int("v")).collect()


@pytest.mark.parametrize(
    "text, days, error",
    [
        ("1 week", 7, False),
        (" 3 Weeks ", 21, False),
        ("2 WEEKS", 14, False),
        ("10 days", 10, False),
        ("3 days 1 week", 21, False),
        ("-1 week", -7, False),
        ("0 days", 0, False),
        ("4 weeks\u00a0", 28, False),
        ("1 month", None, False),
        ("14", None, False),
        ("two weeks", None, True),
        ("2weeks", None, True),
        ("1.5 weeks", None, True),
        (None, None, False),
    ],
)
def test_loan_period_days(spark, text, days, error):
    df = one_col(spark, [text])
    assert values_of(df, lf.loan_period_days("v")) == [days]
    assert values_of(df, lf.period_parse_error("v")) == [error]


def test_duration_and_flags_are_never_null(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2021, 1, 1), dt.date(2021, 1, 15), 14),
            (dt.date(2021, 1, 1), dt.date(2021, 1, 16), 14),
            (dt.date(2021, 1, 1), None, 14),
            (dt.date(2021, 1, 5), dt.date(2021, 1, 1), None),
            (dt.date(2021, 1, 5), dt.date(2021, 1, 5), 14),
            (None, dt.date(2021, 1, 5), 14),
        ],
        "c date, r date, allowed long",
    )
    out = df.select(
        lf.loan_duration("c", "r").alias("d"),
    ).collect()
    assert [r.d for r in out] == [14, 15, None, -4, 0, None]
    dur = lf.loan_duration("c", "r")
    assert values_of(df, lf.overdue_flag(dur, "allowed")) == [False, True, False, False, False, False]
    assert values_of(df, lf.overdue_label(dur, "allowed")) == ["No", "Yes", "No", "No", "No", "No"]
    assert values_of(df, lf.date_order_flag("c", "r")) == [False, False, False, True, False, False]


def test_fill_missing_text(spark):
    df = one_col(spark, ["Ann", None])
    assert values_of(df, lf.fill_missing_text("v", "Unknown Customer")) == ["Ann", "Unknown Customer"]


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["2 weeks"]).select(lf.loan_period_days("v"), lf.parse_day_month_year(F.lit("1/1/2020")))
    assert not runs_python(df)


def test_loan_period_days_can_fail_on_bad_tokens(spark):
    ok = one_col(spark, ["2 weeks", "1 month", None])
    assert values_of(ok, lf.loan_period_days("v", on_error="raise")) == [14, None, None]
    with pytest.raises(PySparkException):
        one_col(spark, ["two weeks"]).select(lf.loan_period_days("v", on_error="raise")).collect()
