"""Parsing rules checked against plain-Python versions of the same rules on generated texts.

Each property draws a few hundred texts with Hypothesis and evaluates them in
one DataFrame, so a single Spark job checks them all.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendlake import functions as lf

WHITESPACE = "\t\n\x0b\x0c\r \x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000"
PERIOD_ALPHABET = "0123456789 -+.weekdaysWEEKDAYSmonth" + WHITESPACE


def python_period_days(text: str | None) -> int | None:
    """The loan-period rule in plain Python: lower, strip, then the first token."""
    if text is None:
        return None
    t = text.lower().strip()
    tokens = t.split()
    first = tokens[0] if tokens else ""
    number = int(first) if re.fullmatch(r"[+-]?[0-9]+", first) else None
    if "week" in t:
        return None if number is None else number * 7
    if "day" in t:
        return number
    return None


def python_whole_number(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        return None
    value = int(text.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def python_date(text: str | None, strip: bool) -> dt.date | None:
    if text is None:
        return None
    t = text.strip() if strip else text
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def evaluate(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


def period_texts():
    number = st.from_regex(r"[+-]?[0-9]{1,3}", fullmatch=True)
    unit = st.sampled_from(["week", "weeks", "Week", "WEEKS", "day", "days", "Days", "month", ""])
    space = st.text(alphabet=WHITESPACE, max_size=2)
    built = st.builds(lambda a, n, b, u, c: f"{a}{n}{b}{u}{c}", space, number, space, unit, space)
    free = st.text(alphabet=PERIOD_ALPHABET, max_size=14)
    return st.lists(st.one_of(built, free, st.none()), min_size=50, max_size=300)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=period_texts())
def test_loan_period_days_matches_the_python_rule(spark, texts):
    assert evaluate(spark, texts, lf.loan_period_days("v")) == [python_period_days(t) for t in texts]


def id_texts():
    whole = st.integers(min_value=-(2**64), max_value=2**64).map(str)
    zeros = st.builds(lambda n, z: f"{n}.{z}", st.integers(-(10**6), 10**6), st.sampled_from(["0", "00", "5", "05", ""]))
    free = st.text(alphabet="0123456789-+. e" + WHITESPACE, max_size=10)
    return st.lists(st.one_of(whole, zeros, free, st.none()), min_size=50, max_size=300)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=id_texts())
def test_whole_number_value_matches_the_python_rule(spark, texts):
    assert evaluate(spark, texts, lf.whole_number_value("v")) == [python_whole_number(t) for t in texts]


def date_texts():
    day = st.integers(0, 33).map(str)
    month = st.integers(0, 14).map(str)
    year = st.integers(1, 9999).map(lambda y: f"{y:04d}")
    pad = st.sampled_from(["", "0"])
    space = st.text(alphabet=WHITESPACE, max_size=2)
    built = st.builds(lambda a, p, d, q, m, y, b: f"{a}{p}{d}/{q}{m}/{y}{b}", space, pad, day, pad, month, year, space)
    free = st.text(alphabet="0123456789/- " + WHITESPACE, max_size=12)
    return st.lists(st.one_of(built, free, st.none()), min_size=50, max_size=300)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=date_texts())
def test_date_parsing_matches_the_python_rule(spark, texts):
    assert evaluate(spark, texts, lf.parse_day_month_year("v")) == [python_date(t, strip=False) for t in texts]
    assert evaluate(spark, texts, lf.parse_padded_day_month_year("v")) == [python_date(t, strip=True) for t in texts]
