"""Calendar-date parsing of day/month/year texts.

The exports write dates as ``d/m/yyyy`` with one- or two-digit day and month.
One regular expression rewrites a text of exactly that shape into ISO order
(``yyyy-m-d``) and anything else into an empty date, and Spark's own string
to date cast parses the result; ``try_cast`` gives null for dates that do not
exist (day 32, 29 February of a common year) instead of failing under ANSI
mode.  The cast's hand-written parser is about twice as fast as a pattern
formatter, and padded, ISO or two-digit-year spellings give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.text import WHITESPACE_CLASS, col_of

DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DAY_MONTH_YEAR = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _to_date(c: Column, padding: str) -> Column:
    # A text of the expected shape becomes yyyy-m-d; any other text matches the
    # second branch and becomes "--", which the cast turns into null.
    iso = F.regexp_replace(c, rf"(?s)^(?:{padding}{_DAY_MONTH_YEAR}{padding}|.*)\z", "$3-$2-$1")
    return iso.try_cast("date")


def parse_day_month_year(c: Column | str) -> Column:
    """A ``date`` from day/month/four-digit-year text; null if it is not a real date."""
    return _to_date(col_of(c), "")


def parse_padded_day_month_year(c: Column | str) -> Column:
    """As ``parse_day_month_year``, ignoring white space of any kind around the date.

    Equal to parsing the stripped text, in one regular expression.
    """
    return _to_date(col_of(c), f"{WHITESPACE_CLASS}*")
