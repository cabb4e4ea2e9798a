"""Loan-specific expressions: borrowing periods, durations and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.text import WHITESPACE_CLASS, col_of

# The first white-space-separated token, when it is an optionally signed run of digits.
PERIOD_ERROR = "loan period has no integer first token: "
_LEADING_INTEGER = f"^{WHITESPACE_CLASS}*([+-]?[0-9]+)(?:{WHITESPACE_CLASS}|$)"


def _period_parts(c: Column) -> tuple[Column, Column]:
    """Lower-cased text and its leading integer token ('' when the first token is not one).

    Stripping surrounding white space first would change neither which unit
    the text names nor its first token, so the text is matched as it is.
    """
    text = F.lower(c)
    return text, F.regexp_extract(text, _LEADING_INTEGER, 1)


def loan_period_days(c: Column | str, on_error: str = "null") -> Column:
    """Days of a period text such as ``2 weeks`` or ``10 days``.

    Lower-cased and stripped; a text containing ``week`` gives its first
    token times 7, else one containing ``day`` gives the token itself, and
    anything else (``1 month``, a bare ``14``) gives null.  A first token that
    is not an integer (``two weeks``) gives null with ``on_error='null'`` (the
    default; ``period_parse_error`` tells those apart) and fails the job with
    ``on_error='raise'``.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    c = col_of(c)
    text, token = _period_parts(c)
    number = token.try_cast("long")
    if on_error == "raise":
        bad = F.raise_error(F.concat(F.lit(PERIOD_ERROR), c)).cast("long")
        number = F.when(token == "", bad).otherwise(number)
    return (
        F.when(text.contains("week"), F.try_multiply(number, F.lit(7).cast("long")))
        .when(text.contains("day"), number)
        .cast("long")
    )


def period_parse_error(c: Column | str) -> Column:
    """True when the text names weeks or days but its first token is not an integer."""
    text, token = _period_parts(col_of(c))
    names_unit = text.contains("week") | text.contains("day")
    return F.coalesce(names_unit & (token == ""), F.lit(False))


def loan_duration(checkout: Column | str, returned: Column | str) -> Column:
    """Signed days from checkout to return; null if either date is null."""
    return F.datediff(col_of(returned), col_of(checkout)).cast("long")


def overdue_flag(duration: Column | str, allowed: Column | str) -> Column:
    """True when the duration exceeds the allowance; false when either is unknown."""
    return F.coalesce(col_of(duration) > col_of(allowed), F.lit(False))


def overdue_label(duration: Column | str, allowed: Column | str) -> Column:
    """``'Yes'`` when the duration exceeds the allowance, otherwise ``'No'``."""
    return F.when(col_of(duration) > col_of(allowed), F.lit("Yes")).otherwise(F.lit("No"))


def date_order_flag(checkout: Column | str, returned: Column | str) -> Column:
    """True when the return date precedes the checkout; false when either is unknown."""
    return F.coalesce(loan_duration(checkout, returned) < 0, F.lit(False))
