"""Integer typing of id and card-number texts.

Exported ids are 64-bit integers written as text, sometimes with a ``.0``
suffix left by a spreadsheet.  Going through a double would lose precision
above 2**53, so the digits are taken from the text and cast straight to
``bigint``.  Text that is not an integer stops the job through
``raise_error`` instead of silently turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.text import col_of

# Digits of a whole number: an optional minus sign and decimal digits, optionally
# followed by a point and only zeros.  ``\z`` anchors at the very end of the text.
_WHOLE_DIGITS = r"^(-?[0-9]+)(?:\.0+)?\z"
# Integer part of a decimal number: an optional minus sign, digits, optionally a point and digits.
_DECIMAL_INTEGER_PART = r"^(-?[0-9]+)(?:\.[0-9]+)?\z"


def whole_number_value(c: Column | str) -> Column:
    """The bigint value of a whole-number text, or null when it is not one.

    Null also for values outside the signed 64-bit range.  One regular
    expression extracts the digits ('' when the text does not match, which
    ``try_cast`` turns into null).
    """
    return F.regexp_extract(col_of(c), _WHOLE_DIGITS, 1).try_cast("long")


def _value_or_fail(c: Column, value: Column, message: str) -> Column:
    return F.coalesce(value, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(message), c))).cast("long"))


def cast_nullable_int(c: Column | str, name: str = "value") -> Column:
    """Whole-number text to bigint, keeping nulls; any other text fails the job."""
    c = col_of(c)
    return _value_or_fail(c, whole_number_value(c), f"{name} is not a whole number: ")


def cast_strict_int(c: Column | str, name: str = "value") -> Column:
    """Decimal text to bigint with the fraction cut toward zero.

    A null or any non-numeric text fails the job, since the strict job
    requires every value to be present.
    """
    c = col_of(c)
    value = F.regexp_extract(c, _DECIMAL_INTEGER_PART, 1).try_cast("long")
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"{name} is not a number: "), F.coalesce(c, F.lit("null")))).cast("long"))
