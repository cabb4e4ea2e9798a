"""Text cleaning expressions: missing-value tokens, quotes and white space.

Every function here maps a Column to a Column, so Spark evaluates it inside
whole-stage generated code next to the scan; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that count as a missing value, matched exactly (case-sensitive, untrimmed).
# They are the default NA markers of the pandas CSV reader, which the library
# exports were written for; the empty text is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _whitespace_class() -> str:
    """A regex character class of every code point Python's ``str.strip`` removes.

    Derived from ``str.isspace`` so it follows the rule rather than a hand list;
    the ``\\x{...}`` escapes are understood by both Java regex and RE2.
    """
    points = [c for c in map(chr, range(0x110000)) if c.isspace()]
    return "".join(f"\\x{{{ord(c):x}}}" for c in points)


_WHITESPACE = _whitespace_class()
WHITESPACE_CLASS = f"[{_WHITESPACE}]"
NON_WHITESPACE_CLASS = f"[^{_WHITESPACE}]"
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when a text value is null or one of ``MISSING_TOKENS``; never null."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing_text(c: Column | str) -> Column:
    """The value itself, or null when it is a missing-value token."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_quotes(c: Column | str) -> Column:
    """Remove every double-quote character from the text."""
    return F.replace(col_of(c), F.lit('"'), F.lit(""))


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (tabs, no-break spaces...)."""
    return F.regexp_replace(col_of(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def quote_count(c: Column | str) -> Column:
    """Number of double-quote characters in the text; 0 for null."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit('"')), F.lit(0)).cast("long")


def fill_missing_text(c: Column | str, text: str) -> Column:
    """Replace a null with ``text``."""
    return F.coalesce(col_of(c), F.lit(text))
