"""Column expressions (``Column -> Column``) used by the operators and jobs."""

from lendlake.functions.dates import parse_day_month_year, parse_padded_day_month_year
from lendlake.functions.loans import (
    date_order_flag,
    loan_duration,
    loan_period_days,
    overdue_flag,
    overdue_label,
    period_parse_error,
)
from lendlake.functions.numbers import (
    cast_nullable_int,
    cast_strict_int,
    whole_number_value,
)
from lendlake.functions.text import (
    MISSING_TOKENS,
    fill_missing_text,
    is_missing_text,
    null_missing_text,
    quote_count,
    strip_quotes,
)

__all__ = [
    "MISSING_TOKENS",
    "cast_nullable_int",
    "cast_strict_int",
    "date_order_flag",
    "fill_missing_text",
    "is_missing_text",
    "loan_duration",
    "loan_period_days",
    "null_missing_text",
    "overdue_flag",
    "overdue_label",
    "parse_day_month_year",
    "parse_padded_day_month_year",
    "period_parse_error",
    "quote_count",
    "strip_quotes",
    "whole_number_value",
]
