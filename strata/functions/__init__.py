"""Column expressions used by the operators and layer jobs."""

from strata.functions.dates import date_parts, parse_day_first, trailing_cutoff
from strata.functions.names import normalize_columns, snake_case, snake_case_col
from strata.functions.numbers import parse_decimal
from strata.functions.text import (
    first_name,
    is_missing_text,
    last_name,
    scrub,
    standardize_country,
    trim_spaces,
    upper_simple,
)

__all__ = [
    "date_parts",
    "first_name",
    "is_missing_text",
    "last_name",
    "normalize_columns",
    "parse_day_first",
    "parse_decimal",
    "scrub",
    "snake_case",
    "snake_case_col",
    "standardize_country",
    "trailing_cutoff",
    "trim_spaces",
    "upper_simple",
]
