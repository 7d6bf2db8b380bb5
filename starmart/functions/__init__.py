"""Scalar Column expressions: text, numbers, dates and geometry."""

from starmart.functions.dates import (
    date_status,
    is_blank,
    mdy_date,
    mdy_or_fallback,
    mdy_timestamp,
    year_bounds,
    year_text,
)
from starmart.functions.geo import haversine_km
from starmart.functions.numbers import (
    band,
    decimal_or_null,
    double_or_null,
    int_or_null,
    whole_number_or_null,
)
from starmart.functions.text import (
    as_column,
    blank_to,
    blank_to_null,
    first_chars,
    relabel,
    utf8_length,
)

__all__ = [
    "as_column",
    "band",
    "blank_to",
    "blank_to_null",
    "date_status",
    "decimal_or_null",
    "double_or_null",
    "first_chars",
    "haversine_km",
    "int_or_null",
    "is_blank",
    "mdy_date",
    "mdy_or_fallback",
    "mdy_timestamp",
    "relabel",
    "utf8_length",
    "whole_number_or_null",
    "year_bounds",
    "year_text",
]
