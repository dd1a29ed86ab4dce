"""Column expressions shared by the operators: text rules, parsers, row picking."""

from larder.functions.rules import (
    integer_text_value,
    is_integer_text,
    is_iso_datetime,
    iso_datetime_value,
    length_between,
    matches,
    one_of,
)
from larder.functions.rows import first_per_key, month_label, null_safe_differs

__all__ = [
    "first_per_key",
    "integer_text_value",
    "is_integer_text",
    "is_iso_datetime",
    "iso_datetime_value",
    "length_between",
    "matches",
    "month_label",
    "null_safe_differs",
    "one_of",
]
