"""Scalar column functions: strict parsing of export text."""

from tiffin.functions.parsing import (
    NUMBER_PATTERN,
    TIME_LAYOUT_PATTERN,
    is_blank,
    parse_number,
    parse_order_time,
    strip_text,
    utc_date,
    utc_hour,
)

__all__ = [
    "NUMBER_PATTERN",
    "TIME_LAYOUT_PATTERN",
    "is_blank",
    "parse_number",
    "parse_order_time",
    "strip_text",
    "utc_date",
    "utc_hour",
]
