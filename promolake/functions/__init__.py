"""Column expressions: amount parsing, rounding, day classification and marks."""

from promolake.functions.amounts import amount_from_text, is_valid_amount, whole_number
from promolake.functions.days import is_weekday, is_weekend
from promolake.functions.marks import format_mark, parse_mark

__all__ = [
    "amount_from_text",
    "format_mark",
    "is_valid_amount",
    "is_weekday",
    "is_weekend",
    "parse_mark",
    "whole_number",
]
