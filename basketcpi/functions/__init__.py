"""Column expressions shared by the operators."""

from basketcpi.functions.parsing import (
    is_decimal_text,
    is_purchase_time,
    month_of,
    parse_amount,
    parse_decimal_text,
    parse_purchase_time,
    round_half_away,
    text_or_nan,
)

__all__ = [
    "is_decimal_text",
    "is_purchase_time",
    "month_of",
    "parse_amount",
    "parse_decimal_text",
    "parse_purchase_time",
    "round_half_away",
    "text_or_nan",
]
