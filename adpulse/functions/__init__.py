"""Column -> Column helpers: text tidying and guarded rates."""

from adpulse.functions.rates import (
    decimal_ratio,
    exact_sum,
    range_midpoint,
    ratio_if_positive,
    ratio_or_null,
    ratio_or_zero,
)
from adpulse.functions.text import WHITESPACE, gender_label, interest_text, normalize_header, strip_ws

__all__ = [
    "WHITESPACE",
    "decimal_ratio",
    "exact_sum",
    "gender_label",
    "interest_text",
    "normalize_header",
    "range_midpoint",
    "ratio_if_positive",
    "ratio_or_null",
    "ratio_or_zero",
    "strip_ws",
]
