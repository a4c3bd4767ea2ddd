"""Column expressions shared by the operators."""

from aidledger.functions.columns import (
    collapse_multi_value,
    contains_text,
    fill_blank,
    first_field,
    is_blank,
    map_exact,
    matches,
    not_true,
    parse_number,
    recode,
    safe_divide,
    sum_or_zero,
)

__all__ = [
    "collapse_multi_value", "contains_text", "fill_blank", "first_field", "is_blank", "map_exact",
    "matches", "not_true", "parse_number", "recode", "safe_divide", "sum_or_zero",
]
