"""Column expressions shared by the operators: cleaning, rounding, time."""

from tessera.functions.numeric import exact_ratio, ratio_decimal, ratio_double, round_half_up
from tessera.functions.text import (
    MISSING_VALUE_TOKENS,
    clean_text,
    digits_only,
    null_if_missing,
    strip_ascii,
    to_flag,
)
from tessera.functions.timefmt import (
    calendar_date,
    hour_label,
    hour_start,
    parse_read_date,
)

__all__ = [
    "MISSING_VALUE_TOKENS", "calendar_date", "clean_text", "digits_only", "exact_ratio",
    "hour_label", "hour_start", "null_if_missing", "parse_read_date", "ratio_decimal",
    "ratio_double", "round_half_up", "strip_ascii", "to_flag",
]
