"""Column expressions shared by every job. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from martkit.functions.dates import (
    DEFAULT_DATE_LAYOUTS,
    date_from_key,
    date_key,
    epoch_micros,
    month_key,
    parse_mixed_date,
)
from martkit.functions.money import CENTS, cents, exact_sum, ratio_half_up, strict_cast

__all__ = [
    "CENTS",
    "DEFAULT_DATE_LAYOUTS",
    "cents",
    "date_from_key",
    "date_key",
    "epoch_micros",
    "exact_sum",
    "month_key",
    "parse_mixed_date",
    "ratio_half_up",
    "strict_cast",
]
