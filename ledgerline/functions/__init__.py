"""Column-level functions used across operators."""

from ledgerline.functions.columns import (
    fail_ratio,
    is_failed,
    pct_half_up,
    ratio_half_up,
    seconds_between,
    standardize_currency,
    standardize_name,
    utc_day,
)

__all__ = [
    "fail_ratio",
    "is_failed",
    "pct_half_up",
    "ratio_half_up",
    "seconds_between",
    "standardize_currency",
    "standardize_name",
    "utc_day",
]
