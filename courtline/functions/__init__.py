"""Column expressions used across the jobs."""

from courtline.functions.columns import (
    day_of,
    efficiency,
    home_win_label,
    minutes_format,
    minutes_seconds,
    nan_to_null,
    plain_decimal,
    strip_ws,
    two_decimals,
    utc_date,
)

__all__ = [
    "day_of", "efficiency", "home_win_label", "minutes_format", "minutes_seconds",
    "nan_to_null", "plain_decimal", "strip_ws", "two_decimals", "utc_date",
]
