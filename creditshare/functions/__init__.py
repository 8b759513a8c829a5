"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates and hours are taken in UTC from the epoch value of a
timestamp, so results do not depend on the session time zone.
"""

from creditshare.functions.columns import (
    div0,
    EXECUTION_WAITS,
    epoch_hour,
    execution_start,
    floor_div,
    last_epoch_hour_before,
    hour_start_of,
    millis_between,
    month_of,
    normalize_statement,
    strict_greatest,
    strict_least,
    timestamp_at_midnight,
    utc_date,
)

__all__ = [
    "EXECUTION_WAITS",
    "div0",
    "floor_div",
    "last_epoch_hour_before",
    "epoch_hour",
    "execution_start",
    "hour_start_of",
    "millis_between",
    "month_of",
    "normalize_statement",
    "strict_greatest",
    "strict_least",
    "timestamp_at_midnight",
    "utc_date",
]
