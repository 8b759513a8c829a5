"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Waits, in milliseconds, that pass between a statement's start and the start
# of its execution.  Time blocked on a transaction is not one of them.
EXECUTION_WAITS = (
    "queued_overload_time",
    "compilation_time",
    "queued_provisioning_time",
    "queued_repair_time",
    "list_external_files_time",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, 0 when the denominator is 0; NULL passes through."""
    n, d = _col(numerator), _col(denominator)
    return F.when(n.isNotNull() & (d == 0), F.lit(0.0)).otherwise(F.try_divide(n, d))


def strict_greatest(*cols: Column | str) -> Column:
    """``greatest`` that is NULL as soon as one argument is NULL."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cs))


def strict_least(*cols: Column | str) -> Column:
    """``least`` that is NULL as soon as one argument is NULL."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.least(*cs))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of millisecond boundaries crossed from ``start`` to ``end``."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_hour(ts: Column | str) -> Column:
    """Whole hours since the epoch of the clock hour holding ``ts``."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR)


def last_epoch_hour_before(ts: Column | str) -> Column:
    """The last clock hour that starts strictly before ``ts``."""
    return floor_div(F.unix_micros(_col(ts)) - F.lit(1), MICROS_PER_HOUR)


def hour_start_of(hours: Column | str) -> Column:
    """Timestamp of an epoch-hour number."""
    return F.timestamp_seconds(_col(hours) * F.lit(3600))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def month_of(date: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def timestamp_at_midnight(date: Column | str) -> Column:
    """00:00 UTC at the start of ``date``."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("bigint") * F.lit(86400))


def execution_start(start: Column | str = "start_time") -> Column:
    """Start time plus the execution waits; NULL when any of them is NULL."""
    waits = F.col(EXECUTION_WAITS[0])
    for name in EXECUTION_WAITS[1:]:
        waits = waits + F.col(name)
    return F.timestamp_add("MILLISECOND", waits, _col(start))


def normalize_statement(text: Column | str) -> Column:
    """Statement text compared without regard to letter case and white space.

    Runs of white space, Unicode white space included, become one space, the
    outer space is removed and the text is lower-cased.
    """
    return F.lower(F.trim(F.regexp_replace(_col(text), r"(?U)\s+", " ")))
