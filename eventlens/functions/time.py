"""Event-time arithmetic.

Event times are ``TIMESTAMP_NTZ`` values interpreted as UTC. These functions do not depend on the session
time zone, so results are the same on every cluster and across daylight-saving changes.
"""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

Duration = str | timedelta

# The last second of 2099. Timestamps from the epoch through this value are considered valid.
LAST_EPOCH_SECOND = 4_102_444_799


def to_micros(duration: Duration) -> int:
    """Convert a duration such as ``"5 minutes"`` to microseconds."""
    if isinstance(duration, str) and duration.strip().isdigit():
        raise ValueError(
            f"duration {duration!r} needs a unit, such as '{duration} seconds'"
        )
    micros = pd.Timedelta(duration).value // 1000
    if micros < 0:
        raise ValueError(f"{duration!r} is not a duration of zero or more")
    return micros


def as_timedelta(duration: Duration) -> timedelta:
    """Convert a duration to a ``timedelta``."""
    return timedelta(microseconds=to_micros(duration))


def format_duration(duration: Duration) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def interval(duration: Duration) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {format_duration(duration)}")


def utc_time(ts: str | datetime | None) -> Column:
    """Convert a UTC time such as ``"2025-03-08 00:00:00"`` to a ``TIMESTAMP_NTZ`` literal."""
    if ts is None:
        return lit(None).cast("timestamp_ntz")
    return expr(f"TIMESTAMP_NTZ'{datetime.fromisoformat(str(ts))}'")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return call_function("div", end - start, interval("1 microsecond"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", end - start, interval("1 second"))


def to_epoch(ts: Column, unit: Duration = "1 second") -> Column:
    """Convert ``ts`` to the number of ``unit`` intervals since the epoch, rounded down."""
    epoch_micros = micros_between(utc_time("1970-01-01"), ts)
    return (
        epoch_micros
        if to_micros(unit) == 1
        else floor_div(epoch_micros, to_micros(unit))
    )


def from_epoch(count: Column, unit: Duration = "1 second") -> Column:
    """Convert a count of ``unit`` intervals since the epoch to a timestamp."""
    return utc_time("1970-01-01") + count * interval(unit)


def period_end(ts: Column, period: Duration) -> Column:
    """Return the exclusive end of the epoch-aligned period containing ``ts``, e.g. the next midnight for a day."""
    return from_epoch(to_epoch(ts, period) + 1, period)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return ts.cast("date")


def to_instant(ts: Column) -> Column:
    """Convert ``ts`` to a time-zone-aware ``TIMESTAMP``, the only type that watermarks accept."""
    return timestamp_micros(to_epoch(ts, "1 microsecond"))


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware ``TIMESTAMP`` to a UTC event time."""
    return from_epoch(unix_micros(instant), "1 microsecond")


def format_time(ts: Column) -> Column:
    """Format ``ts`` as a string with at least one fractional digit, like ``2025-03-03 09:05:00.0``."""
    text = ts.cast("string")
    return when(text.contains("."), text).otherwise(concat(text, lit(".0")))
