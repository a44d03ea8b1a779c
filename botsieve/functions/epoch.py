"""Arithmetic on epoch seconds and timestamps, independent of the session time zone.

``event_time`` is set by producers and is not validated, so these expressions accept any 64-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    timestamp_seconds,
    try_subtract,
    unix_micros,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
LAST_SECOND_OF_YEAR_9999 = 253_402_300_799


def as_column(value: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. The result is exact over the full 64-bit range."""
    value = as_column(value)
    if divisor.bit_count() == 1:
        return shiftright(value, divisor.bit_length() - 1)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = as_column(value)
    return try_subtract(value, pmod(value, lit(step)))


def distance(end: Column | str, start: Column | str) -> Column:
    """Return ``end - start``, or ``LONG_MAX`` on overflow."""
    end, start = as_column(end), as_column(start)
    return when(
        end.isNotNull() & start.isNotNull(),
        coalesce(try_subtract(end, start), lit(LONG_MAX)),
    )


def try_epoch_to_timestamp(seconds: Column | str, offset_s: int = 0) -> Column:
    """Convert ``seconds + offset_s`` from epoch seconds to a timestamp, or null if out of range."""
    seconds = as_column(seconds)
    limit = LONG_MAX // MICROS_PER_SECOND - abs(offset_s)
    return when(seconds.between(-limit, limit), timestamp_seconds(seconds + offset_s))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def ceil_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to epoch seconds, rounding up."""
    return -floor_div(-unix_micros(timestamp), MICROS_PER_SECOND)
