"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def require_multiple(name: str, duration: timedelta, window_length: timedelta) -> None:
    """Raise ``ValueError`` unless ``duration`` is a positive multiple of ``window_length``."""
    if window_length <= timedelta(0):
        raise ValueError(f"the window length must be positive, got {window_length}")
    if duration < window_length or duration % window_length:
        raise ValueError(
            f"{name} must be a multiple of the window length {window_length}, got {duration}"
        )


def timestamp_from_micros(epoch_micros: int | None) -> Column:
    """Return a timestamp literal from epoch microseconds, or null for ``None``."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def window_start(ts: Column | str, length: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned window containing ``ts``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(length)))
    )


def window_end(ts: Column | str, length: timedelta) -> Column:
    """Return the end of the half-open, epoch-aligned window containing ``ts``."""
    return shift_timestamp(window_start(ts, length), length)


def window_bounds(length: timedelta) -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns, deriving the start from the end."""
    return [
        shift_timestamp("window_end", -length).alias("window_start"),
        F.col("window_end"),
    ]


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return F.unix_millis(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as a UTC string like ``2024-03-25T08:15:02Z``, truncated to seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))
