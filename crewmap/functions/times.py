"""Timestamp, wall-clock time and date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    convert_timezone,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
)

from crewmap.functions.text import as_column, null_unless_matches

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_WALL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_YEAR_MONTH_DAY = r"(?!0000)\d{4}-\d\d?-\d\d?"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with seconds, or return null. Assumes UTC if there is no offset."""
    with_offset = null_unless_matches(text, rf"{_ISO_TIME}{_ISO_OFFSET}")
    without_offset = concat(null_unless_matches(text, _ISO_TIME), lit("Z"))
    return try_to_timestamp(coalesce(with_offset, without_offset))


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day date with a four-digit year and optional zero padding, or return null."""
    return null_unless_matches(text, _YEAR_MONTH_DAY).try_cast("date")


def wall_clock_micros(wall_time: Column | str) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00:00, ignoring time zones.

    ``timestampdiff`` would interpret both times in the session time zone, including its DST transitions.
    """
    elapsed = as_column(wall_time) - expr(_WALL_EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def to_wall_clock(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in the given time zone."""
    utc_wall_time = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr(_WALL_EPOCH)
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_wall_time)


def from_wall_clock(wall_time: Column | str, time_zone: str) -> Column:
    """Convert a wall-clock time in the given time zone to a timestamp.

    Ambiguous times resolve to the earlier instant, and times in a DST gap are shifted forward.
    """
    utc_wall_time = convert_timezone(lit(time_zone), lit("UTC"), wall_time)
    return timestamp_micros(wall_clock_micros(utc_wall_time))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return to_wall_clock(timestamp, time_zone).cast("date")


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor a timestamp to the start of its UTC period of ``period_micros`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
