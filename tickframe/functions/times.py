"""Time arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamp formats used in messages for event times and candle boundaries.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CANDLE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATETIME_PREFIX_PATTERN = r"\A\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def utc(value: str | datetime) -> datetime:
    """Convert to a UTC datetime, treating naive values as UTC. Raise ``ValueError`` if missing or invalid."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        raise ValueError(
            f"expected a time such as '2026-01-01 00:00:00', got {value!r}"
        )
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_micros(utc(timestamp) - EPOCH)))


def _parse_timestamp(text: Column | str, pattern: str) -> Column:
    # A cast is several times faster than a format parser but lenient; the regex enforces the format.
    return F.when(
        F.regexp_like(text, F.lit(pattern)),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_event_time(text: Column | str) -> Column:
    """Parse a timestamp in ``EVENT_TIME_FORMAT``, returning null for other formats and invalid dates."""
    return _parse_timestamp(text, _DATETIME_PREFIX_PATTERN + r"\.\d{6}\z")


def parse_candle_time(text: Column | str) -> Column:
    """Parse a timestamp in ``CANDLE_TIME_FORMAT``, returning null for other formats and invalid dates."""
    return _parse_timestamp(text, _DATETIME_PREFIX_PATTERN + r"\z")


def format_utc(time: Column | str, pattern: str) -> Column:
    """Format a timestamp as a string in UTC."""
    return F.to_csv(F.struct(time), {"timestampFormat": pattern, "timeZone": "UTC"})


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    min_millis, max_millis = (
        (utc(bound) - EPOCH) // MILLISECOND for bound in (datetime.min, datetime.max)
    )
    return F.timestamp_millis(F.when(millis.between(min_millis, max_millis), millis))


def _floor_micros(time: Column | str, width: int | Column) -> Column:
    return F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(width))


def floor_time(time: Column | str, width: timedelta = MINUTE) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of the given width."""
    return F.timestamp_micros(_floor_micros(time, to_micros(width)))


def floor_to_minutes(time: Column | str, minutes: Column) -> Column:
    """Round a timestamp down like ``floor_time``, using a per-row bucket width in minutes."""
    return F.timestamp_micros(
        _floor_micros(time, minutes.cast("bigint") * to_micros(MINUTE))
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(time, to_micros(DAY)) / to_micros(DAY)).cast("int")
    )


def shift_time(
    time: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``duration * multiplier`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(to_micros(duration)).cast("bigint") * multiplier
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return ``end - start`` in the given unit, including the fractional part."""
    return micros_between(start, end) / to_micros(unit)
