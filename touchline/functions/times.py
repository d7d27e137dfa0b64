"""Timezone-naive date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with microsecond precision and no time zone.
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a `date` literal. Unlike `lit`, this supports the very early years that unset clocks produce."""
    return F.expr(f"DATE '{day.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def time_bucket_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length `duration` that contains `time_col`."""
    return F.window(time_col, f"{duration.total_seconds():.6f} seconds").start


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros(timestamp) * interval_literal(timedelta(microseconds=1))
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")
