"""Parsing, formatting and arithmetic for UTC timestamps.

Timestamps are `timestamp_ntz`. `date_format`, `date_trunc` and `timestamp_diff` convert such values
through the session time zone, so they are avoided to keep results independent of that setting.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    floor,
    lit,
    make_dt_interval,
    sequence,
    substring,
    substring_index,
    unix_date,
    when,
)

ColumnOrName = Column | str

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The two timestamp wire formats: 2024-01-05T13:30Z and 2024-01-05T21:30:00-03:00.
_DATETIME_PREFIX_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_MINUTE_TIMESTAMP_PATTERN = rf"\A{_DATETIME_PREFIX_PATTERN}Z\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATETIME_PREFIX_PATTERN}:\d\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)\z"
)


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def utc_timestamp_literal(value: date) -> Column:
    """Build a timestamp literal from a date or datetime, converting aware datetimes to UTC."""
    if getattr(value, "tzinfo", None):
        value = (value - value.utcoffset()).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_minute_timestamp(text: ColumnOrName) -> Column:
    """Read a real time written like `2024-01-05T13:30Z`; anything else gives null."""
    timestamp = substring(text, 1, 16).try_cast("timestamp_ntz")
    return when(as_column(text).rlike(_MINUTE_TIMESTAMP_PATTERN), timestamp)


def parse_offset_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp with seconds and an offset into UTC, returning null for invalid input.

    The offset is either `Z` or a sign followed by `HH:MM` or `HHMM`.
    """
    text = as_column(text)
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (21, -2))
    offset = when(text.endswith("Z"), 0).otherwise(sign * (hours * 60 + minutes))
    return when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN),
        local_time - make_dt_interval(mins=offset),
    )


def format_minute_timestamp(timestamp: ColumnOrName) -> Column:
    """Write a time like `2024-01-05T13:30Z`, cutting off its seconds."""
    text = as_column(timestamp).cast("string")
    hour_minute = substring(substring_index(text, " ", -1), 1, 5)
    return concat(substring_index(text, " ", 1), lit("T"), hour_minute, lit("Z"))


def format_day_start(timestamp: ColumnOrName) -> Column:
    """Format the first minute of a timestamp's day for use in API requests."""
    return concat(to_utc_date(timestamp).cast("string"), lit("T00:00Z"))


def format_day_end(timestamp: ColumnOrName) -> Column:
    """Format the last minute of a timestamp's day for use in API requests."""
    return concat(to_utc_date(timestamp).cast("string"), lit("T23:59Z"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return to_utc_date(timestamp).cast("timestamp_ntz")


def date_sequence(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return all dates from `start_date` to `end_date` inclusive, or null for an empty range."""
    return when(
        as_column(start_date) <= as_column(end_date), sequence(start_date, end_date)
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return unix_date(to_utc_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour. Inverse of `epoch_hour`."""
    return utc_timestamp_literal(date(1970, 1, 1)) + lit(HOUR) * as_column(hour)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor(elapsed_seconds(start, end)).cast("bigint")


def time_bucket_index(timestamp: ColumnOrName, width: Column | timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return call_function(
        "div", as_column(timestamp) - utc_timestamp_literal(date.min), lit(width)
    )


def is_whole_day(
    start: ColumnOrName = "from_date", end: ColumnOrName = "to_date"
) -> Column:
    """Return whether an interval runs exactly from one midnight to the next."""
    start = as_column(start)
    return (start == start_of_day(start)) & (as_column(end) == start + lit(DAY))
