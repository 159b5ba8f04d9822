"""Timestamp and UTC calendar helpers, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_ISO_8601_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, returning null for invalid input.

    The time defaults to midnight and the time zone to UTC. The format is validated first because
    Spark's cast also accepts fragments such as ``2025`` or ``12:30``; the cast then rejects
    out-of-range dates and times.
    """
    text = col(column)
    sign = substring(text, -6, 1)
    hours = substring(text, -6, 3).try_cast("bigint")
    minutes = concat(sign, substring(text, -2, 2)).try_cast("bigint")
    offset = hours * HOUR + minutes * MINUTE
    local_datetime = left(text, length(text) - 6)

    def cast_with_suffix(prefix: Column, suffix: str) -> Column:
        return concat(prefix, lit(suffix)).try_cast("timestamp")

    return (
        when(~text.rlike(_ISO_8601_PATTERN), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(~text.contains(":"), cast_with_suffix(text, "T00:00:00Z"))
        .when(
            sign.isin("+", "-"),
            add_microseconds(cast_with_suffix(local_datetime, "Z"), -offset),
        )
        .otherwise(cast_with_suffix(text, "Z"))
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(dt: datetime) -> Column:
    """Return a datetime as a UTC timestamp literal."""
    return lit(as_utc(dt))


def year_start(year: int) -> Column:
    """Return the timestamp at the start of a UTC year."""
    return instant(datetime(year, 1, 1))


def in_year(time_col: str, year: int) -> Column:
    """Return whether a timestamp falls in the UTC year (start inclusive, end exclusive)."""
    return (col(time_col) >= year_start(year)) & (col(time_col) < year_start(year + 1))


def add_microseconds(time_col: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time_col) + micros)


def time_bucket_index(time_col: Column | str, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return _floor_div(unix_micros(time_col), bucket_micros)


def utc_hour(time_col: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(time_bucket_index(time_col, HOUR) * HOUR)


def utc_date(time_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time_col, DAY).cast("int"))


def utc_month(time_col: str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``, or ``unknown`` for null."""
    month = substring_index(utc_date(time_col).cast("string"), "-", 2)
    return coalesce(month, lit("unknown"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed 86,400-second days, rounded down; negative if ``end`` is earlier."""
    return _floor_div(unix_micros(end) - unix_micros(start), DAY)


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
