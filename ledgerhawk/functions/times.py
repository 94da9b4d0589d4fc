"""Timestamp and UTC period expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
PERIOD_SECONDS = {"minute": 60, "hour": 3_600, "day": 86_400}

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a time zone; null for other formats or invalid dates."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC; null for other formats or invalid dates."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), utc_timestamp)


def format_log_time(instant: Column | str) -> Column:
    """Format a timestamp in UTC, using the format that ``parse_log_time`` accepts."""
    return _to_utc_timestamp_ntz(instant).cast("string")


def format_event_time(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, with microsecond precision."""
    # ``date_format`` would convert through the session time zone and shift times in a DST gap.
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}
    return to_csv(struct(_to_utc_timestamp_ntz(instant)), options)


def _to_utc_timestamp_ntz(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def period_start(instant: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned period of the given length."""
    micros = unix_micros(instant)
    period_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(micros - pmod(micros, period_micros))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    days = floor(unix_seconds(instant) / PERIOD_SECONDS["day"])
    return date_from_unix_date(days.cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def rate_per_second(count: Column, start: Column | str, end: Column | str) -> Column:
    """Return ``count`` per second between two timestamps; 0 unless the duration is positive."""
    seconds = micros_between(start, end) / MICROS_PER_SECOND
    return when(seconds > 0, count / seconds).otherwise(0.0)
