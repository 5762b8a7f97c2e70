"""Strict timestamp parsing and formatting. No function depends on the session time zone or raises on invalid input."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def local_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `2024-03-09 17:05:00`; return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def utc_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `2024-03-09T17:05:00+0530` into UTC; return null if invalid."""
    offset = text.substr(20, 5).try_cast("int")
    offset_interval = F.make_dt_interval(
        hours=(offset / 100).cast("int"), mins=offset % 100
    )
    matches_format = text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}[+-]([01]\d|2[0-3])[0-5]\d\z"
    )
    return F.when(
        matches_format, text.substr(1, 19).try_cast("timestamp_ntz") - offset_interval
    )


def duration_seconds(text: Column) -> Column:
    """Parse a strict `HH:MM:SS` duration with two to four hour digits into seconds; return null if invalid."""
    hours = F.substring_index(text, ":", 1).try_cast("bigint")
    minutes = text.substr(-5, 2).try_cast("int")
    seconds = text.substr(-2, 2).try_cast("int")
    return F.when(
        text.rlike(r"\A\d{2,4}:[0-5]\d:[0-5]\d\z"),
        hours * 3600 + minutes * 60 + seconds,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a `timestamp_ntz` literal; `lit` alone would apply the system time zone."""
    return F.lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` like `2024-03-09 17:05:00`."""
    return timestamp.cast("string").substr(1, 19)


def format_file_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as `MMddyyyyHHmmss`, as used in raw export file names."""
    return F.regexp_replace(
        format_timestamp(timestamp),
        r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)",
        "$2$3$1$4$5$6",
    )


def stamped_time(stamp: Column) -> Column:
    """Parse a `MMddyyyyHHmmss` timestamp; return null if invalid."""
    pattern = r"\A(\d\d)(\d\d)(\d{4})(\d\d)(\d\d)(\d\d)\z"
    return F.when(
        stamp.rlike(pattern),
        local_time(F.regexp_replace(stamp, pattern, "$3-$1-$2 $4:$5:$6")),
    )
