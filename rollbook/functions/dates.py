"""Helpers for dates and timestamps that the warehouse stores as local strings without a time zone.

A value is *valid* if it has the standard format in ASCII digits and is an existing calendar date
and 24-hour time. Anything else parses to null. No result depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    substring,
    timestamp_add,
    unix_seconds,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# 0001-01-01 is a Monday, so weeks counted from it run Monday to Sunday.
_FIRST_MONDAY = "DATE '0001-01-01'"


def day_text(timestamp: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd`` prefix (first 10 characters) of a timestamp string."""
    return substring(timestamp, 1, 10)


def month_text(timestamp: Column | str) -> Column:
    """Extract the ``yyyy-MM`` prefix (first 7 characters) of a date or a timestamp string."""
    return substring(timestamp, 1, 7)


def time_text(timestamp: Column | str) -> Column:
    """Truncate a timestamp string to whole seconds (first 19 characters)."""
    return substring(timestamp, 1, 19)


def on_or_before(column: str, cutoff_date: date) -> Column:
    """Check that the date prefix of ``column`` is at most ``cutoff_date``, compared as strings.

    Comparing the raw column allows predicate pushdown to the Parquet scan: a string's first ten
    characters are at most ``2018-01-31`` if and only if the string sorts before ``2018-01-32``.
    """
    cutoff = cutoff_date.isoformat()
    return col(column) < cutoff[:-1] + chr(ord(cutoff[-1]) + 1)


def parse_date(text: Column) -> Column:
    """Parse a date, returning null unless the whole string is a valid ``yyyy-MM-dd``."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_prefix(timestamp: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` to a date, or null if invalid."""
    return parse_date(day_text(timestamp))


def parse_epoch_seconds(timestamp: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` to wall-clock epoch seconds, or null if invalid."""
    text = time_text(timestamp)
    elapsed = text.try_cast("timestamp_ntz") - expr(_EPOCH)
    return when(text.rlike(f"^{_DATE_PATTERN} {_TIME_PATTERN}"), elapsed.cast("long"))


def parse_epoch_minutes(timestamp: Column | str) -> Column:
    """Parse a 16-character ``yyyy-MM-dd HH:mm`` to wall-clock epoch minutes, or null if invalid."""
    return (parse_epoch_seconds(concat(timestamp, lit(":00"))) / 60).cast("long")


def format_epoch_seconds(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``; inverse of :func:`parse_epoch_seconds`."""
    return timestamp_add("SECOND", seconds, expr(_EPOCH)).cast("string")


def format_temporal_column(column: str, data_type: str, time_zone: str) -> Column:
    """Format a date or timestamp column as a string, truncated to whole seconds.

    The ``timestamp`` type is converted to ``time_zone``; the other types have no time zone.
    """
    value = col(column)
    if data_type == "timestamp":
        utc = timestamp_add("SECOND", unix_seconds(value), expr(_EPOCH))
        value = convert_timezone(lit("UTC"), lit(time_zone), utc)
    return time_text(value.cast("string"))


def day_number(day: Column | str) -> Column:
    """Return the number of days since 0001-01-01."""
    return datediff(day, expr(_FIRST_MONDAY))


def date_from_day_number(day_index: Column) -> Column:
    """Convert a :func:`day_number` back to a date."""
    return date_add(expr(_FIRST_MONDAY), day_index.cast("int"))


def week_number(day: Column | str) -> Column:
    """Return the index of a date's Monday-to-Sunday week; it does not reset each year."""
    return floor(day_number(day) / 7).cast("int")


def week_start(week_index: Column) -> Column:
    """Return the Monday of a :func:`week_number`."""
    return date_from_day_number(week_index * 7)


def years_since(timestamp: Column | str, year: int) -> Column:
    """Return ``year`` minus the timestamp's year, or null unless it starts with four digits."""
    digits = substring(timestamp, 1, 4)
    return when(digits.rlike("^[0-9]{4}"), year - digits.try_cast("int"))
