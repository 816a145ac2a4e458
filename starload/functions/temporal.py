"""Expressions for dates and local (wall-clock) times.

Request open and close times are in the city's local time, with no time zone. Nothing here depends
on the session time zone, so every day has 24 hours and times in the DST gap are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import UNKNOWN_KEY

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# yyyy-MM-dd HH:mm:ss. A plain cast would also accept a bare date, fractional seconds or a zone.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def start_of_day(date: Column) -> Column:
    """Return the timestamp for midnight at the start of a date."""
    return date.cast("timestamp_ntz")


def at_time(date: Column, millis: Column) -> Column:
    """Combine a date and milliseconds since midnight into a timestamp. Null ``millis`` means 0."""
    return F.timestamp_add(
        "MILLISECOND", F.coalesce(millis, F.lit(0)), start_of_day(date)
    )


def epoch_seconds(moment: Column) -> Column:
    """Convert a local timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (moment - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a local timestamp."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def millis_of_day(moment: Column) -> Column:
    """Return milliseconds since midnight, at whole-second precision."""
    return F.pmod(epoch_seconds(moment), F.lit(SECONDS_PER_DAY)) * 1000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a time-zone-aware timestamp, such as an audit time."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def time_parts(second_of_day: Column) -> tuple[Column, Column, Column]:
    """Split seconds since midnight into hour, minute and second."""
    hour = F.floor(second_of_day / SECONDS_PER_HOUR)
    return hour, F.floor(second_of_day / 60) % 60, second_of_day % 60


def clock_text(millis: Column) -> Column:
    """Format milliseconds since midnight as ``HH:mm:ss``."""
    parts = time_parts(F.floor(millis / 1000))
    hour, minute, second = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return F.concat(hour, F.lit(":"), minute, F.lit(":"), second)


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def time_key(second_of_day: Column) -> Column:
    """Convert seconds since midnight to an HHmmss integer key."""
    hour, minute, second = time_parts(second_of_day)
    return hour * 10_000 + minute * 100 + second


def key_parts(key: Column) -> tuple[Column, Column, Column]:
    """Split a yyyyMMdd or HHmmss key into its three parts, all null for the unknown key."""
    known_key = F.when(key != UNKNOWN_KEY, key)
    return F.floor(known_key / 10_000), F.floor(known_key / 100) % 100, known_key % 100


def seconds_of_time_key(key: Column) -> Column:
    """Convert an HHmmss key to seconds since midnight. The unknown key maps to 0."""
    hour, minute, second = key_parts(key)
    return F.coalesce(hour * SECONDS_PER_HOUR + minute * 60 + second, F.lit(0))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
