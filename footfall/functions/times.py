"""Conversions between log timestamps, local times, dates and epoch milliseconds.

Local times are ``timestamp_ntz`` values, and every conversion uses an explicit time zone, so no result depends on
the Spark session's time zone or its daylight saving gaps.
"""

import re
import time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    find_in_set,
    lit,
    replace,
    substring,
    timestamp_millis,
    unix_seconds,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS

# Timestamps are stored as 64-bit microseconds; this bound leaves room to add a window or a UTC offset.
MAX_TIME_MS = 9_200_000_000_000_000
# Up to this instant (9999-12-31 00:00 UTC), the year has four digits in every time zone.
MAX_CALENDAR_MS = 253_402_214_400_000

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_LOCAL_TIME = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SERVER_CLOCK = r"^\[\d\d/\w\w\w/\d\d\d\d:\d\d:\d\d:\d\d\z"
_SERVER_OFFSET = r"^[+-]\d\d[0-5]\d\]\z"
_MAX_UTC_OFFSET = 1800


def wall_clock_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def _fixed_offset_seconds(zone: str) -> int | None:
    """Parse a ``+hh:mm`` zone into seconds, else None. Adding an offset is far cheaper than a per-row zone lookup."""
    match = re.fullmatch(r"([+-])([01][0-9]):([0-5][0-9])", zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return (int(hours) * 3600 + int(minutes) * 60) * (-1 if sign == "-" else 1)


def _local_epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_local_seconds(local_time: Column) -> Column:
    """Convert a local time to wall-clock seconds since 1970-01-01, treating every day as 24 hours."""
    return (local_time - _local_epoch()).cast("long")


def from_local_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds to a local time; the inverse of :func:`to_local_seconds`."""
    return _local_epoch() + seconds.cast("interval second")


def parse_local_time(text: Column) -> Column:
    """Parse a local time in strict ``yyyy-MM-dd HH:mm:ss`` format; null for other formats and invalid times."""
    return when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def parse_server_time(time_token: Column, offset_token: Column) -> Column:
    """Parse the tokens ``[dd/MMM/yyyy:HH:mm:ss`` and ``+hhmm]`` into epoch milliseconds; null if malformed or invalid.

    The parts are rearranged into ISO order and cast, which is faster than parsing with a datetime pattern.
    """
    month = find_in_set(time_token.substr(5, 3), lit(_MONTHS)).cast("string")
    date = concat_ws("-", time_token.substr(9, 4), month, time_token.substr(2, 2))
    local_time = concat_ws(" ", date, time_token.substr(14, 8)).try_cast(
        "timestamp_ntz"
    )
    hhmm = offset_token.substr(1, 5).try_cast("int")
    offset_seconds = (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60
    well_formed = (
        time_token.rlike(_SERVER_CLOCK)
        & offset_token.rlike(_SERVER_OFFSET)
        & (F.abs(hhmm) <= _MAX_UTC_OFFSET)
    )
    return when(
        well_formed, (to_local_seconds(local_time) - offset_seconds) * SECOND_MS
    )


def to_epoch_ms(local_time: Column, zone: str) -> Column:
    """Convert a local time in ``zone`` to epoch milliseconds."""
    offset = _fixed_offset_seconds(zone)
    if offset is None:
        return (
            to_local_seconds(convert_timezone(lit(zone), lit("UTC"), local_time))
            * SECOND_MS
        )
    return (to_local_seconds(local_time) - offset) * SECOND_MS


def to_local_time(time_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to local time in ``zone``, truncated to seconds; null outside the timestamp range."""
    valid_time_ms = when(time_ms.between(-MAX_TIME_MS, MAX_TIME_MS), time_ms)
    seconds = unix_seconds(timestamp_millis(valid_time_ms))
    offset = _fixed_offset_seconds(zone)
    if offset is None:
        return convert_timezone(lit("UTC"), lit(zone), from_local_seconds(seconds))
    return from_local_seconds(seconds + offset)


def format_local_time(time_ms: Column, zone: str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    return to_local_time(time_ms, zone).cast("string")


def format_day(date_or_local_time: Column) -> Column:
    """Format a date or local time as a ``yyyyMMdd`` partition value."""
    return replace(date_or_local_time.cast("date").cast("string"), lit("-"))


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format; null for other formats and invalid dates."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"^[0-9]{8}\z"), iso_date.try_cast("date"))
