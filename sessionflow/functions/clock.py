"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. The functions in this module are
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
WALL_CLOCK_PATTERN = rf"^{_DATE} \d\d:\d\d:\d\d\z"
_ISO_PATTERN = rf"^{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?{_UTC_OFFSET}?)?\z"

# Offsets from the minimum timestamp are never negative, so truncating them always rounds down.
MIN_TIMESTAMP = "0001-01-01"
_UNIX_EPOCH = "1970-01-01"
# Browsers store visit times as microseconds since this epoch, in UTC.
_BROWSER_EPOCH = "1601-01-01"
# Exclusive bound: time zone conversion could overflow the four-digit year range beyond this.
_TIMESTAMP_UPPER_BOUND = "9999-01-01"


def parse_wall_clock(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def wall_clock_to_epoch(ts: Column) -> Column:
    """Convert a wall-clock timestamp to Unix epoch seconds, treating it as UTC."""
    return seconds_between(F.lit(_UNIX_EPOCH).cast("timestamp_ntz"), ts)


def to_seconds(ts: Column) -> Column:
    """Convert a timestamp to non-negative whole seconds since ``MIN_TIMESTAMP``."""
    return (ts - F.lit(MIN_TIMESTAMP).cast("timestamp_ntz")).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since ``MIN_TIMESTAMP`` to a timestamp."""
    return F.timestamp_add(
        "SECOND", seconds, F.lit(MIN_TIMESTAMP).cast("timestamp_ntz")
    )


def floor_time(ts: Column, interval_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its second (1), minute (60) or hour (3600)."""
    elapsed = to_seconds(ts)
    return from_seconds(elapsed - elapsed % interval_seconds)


def day_name(weekday: Column) -> Column:
    """Return the English name of a weekday index, where Monday is 0."""
    return F.lit(list(DAY_NAMES))[weekday]


def parse_iso_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, ignoring any UTC offset; return null if invalid."""
    without_offset = F.regexp_replace(text, rf"{_UTC_OFFSET}\z", "")
    return F.when(text.rlike(_ISO_PATTERN), without_offset.try_cast("timestamp_ntz"))


def parse_iso_offset(text: Column) -> Column:
    """Parse the UTC offset of an ISO 8601 timestamp as an interval; return null if absent."""
    offset = F.regexp_substr(text, F.lit(rf"{_UTC_OFFSET}\z"))
    return F.replace(offset, F.lit("Z"), F.lit("+00:00")).try_cast(
        "interval hour to minute"
    )


def epoch_to_utc(seconds: Column) -> Column:
    """Convert Unix epoch seconds to UTC, rounded to microseconds; null if NaN or out of range."""
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * 1_000_000 + F.rint((seconds - whole_seconds) * 1e6).cast(
        "long"
    )
    utc = F.timestamp_add(
        "MICROSECOND", micros, F.lit(_UNIX_EPOCH).cast("timestamp_ntz")
    )
    return F.when(F.abs(seconds) < 1e12, utc)


def utc_to_local(utc: Column, time_zone: Column) -> Column:
    """Convert UTC to local time in ``time_zone``; return null outside the years 1970 to 9998."""
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (_UNIX_EPOCH, _TIMESTAMP_UPPER_BOUND)
    )
    return F.when(
        (utc >= start) & (utc < end), F.convert_timezone(F.lit("UTC"), time_zone, utc)
    )


def browser_time_to_local(micros: Column, time_zone: Column) -> Column:
    """Convert a browser visit time to local time in ``time_zone``, truncated to whole seconds.

    Timestamps before 1970 stay in UTC, so the "never visited" sentinel 0 always maps to
    1601-01-01 00:00:00. Negative values and timestamps after the year 9998 return null.
    """
    truncated_micros = F.when(micros >= 0, micros - micros % 1_000_000)
    utc = F.timestamp_add(
        "MICROSECOND", truncated_micros, F.lit(_BROWSER_EPOCH).cast("timestamp_ntz")
    )
    is_before_unix_epoch = utc < F.lit(_UNIX_EPOCH).cast("timestamp_ntz")
    return F.when(is_before_unix_epoch, utc).otherwise(utc_to_local(utc, time_zone))
