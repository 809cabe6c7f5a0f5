"""Timestamp parsing, formatting and bucketing."""

from __future__ import annotations

from datetime import datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    overlay,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_micros,
    translate,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# The ISO 8601 formats that browsers may send, extended or basic.
_DATE = r"(?:\d{4}-\d\d-\d\d|\d{8})"
_TIME = r"(?:\d\d:\d\d(?::\d\d(?:\.\d+)?)?|\d{4}(?:\d\d(?:\.\d+)?)?)"
_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_INSTANT = rf"^({_DATE}(?:\z|[T ]{_TIME}))(?:Z|({_OFFSET}))?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, not as system local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of its UTC day."""
    return datetime.combine(as_utc(dt).date(), time.min, timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal."""
    return lit(as_utc(dt))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, returning null for any other input.

    The time defaults to midnight and the offset to UTC; fractional seconds are truncated to
    microseconds. A cast is unsuitable because it accepts bare years, bare times and time zone
    names, and rejects the basic format.
    """
    digits = translate(regexp_extract(text, _ISO_INSTANT, 1), "-T :.", "")
    padded = overlay(rpad(digits, 20, "0"), lit("."), 15, 0)
    local_time = try_to_timestamp(padded, lit("yyyyMMddHHmmss.SSSSSS"))
    offset = translate(regexp_extract(text, _ISO_INSTANT, 2), ":", "")
    hhmm = rpad(offset, 5, "0").cast("bigint")
    offset_minutes = (hhmm / 100).cast("bigint") * 60 + hhmm % 100
    timestamp = timestamp_micros(
        unix_micros(local_time) - offset_minutes * MICROS_PER_MINUTE
    )
    # An offset can shift a timestamp outside years 1 to 9999, which few readers can handle.
    return when(year(timestamp).between(1, 9999), timestamp)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Text like ``2025-03-01T08:05:09.120000+00:00``, without the fraction when it is zero."""
    return replace(date_format(timestamp, ISO_FORMAT), lit(".000000"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / MICROS_PER_HOUR


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def ceil_time(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))
