"""Time helpers that give UTC results whatever the session time zone is.

Days and hours are computed from epoch offsets, not from the session zone, so
a job produces the same partitions on every cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
# Seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a DATE holds.
_MIN_SECONDS = -62_135_596_800
_MAX_SECONDS = 253_402_300_799

# 'yyyy-MM-dd', optionally followed by a space or 'T', HH:mm:ss, an optional
# fraction and an optional 'Z'.
STATDATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?)?\z"


def int_div(c: Column, n: int) -> Column:
    """Integer division truncating toward zero, like Java's ``/`` on longs."""
    return F.call_function("div", c, F.lit(n))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, as DATE."""
    days = F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """TIMESTAMP truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_day_of_millis(ms: Column) -> Column:
    """'yyyy-MM-dd' of epoch milliseconds: the UTC date of ``ms div 1000`` seconds.

    Null for null input or for instants outside the years 1 to 9999.
    """
    secs = int_div(ms, 1000)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    return F.when(secs.between(_MIN_SECONDS, _MAX_SECONDS), day.cast("string"))


def utc_date_of_millis(ms: Column) -> Column:
    """'yyyy-MM-dd' of the UTC day that holds epoch milliseconds, before 1970 too.

    Null for null input or for instants outside the years 1 to 9999.
    """
    day_ms = 86_400_000
    days = int_div(ms, day_ms) - (ms % day_ms < 0).cast("int")
    in_range = days.between(_MIN_SECONDS // 86_400, _MAX_SECONDS // 86_400)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")).cast("string"))


def statdate_day(text: Column) -> Column:
    """Day partition ('yyyy-MM-dd') of a statdate text, or null.

    Only the forms in ``STATDATE_PATTERN`` count; a bare time, 'yyyy/MM/dd'
    or junk give null, as does an impossible calendar date.
    """
    day = F.regexp_extract(text, STATDATE_PATTERN, 1)
    valid = F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).isNotNull()
    return F.when(text.rlike(STATDATE_PATTERN) & valid, day)


def day_number(day: Column) -> Column:
    """Days since 1970-01-01 of a 'yyyy-MM-dd' text; null when not a date."""
    return F.unix_date(F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))))


def partition_time(day: Column) -> Column:
    """Midnight UTC of a 'yyyy-MM-dd' partition value, as TIMESTAMP."""
    return F.timestamp_micros(day_number(day).cast("bigint") * F.lit(_US_PER_DAY))


def utc_timestamp(text: str) -> Column:
    """TIMESTAMP literal of 'yyyy-MM-dd[ HH:mm:ss]' read as UTC, whatever the session zone."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))
