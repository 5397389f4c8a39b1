"""UTC time buckets that do not depend on the session time zone.

Ledger times are epoch seconds as doubles. A day is ``floor(time / 86400)``
days after 1970-01-01; an hour or minute is a timestamp instant, so the values
are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Epoch seconds of the years 1 to 9999; a time outside, such as one in microseconds, has no day.
FIRST, LAST = -62_135_596_800, 253_402_300_799


def _in_calendar(epoch_seconds: Column) -> Column:
    return F.when(epoch_seconds.between(FIRST, LAST), epoch_seconds)


def utc_day(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(_in_calendar(epoch_seconds) / 86400).cast("int"))


def utc_floor(epoch_seconds: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(_in_calendar(epoch_seconds) / seconds) * seconds)


def utc_hour(epoch_seconds: Column) -> Column:
    return utc_floor(epoch_seconds, 3600)


def utc_minute(epoch_seconds: Column) -> Column:
    return utc_floor(epoch_seconds, 60)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def timestamp_hour(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)


def timestamp_minute(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 60_000_000) * 60_000_000)
