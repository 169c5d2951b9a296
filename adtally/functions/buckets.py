"""Time buckets aligned to 1970-01-01 00:00:00 UTC.

All buckets are computed from epoch microseconds, so days and hours are UTC days
and hours even when the session time zone is not UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling ``seconds``-long bucket holding ``ts``.

    Integer arithmetic on epoch microseconds, so it is exact for any length and
    for times before 1970 (floor, not truncation).
    """
    width = F.lit(int(seconds * 1_000_000)).cast("bigint")
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    width = F.lit(86_400_000_000).cast("bigint")
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, width)) / width).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return bucket_start(ts, 3600)


def utc_instant(value: datetime | str) -> Column:
    """A literal instant; text and naive datetimes are read as UTC, not session time."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
