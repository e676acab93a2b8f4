"""Date and time Columns that do not depend on the session time zone.

Epoch seconds and stored instants are turned into UTC calendar days with integer
arithmetic, so a job gives the same days whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date_from_epoch(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """The UTC calendar day of a timestamp (an instant)."""
    return utc_date_from_epoch(F.unix_seconds(ts))


def midnight_utc(day: Column) -> Column:
    """A date as the instant of its midnight in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def epoch_of_day(day: _dt.date) -> int:
    """Epoch seconds of midnight UTC on a Python date."""
    return int(_dt.datetime(day.year, day.month, day.day,
                            tzinfo=_dt.timezone.utc).timestamp())


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def local_hour(epoch_seconds: Column, tz: str) -> Column:
    """Hour of day (0-23) of an epoch instant in a named time zone, DST applied.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant;
    reading the shifted value back as raw epoch seconds keeps the result free of the
    session time zone.
    """
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), tz))
    return F.floor(F.pmod(shifted, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def local_date_from_epoch(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """The calendar day of an epoch instant in a named time zone."""
    if tz == "UTC":
        return utc_date_from_epoch(epoch_seconds)
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), tz))
    return utc_date_from_epoch(shifted)


def window_start_epoch(as_of: Column, days: int = 1) -> Column:
    """Epoch seconds of midnight UTC ``days`` before the ``as_of`` day."""
    return F.unix_date(F.date_sub(as_of, days)).cast("long") * SECONDS_PER_DAY


def numeric_count(value: Column) -> Column:
    """A count as a double for charts; text that is not a number becomes null."""
    return value.try_cast("double")


def bucket_label(day: Column) -> Column:
    """The historical label of a day bucket: the day after the bucket's closing day."""
    return F.date_add(day, 1)
