"""Calendar keys taken from wall-clock (zone-less) timestamps.

Trip times are ``timestamp_ntz``: every function here reads them as the
local wall clock, so the session time zone and clock changes never shift a
trip to another hour or date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts)


def day_of_week(ts: Column | str) -> Column:
    """Day of week as an int, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(ts)


def day_name(ts: Column | str) -> Column:
    """English three-letter weekday name, 'Mon' ... 'Sun'."""
    return F.date_format(ts, "E")


def is_weekend_day(dow: Column | str) -> Column:
    """1 for Sunday (1) or Saturday (7), else 0; 0 for NULL."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.coalesce(dow.isin(1, 7), F.lit(False)).cast("int")


def is_weekend_name(name: Column | str) -> Column:
    """1 for 'Sat' or 'Sun', else 0; 0 for NULL."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(name.isin("Sat", "Sun"), F.lit(False)).cast("int")


def week_start(ts: Column | str) -> Column:
    """Monday of the week holding the timestamp, as a date."""
    return F.to_date(F.date_trunc("week", ts))


def epoch_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``.

    Computed as a zone-less difference, so it never depends on the session
    time zone or on clock changes.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
