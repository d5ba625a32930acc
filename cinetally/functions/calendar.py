"""UTC calendar fields of a timestamp, independent of the session time zone.

Timestamps are instants; the day is taken from whole seconds since the epoch, so a
session set to another zone still buckets events by their UTC day, week, month and
year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_day(ts))


def utc_week_start(ts: Column) -> Column:
    """The Monday starting the ISO week (UTC) of ``ts``."""
    day = utc_day(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
