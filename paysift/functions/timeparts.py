"""Calendar parts of a timestamp in UTC, independent of the session time zone.

A timestamp is an instant; its UTC day is derived from epoch seconds, so
the answer does not change with `spark.sql.session.timeZone`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_day(ts))


def utc_month_number(ts: Column) -> Column:
    return F.month(utc_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_DAY)) / 3600).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 for Monday to 7 for Sunday."""
    return (F.weekday(utc_day(ts)) + 1).cast("int")


def minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes from `earlier` to `later`, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000).cast("bigint")


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Complete days from `earlier` to `later`, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 86_400_000_000).cast("int")
