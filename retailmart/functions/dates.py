"""Date helpers: calendar keys, look-back windows and the default "today"."""

from __future__ import annotations

import calendar as _cal
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The "current date" the business questions are asked on. The queries take it
# as a parameter so that answers do not drift with the wall clock.
DEFAULT_AS_OF = dt.date(2024, 11, 17)


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with the day clamped to the month's end."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    last = _cal.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def add_years(day: dt.date, years: int) -> dt.date:
    return add_months(day, 12 * years)


def date_key(day: dt.date) -> int:
    """The yyyyMMdd integer key of a day."""
    return day.year * 10000 + day.month * 100 + day.day


def key_date(key: int) -> dt.date:
    """The day of a yyyyMMdd integer key."""
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def date_key_col(col: Column) -> Column:
    """The yyyyMMdd integer key of a date column."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def lookback_start(as_of: str | dt.date, months: int | None) -> dt.date | None:
    """First day of an open-ended look-back: ``as_of`` minus ``months`` months."""
    if months is None:
        return None
    return add_months(to_date(as_of), -months)


def key_bounds(days: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest ``date_id`` of a calendar selection.

    The calendar has one row per day, so this is a tiny aggregate. The bounds
    are added to the fact scan as a literal range filter, which reaches the
    Parquet reader and lets it skip row groups by their statistics; the join on
    the calendar stays the exact filter.
    """
    row = days.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])
