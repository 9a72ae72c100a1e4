"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def quarter(col: Column | str) -> Column:
    return F.quarter(col).cast("bigint")


def weekday_sunday_zero(col: Column | str) -> Column:
    """Weekday with Sunday 0, Monday 1 ... Saturday 6."""
    return (F.dayofweek(col) - 1).cast("bigint")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when (year, month, day) is not a real date.

    Built from the first of the month plus ``day - 1`` after checking the
    day against the month's length: arithmetic instead of formatting and
    parsing a date string for every row. Every month has the first 28 days.
    """
    valid_month = month.between(1, 12)
    first = F.make_date(year, F.when(valid_month, month), F.lit(1))
    valid_day = day.between(F.lit(1), F.dayofmonth(F.last_day(first)))
    return F.when(valid_month & day.between(1, 28), F.make_date(year, month, day)).when(
        valid_month & valid_day, F.date_add(first, day - 1)
    )


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months between two first-of-month dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
