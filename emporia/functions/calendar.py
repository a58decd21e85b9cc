"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp; the session time zone is pinned to UTC."""
    return F.to_date(_col(ts))


def day_of_week_number(d: str | Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(d))


def day_of_week_name(d: str | Column) -> Column:
    """English weekday name, e.g. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), "Weekend").otherwise("Weekday")


def calendar_columns(d: str | Column) -> list[Column]:
    """Year, quarter, month, English month name, weekday (1 = Sunday), weekday name, weekend flag."""
    day = _col(d)
    return [
        F.year(day).alias("calender_year"),
        F.quarter(day).alias("calender_quarter"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        day_of_week_number(day).alias("day_of_week_number"),
        day_of_week_name(day).alias("day_of_week_name"),
        is_weekend(day).alias("is_weekend"),
    ]
