"""Reporting windows and period keys.

A window is a half-open range [start, end) on ``created_at``.  Filters are
always written on the raw timestamp so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(day) -> dt.date:
    day = as_date(day)
    return dt.date(day.year, day.month, 1)


def month_window(month_key: str) -> tuple[dt.date, dt.date]:
    """The whole calendar month named ``yyyyMM``."""
    start = dt.date(int(month_key[:4]), int(month_key[4:6]), 1)
    return start, add_months(start, 1)


def reporting_window(as_of) -> tuple[dt.date, dt.date]:
    """Month-to-date window of a scheduled run on ``as_of``.

    The window starts on the first day of the month that contains the day
    before ``as_of`` and ends at ``as_of`` (excluded).  A run on the first of a
    month therefore covers the whole previous month.
    """
    as_of = as_date(as_of)
    start = month_start(as_of - dt.timedelta(days=1))
    return start, as_of


def month_keys(first: str, last: str) -> list[str]:
    """All ``yyyyMM`` keys from ``first`` to ``last`` inclusive."""
    start, _ = month_window(first)
    stop, _ = month_window(last)
    keys = []
    while start <= stop:
        keys.append(start.strftime("%Y%m"))
        start = add_months(start, 1)
    return keys


def in_window(ts: str | Column, start, end) -> Column:
    """``start <= ts < end`` with the bounds as zone-less timestamp literals (pushable).

    The bounds are made from text, so they don't depend on the time zone of the machine.
    """
    column = F.col(ts) if isinstance(ts, str) else ts
    lower = F.lit(as_date(start).isoformat()).cast("timestamp_ntz")
    upper = F.lit(as_date(end).isoformat()).cast("timestamp_ntz")
    return (column >= lower) & (column < upper)


def period_start(ts: str | Column, grain: str) -> Column:
    """First day of the calendar month (``grain='month'``) or the day itself (``'day'``)."""
    column = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(column)
    if grain == "month":
        return F.trunc(day, "month")
    if grain == "day":
        return day
    raise ValueError(f"unknown grain {grain!r}")


def month_key(day: str | Column) -> Column:
    column = F.col(day) if isinstance(day, str) else day
    return F.date_format(column, "yyyyMM")
