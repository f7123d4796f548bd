"""Calendar column functions.

A month is represented by its first day (``DateType``). All helpers are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(value) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_col(value), "month")


def month_diff(end, start) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    e, s = as_col(end), as_col(start)
    return (F.lit(12) * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("int")


def days_in_month(value) -> Column:
    return F.dayofmonth(F.last_day(as_col(value)))


def month_spine(start, end) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive; empty when ``end`` is earlier."""
    s, e = as_col(start), as_col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def day_spine(start, end) -> Column:
    """Array of days from ``start`` to ``end`` inclusive; empty when ``end`` is earlier."""
    s, e = as_col(start), as_col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def minus_days(ts, days: int) -> Column:
    """Exact duration arithmetic on a timestamp (no time-zone shifts)."""
    return as_col(ts) - F.make_dt_interval(F.lit(days))


def before_day_after(ts, day: dt.date) -> Column:
    """``ts`` earlier than the start (UTC) of the day after ``day``: the same test as
    ``utc_date(ts) <= day`` but on the raw column, so Parquet scans can skip row groups."""
    bound = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return as_col(ts) < F.lit(bound)
