"""Calendar parts and time buckets, all in UTC (the session zone)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """Timestamp of the Monday 00:00 that starts the ISO week of ``ts``."""
    return F.date_trunc("week", ts)


def month_start(ts: Column) -> Column:
    """Timestamp of 00:00 on the first day of the month of ``ts``."""
    return F.date_trunc("month", ts)


def month_first_day(ts: Column) -> Column:
    """Date of the first day of the month of ``ts``."""
    return F.trunc(ts, "month")


def to_date(value) -> date:
    """Accept a date, a datetime or ``yyyy-MM-dd`` text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def add_months(d: date, n: int) -> date:
    """First day of the month ``n`` months after the month of ``d``."""
    k = d.year * 12 + (d.month - 1) + n
    return date(k // 12, k % 12 + 1, 1)


def last_complete_months(as_of, n: int = 1) -> tuple[date, date]:
    """The ``n`` complete calendar months before ``as_of``: ``[start, end)``."""
    end = add_months(to_date(as_of), 0)
    return add_months(end, -n), end


def recent_weeks_start(as_of, weeks: int = 8) -> date:
    """Monday of ``as_of``'s week minus ``weeks`` weeks."""
    d = to_date(as_of)
    return d - timedelta(days=d.weekday()) - timedelta(weeks=weeks)


def month_range(first, last) -> list[date]:
    """First days of every month from ``first``'s month through ``last``'s month."""
    a, b = add_months(to_date(first), 0), add_months(to_date(last), 0)
    out = []
    while a <= b:
        out.append(a)
        a = add_months(a, 1)
    return out


def ts_literal(d: date) -> Column:
    """00:00 UTC of day ``d`` as a timestamp literal."""
    return F.lit(datetime(d.year, d.month, d.day)).cast("timestamp")


def month_index(value) -> int:
    """A month as one integer (year * 12 + month - 1), so months subtract."""
    d = to_date(value)
    return d.year * 12 + d.month - 1


def month_of_index(idx: Column) -> Column:
    """The first day of the month numbered ``idx`` by ``month_index``."""
    return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
