"""Reporting periods relative to an explicit clock.

Reports never read the wall clock: they take ``as_of``. Calendar periods
("the last month", "the last year") start at midnight of ``as_of``'s UTC date
minus the period and end just before ``as_of``; rolling periods ("the last 24
hours", "30 days" in the document pipelines) start at the instant itself.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def as_instant(value) -> datetime:
    """Parse ``'2025-01-01'``, ``'2025-01-01 12:00'`` or a datetime as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ").replace("Z", "")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            continue
    raise ValueError(f"not a date or instant: {value!r}")


def minus_months(moment: datetime, months: int) -> datetime:
    """Calendar month arithmetic, clamping to the month's last day."""
    index = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def midnight(moment: datetime) -> datetime:
    return moment.replace(hour=0, minute=0, second=0, microsecond=0)


def calendar_period(as_of, months: int = 0, days: int = 0) -> tuple[datetime, datetime]:
    """``[midnight(as_of) - period, as_of)``."""
    end = as_instant(as_of)
    start = minus_months(midnight(end), months) - timedelta(days=days)
    return start, end


def rolling_period(as_of, hours: int = 0, days: int = 0) -> tuple[datetime, datetime]:
    """``[as_of - period, as_of)``."""
    end = as_instant(as_of)
    return end - timedelta(hours=hours, days=days), end


def within(col: Column, period: tuple[datetime, datetime]) -> Column:
    """Half-open period test; a literal range Parquet statistics can prune on."""
    start, end = period
    return (col >= F.lit(start)) & (col < F.lit(end))


def sql_ts(moment: datetime) -> str:
    """A UTC timestamp literal for the reference SQL."""
    return f"TIMESTAMPTZ '{moment.strftime('%Y-%m-%d %H:%M:%S')}+00'"
