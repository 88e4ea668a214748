"""Time arithmetic on epoch milliseconds, always in UTC regardless of the session time zone.

Window bounds are computed in Python so they are pushed down to the Parquet scan as literals.
"""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
# Sentinel month for timestamps that are null or outside 2000-2099, so outliers cannot inflate month cardinality.
NO_MONTH = 0
_SUPPORTED_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def start_of_day_ms(day: date) -> int:
    """Return the start of `day` in epoch milliseconds."""
    return (day - _EPOCH.date()).days * DAY_MS


def days_before(now: datetime, days: int) -> int:
    return to_epoch_ms(now) - days * DAY_MS


def months_before(now: datetime, months: int) -> int:
    """Subtract calendar months from `now`, keeping the time of day and clamping to the month's last day."""
    now = now.astimezone(UTC)
    year, month = divmod(now.year * 12 + now.month - 1 - months, 12)
    day = min(now.day, calendar.monthrange(year, month + 1)[1])
    return to_epoch_ms(now.replace(year=year, month=month + 1, day=day))


def get_report_windows(now: datetime, cutoff: date) -> dict[str, int]:
    """Return the exclusive lower bound of each report window, keyed by name. Windows have no upper bound."""
    return {
        "cutoff": start_of_day_ms(cutoff),
        "month": months_before(now, 1),
        "week": days_before(now, 7),
        "day": days_before(now, 1),
    }


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).try_cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a yyyyMM integer, or `NO_MONTH` if null or out of range."""
    day = utc_date(epoch_ms)
    return F.when(
        day.between(*_SUPPORTED_DATE_RANGE), 100 * F.year(day) + F.month(day)
    ).otherwise(NO_MONTH)


def months_after(epoch_ms: int) -> set[int]:
    """Return all possible `utc_month` values for timestamps after `epoch_ms`."""
    start = _EPOCH + timedelta(milliseconds=epoch_ms)
    months = (
        100 * year + month
        for year in range(start.year, _SUPPORTED_DATE_RANGE[1].year + 1)
        for month in range(1, 13)
    )
    return {
        NO_MONTH,
        *(month for month in months if month >= 100 * start.year + start.month),
    }


def first_report_date(epoch_ms: Column) -> Column:
    """Round a timestamp up to midnight to get the date of the first daily report that can include it."""
    return F.date_from_unix_date(F.ceil(epoch_ms / DAY_MS).try_cast("int"))
