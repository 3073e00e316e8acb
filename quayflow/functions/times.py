"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime | date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit(datetime)`` would apply the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal, or null if either is null.

    Avoids ``timestampdiff``, which truncates the result and converts its inputs to the session
    time zone, where daylight saving transitions can shift them.
    """
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return seconds_between(start, end).cast("double") / 3600


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    date_col = F.to_date(timestamp)
    return F.year(date_col) * 12 + F.month(date_col) - 1
