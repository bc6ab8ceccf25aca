"""Date expressions for months, weeks and ages. Dates are in UTC and weeks start on Sunday."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    datediff,
    lit,
    next_day,
    substring,
    to_date,
)

UNKNOWN_PERIOD = "unknown"


def month_of(moment: Column | str) -> Column:
    """Return the month as ``yyyy-MM``, or ``unknown`` for null."""
    return coalesce(
        substring(to_date(moment).cast("string"), 1, 7), lit(UNKNOWN_PERIOD)
    )


def week_ending(moment: Column | str) -> Column:
    """Return the first Sunday after the date of ``moment``."""
    return next_day(to_date(moment), "Sunday")


def week_start(moment: Column | str) -> Column:
    """Return the last Sunday on or before the date of ``moment``."""
    return date_sub(week_ending(moment), 7)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")


def age_in_days(moment: Column | str, today: date) -> Column:
    """Count calendar days from ``moment`` to ``today``."""
    return days_between(moment, lit(today))
