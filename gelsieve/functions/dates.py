"""Date bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def half_year_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp's half-year in UTC (1 January or 1 July)."""
    date = utc_date(timestamp)
    return F.add_months(
        F.trunc(date, "year"), F.when(F.month(date) > 6, 6).otherwise(0)
    )
