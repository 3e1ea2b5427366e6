"""Time-of-day and calendar date features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
    when,
)

# Time bands as (name, start hour, end hour), inclusive; any other hour is late evening.
TIME_BANDS = (
    ("night", 0, 5),
    ("morning_peak", 6, 9),
    ("daytime", 10, 15),
    ("evening_peak", 16, 19),
)


def time_band(hour: Column) -> Column:
    """Map an hour to its time band, or `unknown` if the hour is null."""
    band = when(hour.isNull(), "unknown")
    for name, start_hour, end_hour in TIME_BANDS:
        band = band.when(hour.between(start_hour, end_hour), name)
    return band.otherwise("late_evening")


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date)


def is_weekend(date: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0 (including for null)."""
    return when(day_of_week(date) >= 5, 1).otherwise(0)


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp's UTC date, ignoring the session time zone."""
    date = date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    return date_sub(date, day_of_week(date))
