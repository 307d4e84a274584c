"""Business day and wall-clock timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper
from tallyhouse.schemas import TIMESTAMP_TYPE

ONE_DAY = timedelta(days=1)

# Hour at which the previous day is closed.
CUTOFF_HOUR = 6

# Date formats for file names (16_01_2024) and, upper-cased, for report lines (15-JAN-24).
FILE_DATE_PATTERN = "dd_MM_yyyy"
REPORT_DATE_PATTERN = "dd-MMM-yy"


def business_day(run_date: date) -> date:
    """Return the business day that a run closes: the day before ``run_date``."""
    return run_date - ONE_DAY


def cutoff_time(run_date: date) -> datetime:
    """Return the scheduled time of the morning run on ``run_date``."""
    return datetime.combine(run_date, time(CUTOFF_HOUR))


def timestamp_literal(moment: datetime) -> Column:
    """Build a wall-clock timestamp literal. A plain ``lit`` would depend on the local time zone."""
    return F.lit(moment.isoformat()).cast(TIMESTAMP_TYPE)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return timestamp_literal(datetime.combine(day, time.min))


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``days``. The range filter is pushed down to Parquet."""
    if not days:
        return F.lit(False)
    upper_bound = timestamp_literal(datetime.combine(max(days), time.max))
    in_range = F.col(column).between(start_of_day(min(days)), upper_bound)
    return (
        in_range
        if len(days) == 1
        else in_range & F.to_date(column).isin(*map(day_of, days))
    )


def day_of(day: date) -> Column:
    """Build a date literal from its ISO string so that calendar conversion cannot shift it."""
    return F.lit(day.isoformat()).cast("date")


def calendar_day(moment: Column) -> Column:
    """Return a timestamp's date, clamped to 0001-01-01 in case subtracting from a sentinel underflows."""
    return F.when(moment < start_of_day(date.min), day_of(date.min)).otherwise(
        F.to_date(moment)
    )


def month_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal. Cast to long for whole seconds."""
    return (end - start).cast("decimal(18,6)")


def to_seconds(moment: Column) -> Column:
    """Convert a timestamp to exact seconds since 0001-01-01, for ordering and bucketing."""
    return seconds_between(timestamp_literal(datetime.min), moment)


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    whole_seconds = (moment - timestamp_literal(datetime.min)).cast("long")
    return F.floor(whole_seconds / bucket_seconds)


def format_file_date(day: date) -> str:
    """Format a date for use in file names."""
    return f"{day.day:02}_{day.month:02}_{day.year:04}"


def date_text(moment: Column, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Format a timestamp's date in upper case for reports."""
    return ascii_upper(F.date_format(F.to_date(moment), pattern))
