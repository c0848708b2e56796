"""Date and time arithmetic on timezone-naive (wall-clock) timestamps.

Spark's `date_format`, `date_trunc` and `timestamp_diff` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    datediff,
    dayofmonth,
    dayofweek,
    elt,
    hour,
    lit,
    month,
    quarter,
    substring,
    timestamp_add,
    to_date,
    trunc,
    try_subtract,
    year,
)

EPOCH = "1970-01-01"
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, SATURDAY = 1, 7


def timestamp_ntz_literal(value: str | date) -> Column:
    """Create a TIMESTAMP_NTZ literal from an ISO string, date or naive datetime."""
    return lit(str(value)).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), truncate_to_day(timestamp).cast("timestamp_ntz")
    )


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM', or 'unknown' if null. Safe to use as a directory name."""
    return coalesce(
        substring(truncate_to_day(timestamp).cast("string"), 1, 7), lit("unknown")
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return signed calendar days from `start` to `end`; 23:59 to 00:01 the next day is 1."""
    return datediff(truncate_to_day(end), truncate_to_day(start))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the signed wall-clock duration from `start` to `end` in microseconds."""
    return call_function(
        "div", try_subtract(end, start), lit(timedelta(microseconds=1))
    )


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from `start` to `end` in fractional 24-hour days."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return elapsed_micros(timestamp_ntz_literal(EPOCH), timestamp)


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return date dimension attributes by name. `day_of_week` is 1 (Sunday) to 7 (Saturday)."""
    day_of_week = dayofweek(date_col)
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "quarter": quarter(date_col),
        "day_of_week": day_of_week,
        "day_name": elt(day_of_week, *map(lit, DAY_NAMES)),
        "is_weekend": coalesce(day_of_week.isin(SUNDAY, SATURDAY), lit(False)),
    }
