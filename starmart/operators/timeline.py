"""Time series operators: date gap filling and point-in-time trailing windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from starmart.functions.measures import sum_columns
from starmart.operators.ordered import sort_within_groups, running_sum
from starmart.operators.rows import union_by_name
from starmart.sources.scratch import materialize


def fill_missing_dates(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bounds_filter: Column | None = None,
) -> DataFrame:
    """Return exactly one row per key and date, filling missing dates with zeros.

    The date range runs from the earliest to the latest date among the rows matching
    `bounds_filter` (default: all rows).
    """
    daily = materialize(daily, "days")
    bounds_source = daily if bounds_filter is None else daily.where(bounds_filter)
    bounds = bounds_source.agg(
        unix_date(F.min(date_col)), unix_date(F.max(date_col))
    ).first()
    start_date, end_date = (date_from_unix_date(lit(bound)) for bound in bounds)
    all_dates = explode(sequence(start_date, end_date)).alias(date_col)
    date_spine = daily.groupBy(*keys).count().select(*keys, all_dates)
    measures = [name for name in daily.columns if name not in (*keys, date_col)]
    combined = union_by_name(
        [daily.where(col(date_col).between(start_date, end_date)), date_spine]
    )
    return combined.groupBy(*keys, date_col).agg(*sum_columns(*measures))


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    at: Column,
    happened: Column,
    span: timedelta,
    values: Mapping[str, Column],
    keep: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each row, sum `values` for its key over the trailing window [`at` - `span`, `at`).

    `happened` is the event time; rows where it is null do not contribute to any sum.
    Returns the `keep` columns and one sum per value. Use integers so that the sums are exact.

    Each row emits three events against a running sum: add at `happened`, subtract `span` later,
    and query at `at`. This avoids a range join, which would be quadratic for hot keys.
    See `sort_within_groups` for `sized_by`.
    """

    def build_event(timestamp: Column, sign: int) -> Column:
        return struct(timestamp.alias("_time"), lit(sign).alias("_sign"))

    is_query = col("_sign") == 0
    row_events = array(
        build_event(at, 0), build_event(happened, 1), build_event(happened + span, -1)
    )
    events = (
        df.select("*", inline(row_events))
        .where(is_query | isnotnull("_time"))
        .select(
            *keys,
            "_time",
            # On timestamp ties, queries sort before additions and subtractions.
            F.abs("_sign").alias("_turn"),
            xxhash64(*keep).alias("_spread"),
            when(is_query, struct(*keep)).alias("_own"),
            *((value * col("_sign")).alias(name) for name, value in values.items()),
        )
    )
    return (
        sort_within_groups(events, keys, ["_time", "_turn", "_spread"], sized_by)
        .with_columns(**{name: running_sum(name) for name in values})
        .rows()
        .where(col("_turn") == 0)
        .select("_own.*", *values)
    )
