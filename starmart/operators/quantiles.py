"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory.
This module counts each distinct value first, then accumulates the counts across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, isnotnull, lit, when

from starmart.operators.ordered import group_sum, sort_within_groups, running_sum


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null `value_count` and exact `median` for each key."""
    return exact_quantiles(df, keys, value_col, median=0.5)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Return the non-null `value_count` and the named quantiles for each key.

    Uses linear interpolation, so the median of an even count is the mean of the two middle values.
    """

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("value_count") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = F.max(position) % 1
        return when(weight == 0, lower).otherwise(lower * (1 - weight) + upper * weight)

    quantiles = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    grouped = _rank_distinct_values(df, keys, value_col).groupBy(*keys)
    return grouped.agg(F.max("value_count").alias("value_count"), *quantiles)


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` for each measure; equal values get equal scores.

    The score is 1 + floor(`levels` * fraction of strictly smaller values). Only each score's
    minimum value is collected. `df` is scanned several times, so pass a materialized table.
    """
    values = {name: measure.cast("double") for name, measure in measures.items()}
    unpivoted = df.withColumns(values).unpivot([], list(values), "measure", "value")
    thresholds = (
        _rank_distinct_values(unpivoted, ["measure"], "value")
        .groupBy(
            "measure", expr(f"1 + {levels} * below div value_count").alias("score")
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(values, lit(None).cast("int"))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = when(values[name] >= lower_bound, score).otherwise(scores[name])
    return df.withColumns(scores)


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return distinct values with the count of smaller ones (`below`) and group `value_count`."""
    counts = df.where(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return (
        sort_within_groups(counts, keys, [value_col], sized_by=df)
        .with_columns(through=running_sum("count"), value_count=group_sum("count"))
        .rows()
        .withColumn("below", col("through") - col("count"))
    )
