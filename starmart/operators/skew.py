"""Detect skewed keys and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when, xxhash64

from starmart.operators.rows import count_by

# Up to this size, sorting a group in one task is faster than splitting it across partitions.
LARGE_GROUP_ROWS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find the values that make up at least `min_share` of all non-null values.

    Returns each `value`, its `row_count` and the total non-null `value_count`.

    A Misra-Gries sketch with 2 / `min_share` counters finds candidates with no false negatives.
    A second pass counts only those, so the full set of distinct values is never shuffled.
    """
    values = df.select(value.alias("value")).where(isnotnull("value"))
    (candidates,) = values.freqItems(["value"], min_share / 2).first()
    return (
        count_by(
            values, when(col("value").isin(candidates), col("value")).alias("value")
        )
        .withColumn("value_count", F.sum("row_count").over(Window.partitionBy()))
        .where(
            isnotnull("value") & (col("row_count") / col("value_count") >= min_share)
        )
    )


def build_skewed_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the skewed `keys` in `df`, or None if there are none.

    A skewed key has more rows than the average shuffle partition, which bounds the number of
    keys collected to the driver.
    """
    key_hash = xxhash64(*keys)
    group_sizes = count_by(df, key_hash.alias("group"))
    avg_partition_rows = group_sizes.agg(
        F.sum("row_count") / get_shuffle_partitions(df)
    ).scalar()
    skewed = group_sizes.where(
        col("row_count") > greatest(avg_partition_rows, lit(LARGE_GROUP_ROWS))
    )
    skewed_hashes = [row.group for row in skewed.collect()]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None
