"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from starmart.operators.ordered import sort_within_groups, last_non_null
from starmart.operators.rows import drop_incomplete, union_by_name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df` on same-named keys. Null keys never match.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. Deduplicating on the join key just before the
    join, or grouping by it afterwards, silently disables this. Joining on temporary copies of the
    keys avoids both cases, at the cost of one extra shuffle of `lookup_df`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # The planner resolves aliases, but does not simplify greatest(k, k) to k.
    left_keys, right_keys = (
        {f"_{side}_{k}": greatest(k, k) for k in keys} for side in ("left", "right")
    )
    conditions = [col(a) == col(b) for a, b in zip(left_keys, right_keys)]
    joined = df.withColumns(left_keys).join(
        lookup_df.withColumns(right_keys).drop(*keys), conditions, how
    )
    return joined.drop(*left_keys, *right_keys)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest version of its key where `valid_from_col` <= `as_of_col`.

    Unmatched rows get nulls. Both inputs are unioned into one timeline per key, so the cost grows
    with the sum of their sizes rather than the product, as it would for a range join. `sized_by`
    estimates the group sizes of both inputs combined; see `sort_within_groups`.
    """
    version_cols = [name for name in versions.columns if name not in keys]

    def to_timeline(
        source: DataFrame, time_col: str, priority: int, alias: str, cols: list[str]
    ) -> DataFrame:
        return source.select(
            *keys,
            col(time_col).alias("_time"),
            lit(priority).alias("_turn"),
            xxhash64(*cols).alias("_spread"),
            struct(*cols).alias(alias),
        )

    valid_versions = drop_incomplete(versions, [*keys, valid_from_col])
    timeline = union_by_name(
        [
            to_timeline(valid_versions, valid_from_col, 0, "_version", version_cols),
            to_timeline(df, as_of_col, 1, "_own", df.columns),
        ]
    )
    return (
        sort_within_groups(timeline, keys, ["_time", "_turn", "_spread"], sized_by)
        .with_columns(_known=last_non_null("_version"))
        .rows()
        .where(col("_turn") == 1)
        .select("_own.*", "_known.*")
    )
