"""Filter, deduplicate, aggregate and union rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnan,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from starmart.functions.dates import EPOCH, timestamp_ntz_literal
from starmart.functions.parsing import named


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by `columns` and return each group's `row_count`."""
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def aggregate_rows(
    df: DataFrame, row_aggs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of column names to aggregates, in a single pass."""
    structs = (
        struct(*(expr.alias(name) for name, expr in aggs.items())) for aggs in row_aggs
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether none of `columns` is null or NaN. Empty strings do not count as missing."""
    conditions = [named(name).isNotNull() for name in columns]
    float_types = (FloatType, DoubleType)
    conditions += [
        ~isnan(named(c))
        for c in columns
        if isinstance(df.schema[c].dataType, float_types)
    ]
    return reduce(operator.and_, conditions)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (default: all). Supports Parquet pushdown."""
    return df.where(is_complete(df, columns or df.columns))


def latest_first(timestamp_col: str) -> Column:
    """Return a sort key that makes `deduplicate_by_key` prefer the latest timestamp."""
    return timestamp_ntz_literal(EPOCH) - col(timestamp_col)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Deterministically keep one row per key. Null keys form one group.

    Picks the first row ordered by `prefer`, then by the non-key columns from left to right, all
    ascending with nulls last. Partial aggregation shuffles at most one row per key and task.

    `keep` lists the non-key columns to return. Columns to their right cannot affect the
    result, so they are pruned from the scan.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    keep = non_key_cols if keep is None else keep
    if not keep:
        return df.select(*keys).distinct()
    sort_cols = non_key_cols[: max(map(non_key_cols.index, keep)) + 1]
    sort_exprs = {f"_prefer_{i}": expr for i, expr in enumerate(prefer)}
    sort_exprs |= {name: named(name) for name in sort_cols}
    fields = [
        field
        for name, expr in sort_exprs.items()
        for field in (isnull(expr), expr.alias(name))
    ]
    deduplicated = df.groupBy(*keys).agg(F.min(struct(*fields)).alias("_row"))
    return deduplicated.select(*keys, "_row.*").select(*keys, *map(named, keep))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a hot key costs no more
    than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def in_sample(key: Column | str, fraction: float, seed: int = 0) -> Column:
    """Return a sampling predicate hashed on key and seed, consistent across tables and runs."""
    num_buckets = 1 << 32
    return pmod(xxhash64(lit(seed), key), lit(num_buckets)) < fraction * num_buckets
