"""Range-partition a table by an integer key into shards of equal data size.

Spark's built-in range partitioning uses sampling, so its boundaries vary between runs. These
boundaries are deterministic, and computing them shuffles only keys and sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    lit,
)

from starmart.operators.ordered import group_sum, sort_within_groups, running_sum

# At this limit shards grow in size rather than number, capping the boundary array at 8 MiB.
MAX_SHARDS = 1 << 20


def compute_shard_boundaries(
    df: DataFrame, key: Column, size: Column, shard_size: int
) -> np.ndarray:
    """Return each shard's first key in ascending order. Keys spanning several shards repeat."""
    key_sizes = df.groupBy(key.alias("key")).agg(F.sum(size).alias("size"))
    cumulative = sort_within_groups(key_sizes, [], ["key"]).with_columns(
        end=running_sum("size"), total=group_sum("size")
    )
    target_size = greatest(lit(shard_size), ceil(col("total") / MAX_SHARDS))
    num_starts = ceil(col("end") / target_size) - ceil(
        (col("end") - col("size")) / target_size
    )
    boundaries = cumulative.rows().select(
        explode(array_repeat("key", num_starts.cast("int")))
    )
    return np.sort(boundaries.toArrow()[0].to_numpy())


def assign_shard(boundaries: np.ndarray, key: Column, salt: Column) -> Column:
    """Return the shard id of a non-null key; integer `salt` spreads a hot key across its shards."""

    @arrow_udf("long")
    def lookup_shard(keys: pa.Array, salts: pa.Array) -> pa.Array:
        left, right = (
            np.searchsorted(boundaries, keys.to_numpy(), s) for s in ("left", "right")
        )
        return pa.array(right - 1 - salts.to_numpy() % np.maximum(right - left, 1))

    return lookup_shard(key, salt)
