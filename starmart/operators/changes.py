"""Change detection for keyed tables: snapshot diffs and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starmart.operators.ordered import (
    lead_value,
    sort_within_groups,
    lag_value,
    running_sum,
)
from starmart.operators.rows import deduplicate_by_key


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_df` into `new_df`.

    Both inputs must have one row per key. The result contains the keys, `change_type`, and every
    other column as `old_<name>` and `new_<name>`.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*keys, struct(*value_cols).alias("old"))
        .join(
            new_df.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
        )
        .where(~before.eqNullSafe(after))
        .select(
            *keys,
            change_type.alias("change_type"),
            *(before[name].alias(f"old_{name}") for name in value_cols),
            *(after[name].alias(f"new_{name}") for name in value_cols),
        )
    )


def build_scd2_history(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Build a Type 2 slowly changing dimension from timestamped records.

    A new version starts whenever a key's attributes differ from its previous record. Records with
    the same key and timestamp are deduplicated, keeping the one that sorts first. Adds
    `version_no`, `valid_from`, `valid_to` (exclusive) and `is_current`.
    """
    value_cols = [name for name in df.columns if name not in (*keys, time_col)]
    attributes = struct(*value_cols)
    return (
        sort_within_groups(
            deduplicate_by_key(df, [*keys, time_col]), keys, [time_col], sized_by=df
        )
        .with_columns(_before=lag_value(attributes))
        .where(~col("_before").eqNullSafe(attributes))
        .with_columns(version_no=running_sum(lit(1)), valid_to=lead_value(time_col))
        .rows()
        .select(
            *keys,
            col("version_no").cast("int"),
            *value_cols,
            col(time_col).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )
