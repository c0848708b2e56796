"""Keys for dimensions and facts. For dense keys on a large table see `ordered.number_rows`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starmart.operators.rows import drop_incomplete, deduplicate_by_key, union_by_name


def business_key(entity: str) -> list[Column]:
    """Return `<entity>_id` aliased as both `<entity>_key` and `<entity>_id_original`."""
    source_id = col(f"{entity}_id")
    return [source_id.alias(f"{entity}_key"), source_id.alias(f"{entity}_id_original")]


def with_surrogate_key(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a unique 64-bit key without a shuffle. Values have gaps and vary between runs."""
    return df.select(monotonically_increasing_id().alias(output_col), "*")


def complete_dimension(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Return the dimension with exactly one row per non-null key found in either table.

    Duplicates are resolved by keeping the row that sorts first. Keys found only in the fact table
    get an inferred member with null attributes, flagged `is_inferred`, so joining to the dimension
    neither drops nor duplicates fact rows.
    """
    members = dimension.withColumn("is_inferred", lit(False))
    inferred_members = fact.select(key).distinct().withColumn("is_inferred", lit(True))
    candidates = drop_incomplete(union_by_name([members, inferred_members]), [key])
    return deduplicate_by_key(candidates, [key], [col("is_inferred")]).select(
        *members.columns
    )
