"""Data quality metrics. Each scans a table once and aggregates before shuffling."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from starmart.functions.measures import total
from starmart.functions.parsing import TEXT, named, parse_column
from starmart.operators.joins import lookup_join
from starmart.operators.rows import aggregate_rows, union_by_name, count_by
from starmart.sources.scratch import materialize


def union_reports(
    reports: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the reports, prepending each report's name as `label_col`."""
    return union_by_name(
        report.select(lit(name).alias(label_col), "*")
        for name, report in reports.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    return union_reports({name: count_by(df) for name, df in tables.items()})


def profile_table_shape(df: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `column_count` and `null_cells` across all columns."""
    non_null_count = reduce(operator.add, (count(named(name)) for name in df.columns))
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        (count("*") * len(df.columns) - non_null_count).alias("null_cells"),
    )


def profile_column_types(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type and non-null count."""
    return aggregate_rows(
        df,
        [
            {
                "column_name": lit(field.name),
                "column_no": lit(position),
                "inferred_type": _type_name(field.dataType),
                "value_count": count(named(field.name)),
            }
            for position, field in enumerate(df.schema, start=1)
        ],
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and empty strings in each column."""
    row_count = count("*")
    return aggregate_rows(
        df,
        [
            {
                "column_name": lit(field.name),
                "row_count": row_count,
                "null_count": row_count - count(named(field.name)),
                "empty_count": count_if(
                    named(field.name) == "" if field.dataType == TEXT else lit(False)
                ),
            }
            for field in df.schema
        ],
    )


def count_cast_failures(
    df: DataFrame, target_types: Mapping[str, DataType]
) -> DataFrame:
    """Count the values per column that casting would turn into null, and report the smallest."""
    with_failures = df.withColumns(
        {
            f"_lost_{name}": when(
                parse_column(df, name, dtype).isNull(), named(name).cast(TEXT)
            )
            for name, dtype in target_types.items()
        }
    )
    return aggregate_rows(
        with_failures,
        [
            {
                "column_name": lit(name),
                "target_type": _type_name(dtype),
                "value_count": count(named(name)),
                "invalid_count": count(named(f"_lost_{name}")),
                "least_invalid": F.min(named(f"_lost_{name}")),
            }
            for name, dtype in target_types.items()
        ],
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows where each named SQL condition is false (violation) or null (unknown)."""
    rule_results = df.select(*(expr(rule).alias(name) for name, rule in rules.items()))
    return aggregate_rows(
        rule_results,
        [
            {
                "rule_name": lit(name),
                "row_count": count("*"),
                "violation_count": count_if(~named(name)),
                "unknown_count": count_if(named(name).isNull()),
            }
            for name in rules
        ],
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct rows (`version_count`).

    Key hashes are counted first, so only rows with a duplicate hash are compared in full.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = (
        count_by(hashed, "_key_hash").where(col("row_count") > 1).select("_key_hash")
    )
    return (
        lookup_join(
            hashed,
            materialize(duplicate_hashes, "repeated-keys"),
            "_key_hash",
            "left_semi",
        )
        .groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .where(col("row_count") > 1)
    )


def count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count`, `null_keys` (rows) and `duplicate_keys` (distinct values)."""
    is_null = col(key).isNull()
    row_count = col("count")
    return (
        df.groupBy(key)
        .count()
        .agg(
            total(row_count).alias("row_count"),
            total(when(is_null, row_count)).alias("null_keys"),
            count_if(~is_null & (row_count > 1)).alias("duplicate_keys"),
        )
    )


def count_rows_per_key(tables: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows per value of `keys`, including null, with one count column per table.

    Uses a union and one aggregation instead of outer joins, so skewed and duplicate keys are safe.
    """
    tagged = union_by_name(
        df.select(*keys, lit(True).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy(*keys).agg(*(count(name).alias(name) for name in tables))


def compute_key_usage(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count `fact_rows` and `dimension_rows` per `key_name` and `key_value` (cast to string).

    `dimensions` maps each key column name to its dimension. The fact table uses the same names.
    """

    def unpivot_keys(df: DataFrame, *key_cols: str) -> DataFrame:
        string_keys = df.select(*(col(name).cast(TEXT) for name in key_cols))
        return string_keys.unpivot([], list(key_cols), "key_name", "key_value")

    keys_by_source = {
        "fact_rows": unpivot_keys(fact, *dimensions),
        "dimension_rows": union_by_name(
            unpivot_keys(table, key) for key, table in dimensions.items()
        ),
    }
    return count_rows_per_key(keys_by_source, "key_name", "key_value")


def is_orphan() -> Column:
    """Return a predicate for `compute_key_usage` rows whose key is missing from its dimension.

    As with SQL foreign key constraints, null keys are not violations.
    """
    return isnotnull("key_value") & (col("dimension_rows") == 0)


def collapse_matched_keys(key_usage: DataFrame) -> DataFrame:
    """Keep the orphans in `compute_key_usage` output and collapse the rest to one row per key name.

    The collapsed row has a null `key_value` and includes the dimension's `null_keys` and
    `duplicate_keys`, so the primary and foreign key checks share a single shuffle of the keys.
    """
    is_null = isnull("key_value")
    row_count = col("dimension_rows")
    return (
        key_usage.groupBy(
            "key_name", when(is_orphan(), col("key_value")).alias("orphan")
        )
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(row_count).alias("dimension_rows"),
            total(when(is_null, row_count)).alias("null_keys"),
            count_if(~is_null & (row_count > 1)).alias("duplicate_keys"),
        )
        .withColumnRenamed("orphan", "key_value")
    )


def count_foreign_key_violations(
    key_usage: DataFrame, constraints: Mapping[str, str]
) -> DataFrame:
    """Count null and orphaned foreign keys per named constraint from `compute_key_usage` output."""

    def build_metrics(constraint_name: str, key: str) -> dict[str, Column]:
        is_key = col("key_name") == key
        row_count = col("fact_rows")
        return {
            "constraint_name": lit(constraint_name),
            "fact_rows": total(when(is_key, row_count)),
            "null_rows": total(when(is_key & isnull("key_value"), row_count)),
            "orphan_rows": total(when(is_key & is_orphan(), row_count)),
            "orphan_keys": count_if(is_key & is_orphan()),
        }

    return aggregate_rows(
        key_usage, [build_metrics(*constraint) for constraint in constraints.items()]
    )


def orphan_rows(
    fact: DataFrame, key_usage: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the fact rows with at least one orphaned foreign key.

    `key_usage` is the materialized output of `compute_key_usage`. The fact table is joined to the
    orphaned keys, which are usually few, rather than to the dimensions.
    """
    flagged = fact
    for key in keys:
        orphan_keys = key_usage.where((col("key_name") == key) & is_orphan()).select(
            col("key_value").try_cast(fact.schema[key].dataType).alias(key),
            lit(True).alias(f"_lacks_{key}"),
        )
        flagged = lookup_join(flagged, orphan_keys, key)
    return flagged.where(coalesce(*(f"_lacks_{key}" for key in keys))).select(
        *fact.columns
    )


def _type_name(data_type: DataType) -> Column:
    return lit(data_type.simpleString().removesuffix("_ntz"))
