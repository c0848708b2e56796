"""Tests for deduplication, filtering, joins, schema conformance and data quality checks."""

from datetime import datetime

import pytest
from pyspark.sql.functions import coalesce, col, desc, expr
from pyspark.sql.types import StructType

from starmart.operators import quality
from starmart.operators.joins import lookup_join
from starmart.operators.keys import complete_dimension
from starmart.operators.rows import (
    drop_incomplete,
    deduplicate_by_key,
    latest_first,
    top_n_per_key,
)
from starmart.operators.schema import MissingColumnsError, conform_to_schema
from starmart.operators.skew import find_heavy_hitters
from tests.compare import assert_tables_equal, rows


def test_deduplicate_keeps_whole_row_and_sorts_nulls_last(spark):
    nan = float("nan")
    candidates = [("a", None, "x"), ("a", nan, "y"), ("a", 9.0, None), (None, 2.0, "b")]
    df = spark.createDataFrame(
        [*candidates, (None, 2.0, "B")], "key string, n double, s string"
    )
    assert rows(deduplicate_by_key(df, ["key"])) == [("a", 9.0, None), (None, 2.0, "B")]
    assert rows(deduplicate_by_key(df, ["key"], keep=["s"])) == [
        ("a", None),
        (None, "B"),
    ]


def test_deduplicate_keeps_latest_row_and_sorts_null_timestamps_last(spark):
    versions = [
        (1, "a", None),
        (1, "b", datetime(1960, 1, 1)),
        (1, "c", datetime(1961, 1, 1)),
    ]
    df = spark.createDataFrame(versions, "key int, name string, at timestamp_ntz")
    assert rows(
        deduplicate_by_key(df, ["key"], [latest_first("at")], keep=["name"])
    ) == [(1, "c")]


def test_top_n_per_key_returns_all_rows_of_small_groups(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), ("b", 5)], "key string, n int"
    )
    top_df = top_n_per_key(df, ["key"], [desc("n")], 2, "rank")
    assert rows(top_df) == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]


def test_drop_incomplete_keeps_empty_strings_and_drops_nan(spark):
    df = spark.createDataFrame(
        [("", 0.0), (None, 1.0), ("x", float("nan"))], "s string, n double"
    )
    assert rows(drop_incomplete(df)) == [("", 0.0)]
    assert drop_incomplete(df, ["s"]).count() == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("many_tasks")
def test_lookup_join_matches_native_join(spark, how):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, l string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z")], "key int, r string"
    )
    assert_tables_equal(
        lookup_join(left, right, "key", how), left.join(right, "key", how)
    )


def test_conform_reorders_casts_drops_and_adds_columns(spark):
    schema = StructType.fromDDL("id int, channel string, day date")
    df = spark.createDataFrame(
        [("soon", "extra", " 7 ")], "day string, other string, id string"
    )
    conformed_df = conform_to_schema(df, schema, required=["id"])
    assert_tables_equal(conformed_df, spark.createDataFrame([(7, None, None)], schema))
    assert_tables_equal(conform_to_schema(conformed_df, schema), conformed_df)


def test_conform_reports_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="channel, day"):
        conform_to_schema(
            spark.range(1), StructType.fromDDL("id int, channel string, day date")
        )


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    value = expr(
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 300 = 1 THEN 'light' END"
    )
    df = spark.range(30_000).select(
        coalesce(value, col("id").cast("string")).alias("key")
    )
    assert rows(find_heavy_hitters(df, col("key"), 0.01)) == [("heavy", 600, 30_000)]


def test_orphan_detection_handles_null_and_duplicate_dimension_keys(spark):
    fact_rows = [(1, "a"), (None, "a"), (2, "a"), (2, "b"), (1, "A")]
    fact = spark.createDataFrame(fact_rows, "day int, shop string")
    dimensions = {
        "day": spark.createDataFrame([(1,), (1,), (None,)], "day int"),
        "shop": spark.createDataFrame([("a",), ("unused",)], "shop string"),
    }
    usage = quality.compute_key_usage(fact, dimensions)
    violations = quality.count_foreign_key_violations(
        usage, {"fk_day": "day", "fk_shop": "shop"}
    )
    assert rows(violations) == [("fk_day", 5, 1, 2, 1), ("fk_shop", 5, 0, 2, 2)]
    assert rows(quality.orphan_rows(fact, usage, ["day", "shop"])) == [
        (1, "A"),
        (2, "a"),
        (2, "b"),
    ]
    assert rows(quality.count_primary_key_violations(fact, "day")) == [(5, 1, 2)]


def test_complete_dimension_returns_one_row_per_key(spark):
    dimension_rows = [("twice", "b"), ("twice", "a"), ("bare", None), (None, "keyless")]
    dimension = spark.createDataFrame(dimension_rows, "shop string, city string")
    fact = spark.createDataFrame(
        [("twice",), ("bare",), ("new",), (None,)], "shop string"
    )
    assert rows(complete_dimension(dimension, fact, "shop")) == [
        ("bare", None, False),
        ("new", None, True),
        ("twice", "a", False),
    ]


def test_collapse_matched_keys_preserves_orphans_and_dimension_violations(spark):
    fact, shops = (
        spark.createDataFrame([(key,) for key in keys], "shop string")
        for keys in (["a", "a", "x", "x", "y", None], ["a", "a", "a", "b", None, None])
    )
    collapsed_df = quality.collapse_matched_keys(
        quality.compute_key_usage(fact, {"shop": shops})
    )
    assert {row.key_value: row[2:] for row in collapsed_df.collect()} == {
        None: (3, 6, 2, 1),
        "x": (2, 0, 0, 0),
        "y": (1, 0, 0, 0),
    }
