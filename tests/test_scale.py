"""Scalability tests on Spark physical plans: skew handling, shuffles and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    sign,
    spark_partition_id,
    when,
)

from starmart.operators.joins import lookup_join
from starmart.operators.ordered import sort_within_groups, running_sum
from starmart.operators.rows import deduplicate_by_key, top_n_per_key
from starmart.plans.gold import model
from starmart.plans.history.landing import landed
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import overwrite_table
from tests.compare import get_physical_plan

ROWS = 240_000


@pytest.fixture
def hot_rows(spark, configure) -> DataFrame:
    """Return skewed rows, a third with key 0, and scale Spark's size thresholds down to match."""
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(ROWS, numPartitions=16).select(
        key.alias("key"), F.hash("id").alias("value")
    )


def max_partition_fraction(df: DataFrame, partition_fn=spark_partition_id) -> float:
    return (
        max(count for _, count in df.groupBy(partition_fn()).count().collect()) / ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(hot_rows, how):
    lookup_df = (
        hot_rows.groupBy("key").agg(F.max("value").alias("top")).where("top % 2 = 0")
    )
    totals = lookup_join(hot_rows, lookup_df, "key", how).groupBy("key").sum()
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_group_is_sorted_by_multiple_tasks(hot_rows):
    for sizing_df in (None, hot_rows):
        groups = sort_within_groups(hot_rows, ["key"], ["value"], sizing_df)
        totals = groups.with_columns(n=running_sum(lit(1))).rows()
        assert max_partition_fraction(totals.where("n > 0")) < 0.15


@pytest.mark.usefixtures("many_tasks")
def test_unskewed_groups_are_sorted_with_one_shuffle(hot_rows):
    uniform_df = hot_rows.where("key != 0")
    totals = (
        sort_within_groups(uniform_df, ["key"], ["value"], uniform_df)
        .with_columns(n=running_sum("value"))
        .rows()
    )
    assert get_physical_plan(totals).count("Exchange") == 1 and not totals.inputFiles()


def test_skewed_partition_is_written_by_multiple_tasks(hot_rows):
    stored_df = overwrite_table(
        hot_rows.withColumn("hot", sign("key")), None, "rows", ["hot"]
    )
    assert max_partition_fraction(stored_df, input_file_name) < 0.15


def test_deduplicate_and_top_n_reduce_rows_before_shuffle(hot_rows):
    _, before_shuffle = get_physical_plan(deduplicate_by_key(hot_rows, ["key"])).split(
        "Exchange"
    )
    assert "partial_min" in before_shuffle
    top_df = top_n_per_key(hot_rows, ["key"], ["value"], 10, "rank")
    _, before_shuffle = get_physical_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("name", ["orders", "order_items", "payments", "reviews"])
def test_row_level_cleaning_avoids_shuffle_and_pushes_down_filters(
    spark, small_dir, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        SilverTables.open(spark, small_dir)[name].where(landed("2024-01-01"))
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert (
        "IsNotNull(order_id)" in pushed_filters
        and "GreaterThanOrEqual(landed_at" in pushed_filters
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.usefixtures("many_tasks")
def test_fact_sales_forces_single_partition_and_broadcast_only_for_date_dimension(
    spark, small_dir
):
    plan = get_physical_plan(model.fact_sales(SilverTables.open(spark, small_dir)))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["order_date"]
    assert plan.count("SinglePartition") == 1 and "Python" not in plan
