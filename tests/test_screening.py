"""Tests that the Bloom filter has no false negatives and joins stay exact when it is saturated."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif

from starmart.operators import screening
from starmart.operators.screening import KeyBloomFilter, key_remover
from tests.compare import assert_tables_equal, get_physical_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).withColumn("key", F.hex("id"))
    candidates_df, unmatched_df = KeyBloomFilter.of(
        df.where("id % 10 = 0"), "key"
    ).split(df)
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 50_000 - unmatched_df.count() < 5_200


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("listed", ["false", "id % 20 = 0", "id % 2 = 0"])
def test_key_removal_matches_anti_join_with_saturated_bloom_filter(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(screening, "_MAX_BLOCKS", 1)
    df = spark.range(9_000).withColumn(
        "key", nullif(F.hex(col("id") % 4_000), lit("0"))
    )
    keys_df = df.where(listed)
    with key_remover(keys_df, "key", df) as remove:
        assert_tables_equal(
            remove(df), df.join(keys_df, "key", "left_anti").select(df.columns)
        )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("bound, is_shuffled", [(4_000, False), (10, True)])
def test_false_positive_keys_are_broadcast_only_up_to_threshold(
    spark, monkeypatch, bound, is_shuffled
):
    monkeypatch.setattr(screening, "_MAX_BLOCKS", 1)
    monkeypatch.setattr(screening, "_MAX_SPARED_KEYS", bound)
    df = spark.range(9_000).withColumn(
        "key", nullif(F.hex(col("id") % 4_000), lit("0"))
    )
    should_remove = expr("id % 2 = 0 AND key IS NOT NULL")
    with key_remover(df.where("id % 2 = 0"), "key", df) as remove:
        assert ("SortMergeJoin" in get_physical_plan(remove(df))) == is_shuffled
        assert_tables_equal(remove(df), df.where(~should_remove))
        assert_tables_equal(
            remove.mark(df, "listed"), df.withColumn("listed", should_remove)
        )
