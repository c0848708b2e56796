"""Resolve customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from starmart.catalog import job
from starmart.functions.measures import zero_if_null
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.rows import drop_incomplete
from starmart.sources.parquet import read_table
from starmart.sources.scratch import materialize


@job
def identity_groups(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Group accounts that are linked by a shared buyer ID, directly or transitively.

    The `group_id` is the minimum `customer_id` in the group.
    """
    raw = drop_incomplete(
        read_table(spark, bronze_dir, "raw_customers"), ["customer_id"]
    )
    account_buyers = raw.select(
        "customer_id", col("customer_unique_id").alias("buyer")
    ).distinct()
    min_buyer_ids = account_buyers.groupBy("customer_id").agg(
        F.min("buyer").alias("anchor")
    )
    links = materialize(
        lookup_join(account_buyers, min_buyer_ids, "customer_id"), "links"
    )

    # Nodes are buyer IDs, with edges only where an account has multiple buyer IDs.
    # This excludes the vast majority of accounts, including those of the largest buyers.
    components = connected_components(links.select("buyer", "anchor").toDF("a", "b"))
    links = lookup_join(links, components.toDF("buyer", "person"), "buyer")
    links = links.withColumn("person", coalesce("person", "buyer"))

    is_canonical_row = col("buyer").eqNullSafe(col("anchor"))
    group_stats = links.groupBy("person").agg(
        F.min("customer_id").alias("group_id"),
        count_if(is_canonical_row).alias("account_count"),
        count_distinct("buyer").alias("buyer_id_count"),
    )
    return lookup_join(links.where(is_canonical_row), group_stats, "person").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("account_count", lit(1)).alias("account_count"),
        zero_if_null("buyer_id_count").alias("buyer_id_count"),
    )
