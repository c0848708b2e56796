"""Co-purchase analysis for products and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from starmart.catalog import job
from starmart.operators.baskets import Baskets, frequent_sets
from starmart.plans.entities import get_product_categories, with_category
from starmart.plans.silver.tables import SilverTables


@job
def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least two orders, with confidence and lift."""
    baskets = Baskets(
        SilverTables.open(spark, data_dir)["order_items"], "order_id", "product_id"
    )
    return (
        baskets.repeated_pairs()
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("confidence", col("pair_orders") / col("orders_a"))
        .withColumn("lift", col("confidence") * baskets.count() / col("orders_b"))
    )


@job
def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score products by PageRank on the co-purchase graph."""
    baskets = Baskets(
        SilverTables.open(spark, data_dir)["order_items"], "order_id", "product_id"
    )
    scored = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return scored.withColumnRenamed("item", "product_id")


@job
def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    min_support: float = 0.002,
    min_orders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of categories bought in the same order."""
    silver = SilverTables.open(spark, data_dir)
    items = with_category(silver["order_items"], get_product_categories(silver))
    itemsets = frequent_sets(
        items, "order_id", "product_category", max_size, min_support, min_orders
    )
    return itemsets.select(
        array_join("items", "|").alias("categories"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        "support",
    )
