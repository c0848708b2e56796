"""Seller performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from starmart.catalog import job
from starmart.functions.measures import total
from starmart.operators.ordered import sort_within_groups, lag_value, running_sum
from starmart.plans.entities import (
    current_orders,
    is_late,
    get_order_review_scores,
    get_sold_items,
)
from starmart.plans.silver.tables import SilverTables


@job
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, late delivery rate and average review score per seller.

    Delivery and review metrics count each order once, regardless of its number of items.
    """
    silver = SilverTables.open(spark, data_dir)
    orders = current_orders(silver, "delivery_delay").join(
        get_order_review_scores(silver), "order_id", "left"
    )
    # Grouping sets aggregate by (seller, order) and (seller, product) in a single pass.
    order_keys = ["seller_id", *orders.columns]
    product_keys = ["seller_id", "product_id"]
    is_order_row = isnotnull("order_id")
    return (
        get_sold_items(silver, orders)
        .groupingSets([order_keys, product_keys], *order_keys, "product_id")
        .agg(count("*").alias("units"), F.sum("price").alias("revenue"))
        .groupBy("seller_id")
        .agg(
            total(when(is_order_row, col("units"))).alias("unit_count"),
            count("order_id").alias("order_count"),
            count("product_id").alias("product_count"),
            total(when(is_order_row, col("revenue"))).alias("revenue"),
            count("delivery_delay").alias("timed_orders"),
            avg(is_late().cast("int")).alias("late_share"),
            avg("avg_review_score").alias("avg_review_score"),
        )
    )


@job
def seller_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each seller's orders chronologically and add a running revenue total."""
    silver = SilverTables.open(spark, data_dir)
    seller_orders = (
        get_sold_items(silver, current_orders(silver, "purchased_at").dropna())
        .groupBy("seller_id", "order_id", "purchased_at")
        .agg(total("price").alias("revenue"))
    )
    sorted_orders = sort_within_groups(
        seller_orders,
        ["seller_id"],
        ["purchased_at", "order_id"],
        silver["order_items"],
    )
    statements = sorted_orders.with_columns(
        order_no=running_sum(lit(1)),
        running_revenue=running_sum("revenue"),
        previous_purchased_at=lag_value("purchased_at"),
    )
    return statements.rows().select(
        "seller_id",
        "order_id",
        "purchased_at",
        "order_no",
        "revenue",
        "running_revenue",
        "previous_purchased_at",
    )
