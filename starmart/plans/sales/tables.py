"""Denormalized tables for dashboards. Unlike in the fact table, all amounts are additive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starmart.catalog import job
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import lookup_join
from starmart.plans.entities import (
    ITEM_COLUMNS,
    current_orders,
    delivery_days,
    get_order_review_scores,
    get_product_categories,
    with_buyer,
    with_category,
    with_seller_state,
)
from starmart.plans.gold.model import aggregate_payments
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import overwrite_table


@job
def load_sales_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `sales_wide` with each sold item's order, buyer, seller and category details."""
    silver = SilverTables.open(spark, data_dir)
    orders = current_orders(
        silver, "customer_id", "order_status", "purchased_at", "delivery_delay"
    )
    orders = with_buyer(orders, silver)
    # Orders add the most columns, so join them last to keep item rows narrow in every shuffle.
    items = with_seller_state(silver["order_items"].select(*ITEM_COLUMNS), silver)
    sales_wide = lookup_join(
        with_category(items, get_product_categories(silver)),
        orders,
        "order_id",
        "inner",
    )
    columns = [
        *ITEM_COLUMNS,
        *orders.drop("order_id").columns,
        "seller_state",
        "product_category",
    ]
    return overwrite_table(sales_wide.select(*columns), out_dir, "sales_wide")


@job
def load_order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `order_summary` with each order's buyer, delivery, totals and review score."""
    silver = SilverTables.open(spark, data_dir)
    item_totals = (
        silver["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("goods_value"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    # All four inputs are already grouped by order_id, so these joins need no further shuffle.
    orders = (
        current_orders(
            silver, "customer_id", "purchased_at", "delivered_at", "delivery_delay"
        )
        .join(item_totals, "order_id", "left")
        .join(aggregate_payments(silver), "order_id", "left")
        .join(get_order_review_scores(silver), "order_id", "left")
    )
    measure_columns = (
        "item_count",
        "seller_count",
        "goods_value",
        "freight_total",
        "paid_total",
    )
    summary = with_buyer(orders, silver).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "purchased_at",
        delivery_days().alias("delivery_days"),
        "delivery_delay",
        *(zero_if_null(name).alias(name) for name in measure_columns),
        "avg_review_score",
    )
    return overwrite_table(summary, out_dir, "order_summary")
