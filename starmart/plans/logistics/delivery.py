"""Delivery time, delay and order backlog metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    percentile,
    try_divide,
    when,
)

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day, elapsed_days
from starmart.functions.measures import sum_columns
from starmart.functions.parsing import TIMESTAMP, convert_columns
from starmart.operators.joins import lookup_join
from starmart.operators.rows import drop_incomplete
from starmart.operators.timeline import fill_missing_dates, with_trailing_sums
from starmart.plans.entities import (
    HIGHEST_LOW_SCORE,
    current_orders,
    delivery_days,
    is_late,
    get_valid_reviews,
    with_buyer,
    with_seller_state,
)
from starmart.plans.silver.tables import SilverTables

RECORD_SPAN = timedelta(days=90)


@job
def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery times and late orders per lane (seller state to customer state)."""
    silver = SilverTables.open(spark, data_dir)
    days = col("days")
    order_count = col("order_count")
    delivered_orders = (
        current_orders(
            silver, "customer_id", "purchased_at", "delivered_at", "delivery_delay"
        )
        .withColumn("days", delivery_days())
        .where(days >= 0)
    )
    origins = with_seller_state(silver["order_items"], silver).select(
        "order_id", "seller_state"
    )
    lane_keys = ["seller_state", "customer_state"]
    # Exact quantiles hold a lane's distinct values in memory; whole days keep cardinality low.
    quantiles = percentile(days, [0.5, 0.9], order_count)
    return (
        lookup_join(
            origins.distinct(),
            with_buyer(delivered_orders, silver),
            "order_id",
            "inner",
        )
        .groupBy(*lane_keys, days)
        .agg(count("*").alias("order_count"), count_if(is_late()).alias("late_orders"))
        .groupBy(*lane_keys)
        .agg(
            *sum_columns("order_count", "late_orders"),
            (F.sum(days * order_count) / F.sum(order_count)).alias("avg_days"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


@job
def scores_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay band."""
    silver = SilverTables.open(spark, data_dir)
    delay = col("delivery_delay")
    score = col("review_score")
    delay_band = (
        when(delay.isNull(), "unknown")
        .when(delay < 0, "early")
        .when(delay == 0, "on_time")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    review_stats = (
        get_valid_reviews(silver)
        .groupBy("order_id")
        .agg(
            count("*").alias("review_count"),
            count_if(score <= HIGHEST_LOW_SCORE).alias("low_reviews"),
            F.sum(score).alias("points"),
        )
    )
    return (
        current_orders(silver, "delivery_delay")
        .join(review_stats, "order_id", "left")
        .groupBy(delay_band.alias("delay_band"))
        .agg(
            count("*").alias("order_count"),
            count("review_count").alias("reviewed_orders"),
            *sum_columns("review_count", "low_reviews"),
            (F.sum("points") / F.sum("review_count")).alias("avg_score"),
        )
    )


@job
def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered orders at the end of each day, per customer state.

    Excludes canceled orders and those delivered before their purchase date. Each order
    contributes only a purchase event and a delivery event, regardless of how long it stays open.
    """
    silver = SilverTables.open(spark, data_dir)
    orders = (
        current_orders(
            silver, "customer_id", "order_status", "purchased_at", "delivered_at"
        )
        .where(
            isnotnull("purchased_at") & ~lower("order_status").eqNullSafe("canceled")
        )
        .where(isnull("delivered_at") | (delivery_days() >= 0))
    )
    is_purchase = col("event") == "purchased_at"
    event_counts = (
        with_buyer(orders, silver)
        .unpivot("customer_state", ["purchased_at", "delivered_at"], "event", "time")
        .groupBy("customer_state", truncate_to_day("time").alias("report_date"))
        .agg(
            count_if(is_purchase).alias("placed_orders"),
            count_if(~is_purchase).alias("delivered_orders"),
        )
    )
    daily_counts = fill_missing_dates(
        event_counts, ["customer_state"], "report_date", col("placed_orders") > 0
    )
    cumulative_window = Window.partitionBy("customer_state").orderBy("report_date")
    net_change = col("placed_orders") - col("delivered_orders")
    return daily_counts.withColumn(
        "open_orders", F.sum(net_change).over(cumulative_window)
    )


@job
def seller_delivery_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller's trailing 90-day delivery metrics for each order and seller.

    Deliveries at or after the purchase time are excluded to avoid data leakage in model training.
    """
    silver = SilverTables.open(spark, data_dir)
    orders = current_orders(silver, "purchased_at", "delivered_at", "delivery_delay")
    order_sellers = silver["order_items"].select("order_id", "seller_id").distinct()
    purchased_at = col("purchased_at")
    delivered_at = col("delivered_at")
    trailing_stats = with_trailing_sums(
        lookup_join(
            order_sellers,
            drop_incomplete(orders, ["purchased_at"]),
            "order_id",
            "inner",
        ),
        keys=["seller_id"],
        at=purchased_at,
        happened=when(delivered_at >= purchased_at, delivered_at),
        span=RECORD_SPAN,
        values={
            "delivered_90d": lit(1),
            "late_90d": is_late().cast("int"),
            "timed": isnotnull("delivery_delay").cast("int"),
            "delays": col("delivery_delay"),
        },
        keep=["order_id", "seller_id", "purchased_at"],
        sized_by=silver["order_items"],
    )
    avg_delay = try_divide("delays", "timed")
    return trailing_stats.withColumn("avg_delay_90d", avg_delay).drop("delays", "timed")


@job
def seller_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's missed shipping deadlines and late deliveries by responsible party.

    A late order is attributed to the seller if it reached the carrier after the earliest deadline
    of the seller's items, and otherwise to the carrier.
    """
    silver = SilverTables.open(spark, data_dir)
    items = convert_columns(silver["order_items"], {"shipping_limit_date": TIMESTAMP})
    deadline = F.min("shipping_limit_date").alias("deadline")
    shipments = items.groupBy("seller_id", "order_id").agg(deadline)
    shipped_at_column = "order_delivered_carrier_date"
    orders = current_orders(silver, shipped_at_column, "delivery_delay")
    days_over = col("days_over")
    return (
        lookup_join(
            shipments,
            convert_columns(orders, {shipped_at_column: TIMESTAMP}),
            "order_id",
            "inner",
        )
        .withColumn("days_over", elapsed_days("deadline", shipped_at_column))
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count(days_over).alias("timed_orders"),
            count_if(days_over > 0).alias("missed_deadlines"),
            avg(when(days_over > 0, days_over)).alias("avg_days_over"),
            count_if(is_late() & (days_over > 0)).alias("late_by_seller"),
            count_if(is_late() & (days_over <= 0)).alias("late_by_carrier"),
        )
    )
