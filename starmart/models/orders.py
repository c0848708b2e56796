"""Predict late deliveries, low review scores and item freight charges.

Features are clamped to plausible ranges so that a mistyped date or size cannot distort a model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    month,
    when,
    xxhash64,
)

from starmart.catalog import job
from starmart.functions.dates import elapsed_days
from starmart.functions.measures import clamp, zero_if_null
from starmart.models import DEFAULT_SPLIT
from starmart.models.supervised import logistic, robust_linear, train_and_score
from starmart.operators.joins import lookup_join
from starmart.plans.entities import (
    HIGHEST_LOW_SCORE,
    current_orders,
    is_late,
    get_valid_reviews,
    get_items_with_distance,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

# Weights and volumes above these limits are assumed to be data entry errors and treated as null.
MAX_WEIGHT_KG, MAX_VOLUME_CM3 = 1_000, 1_000_000
# Volumetric weight divisor: carriers bill this many cubic centimetres as one kilogram.
CM3_PER_BILLED_KG = 6_000
PEAK_MONTHS = (11, 12)


@job
def predict_late_delivery(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Predict which orders arrive after the promised date, using features known at purchase."""
    silver = SilverTables.open(spark, data_dir)
    orders = current_orders(
        silver, "customer_id", "purchased_at", "promised_at", "delivery_delay"
    )
    orders = materialize(orders.dropna().withColumn("is_late", is_late()), "orders")
    routes = (
        get_items_with_distance(silver, orders.select("order_id", "customer_id"))
        .groupBy("order_id")
        .agg(F.max("distance_km").alias("longest_km"), _has_multiple_sellers())
    )
    features = {
        "promised_days": clamp(elapsed_days("purchased_at", "promised_at"), 0, 90),
        "longest_km": clamp(col("longest_km"), 0, 5_000),
        "route_unknown": isnull("longest_km"),
        "several_sellers": col("is_split"),
        "peak_season": month("purchased_at").isin(*PEAK_MONTHS),
    }
    dataset = orders.join(routes, "order_id", "left")
    scored = train_and_score(
        dataset, split, logistic, "is_late", features, ["order_id", "is_late"]
    )
    return scored.withColumnRenamed("prediction", "late_probability")


@job
def predict_low_review(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Predict whether an order's lowest review score is 1 or 2 from item and delivery features."""
    silver = SilverTables.open(spark, data_dir)
    is_low = (F.min("review_score") <= HIGHEST_LOW_SCORE).alias("is_low")
    dataset = (
        current_orders(silver, "order_status", "purchased_at", "delivery_delay")
        .join(get_valid_reviews(silver).groupBy("order_id").agg(is_low), "order_id")
        .join(
            silver["order_items"].groupBy("order_id").agg(_has_multiple_sellers()),
            "order_id",
            "left",
        )
    )
    days_late = clamp(zero_if_null("delivery_delay"), 0, 30)
    features = {
        "late": days_late > 0,
        "log_days_late": log1p(days_late),
        "no_delivery_time": isnull("delivery_delay"),
        "not_delivered": lower("order_status") != "delivered",
        "no_items": isnull("is_split"),
        "several_sellers": col("is_split"),
    }
    scored = train_and_score(
        dataset, split, logistic, "is_low", features, ["order_id", "is_low"]
    )
    return scored.withColumnRenamed("prediction", "low_probability")


@job
def predict_freight(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Estimate each item's freight charge from its weight, volume and shipping distance."""
    silver = SilverTables.open(spark, data_dir)
    weight = col("product_weight_kg")
    volume = col("product_volume_cm3")
    product_sizes = (
        silver["products"]
        .groupBy("product_id")
        .agg(
            avg(when((weight > 0) & (weight <= MAX_WEIGHT_KG), weight)).alias("kg"),
            avg(when((volume > 0) & (volume <= MAX_VOLUME_CM3), volume)).alias("cm3"),
        )
    )
    items = get_items_with_distance(
        silver, current_orders(silver, "customer_id", "purchased_at").dropna()
    )
    dataset = lookup_join(
        items.where(col("freight_value") >= 0), product_sizes, "product_id"
    )

    volumetric_kg = col("cm3") / CM3_PER_BILLED_KG
    billed_kg = greatest("kg", volumetric_kg)
    km = clamp(col("distance_km"), 0, 5_000)
    features = {
        "kg": coalesce("kg", volumetric_kg),
        "billed_kg": billed_kg,
        "km": km,
        "billed_kg_km": billed_kg * km,
    }
    keep_cols = [
        "order_id",
        "item_sequence",
        "product_id",
        "seller_id",
        "freight_value",
    ]
    scored = train_and_score(
        dataset, split, robust_linear, "freight_value", features, keep_cols
    )
    return scored.select(
        *keep_cols, greatest("prediction", lit(0.0)).alias("predicted_freight")
    )


def _has_multiple_sellers() -> Column:
    """Return an aggregate that flags multi-seller orders, avoiding a distinct count's shuffle."""
    seller_hash = xxhash64("seller_id")
    return (F.min(seller_hash) != F.max(seller_hash)).alias("is_split")
