"""Detect anomalous orders with histogram-based outlier scores (HBOS) instead of explicit rules.

Each order feature is binned, and rarer bins score higher (Goldstein and Dengel, 2012). Most
features are cross-table ratios, so they also catch values that are only anomalous in
combination. Nulls have their own bin, which scores high only if nulls are rare.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    elt,
    get,
    lit,
    nullif,
    try_divide,
    width_bucket,
)

from starmart.catalog import job
from starmart.functions.dates import elapsed_days
from starmart.operators.rows import count_by
from starmart.plans.entities import current_orders
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

# Bins are equal-width in asinh(value): narrow near zero, logarithmic further out, and defined for
# negatives. An odd bin count centres one bin on 0. Two extra bins hold underflow and overflow.
_BINS, _BINS_PER_UNIT = 121, 3
_MISSING_BIN = _BINS + 2


@job
def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order by how unusual its mix of items, payments and timing is.

    `anomaly_score` is the sum over features of log(largest bin count / the order's bin count),
    so 0 is the most typical. `main_reason` is the feature that contributes most, and
    `reason_value` is the order's value for that feature.
    """
    orders = materialize(
        _build_order_features(SilverTables.open(spark, data_dir)), "order-traits"
    )
    bins = {
        name: _bin_index(col(name)) for name in orders.columns if name != "order_id"
    }
    binned = orders.withColumns(bins).unpivot([], list(bins), "trait", "bin")
    histograms = defaultdict(dict)
    # Safe to collect: the row count is bounded by the number of bins.
    for feature, bin_index, count in count_by(binned, "trait", "bin").collect():
        histograms[feature][bin_index] = count

    scores = col("surprises")
    top_position = array_position(scores, nullif(array_max(scores), lit(0.0))).cast(
        "int"
    )
    score_exprs = (
        _bin_anomaly_score(index, histograms[name]) for name, index in bins.items()
    )
    return orders.withColumn("surprises", array(*score_exprs)).select(
        "order_id",
        sum(scores[n] for n in range(len(bins))).alias("anomaly_score"),
        elt(top_position, *map(lit, bins)).alias("main_reason"),
        get(array(*bins), top_position - 1).alias("reason_value"),
    )


def _build_order_features(silver: SilverTables) -> DataFrame:
    item_stats = (
        silver["order_items"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("price").alias("goods"),
            F.sum("freight_value").alias("freight"),
            F.max("price").alias("highest_price"),
            F.min("price").alias("lowest_price"),
        )
    )
    payment_stats = (
        silver["payments"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_value").alias("paid"),
            F.max("payment_installments").alias("installments"),
        )
    )
    billed = col("goods") + col("freight")
    features = {
        "item_count": col("item_count"),
        "highest_price": col("highest_price"),
        "price_spread": try_divide("highest_price", "lowest_price"),
        "freight_percent": 100 * try_divide("freight", "goods"),
        "payment_count": col("payment_count"),
        "installments": col("installments"),
        "overpaid_percent": 100 * try_divide(col("paid") - billed, billed),
        "hours_to_approval": 24 * elapsed_days("purchased_at", "approved_at"),
        "days_to_delivery": elapsed_days("purchased_at", "delivered_at"),
        "days_promised": elapsed_days("purchased_at", "promised_at"),
    }
    return (
        current_orders(
            silver, "purchased_at", "approved_at", "delivered_at", "promised_at"
        )
        .join(item_stats, "order_id", "left")
        .join(payment_stats, "order_id", "left")
        .select(
            "order_id",
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        )
    )


def _bin_index(value: Column) -> Column:
    bound = _BINS / _BINS_PER_UNIT / 2
    bin_index = width_bucket(asinh(value), lit(-bound), lit(bound), _BINS)
    return coalesce(bin_index.cast("int"), lit(_MISSING_BIN))


def _bin_anomaly_score(bin_index: Column, histogram: dict[int, int]) -> Column:
    max_count = max(histogram.values(), default=1)
    bin_scores = (
        math.log(max_count / histogram.get(n, 1)) for n in range(_MISSING_BIN + 1)
    )
    literals = ", ".join(f"{score!r}D" for score in bin_scores)
    return get(F.expr(f"array({literals})"), bin_index)
