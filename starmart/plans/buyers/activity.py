"""Buyer activity metrics: RFM scores, cohort retention and active buyer counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    trunc,
)

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day, days_between, truncate_to_month
from starmart.functions.measures import sum_columns, total
from starmart.operators.quantiles import with_quantile_scores
from starmart.operators.rows import drop_incomplete
from starmart.plans.entities import current_orders, with_buyer
from starmart.plans.gold.model import aggregate_payments
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import overwrite_table
from starmart.sources.scratch import materialize

# Each HyperLogLog sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_buyer_rfm(silver: SilverTables) -> DataFrame:
    """Compute each buyer's `recency_days`, `frequency` and `monetary`.

    Recency is relative to the latest purchase across all buyers.
    """
    orders = _get_dated_orders(silver).join(
        aggregate_payments(silver), "order_id", "left"
    )
    buyers = materialize(
        _with_known_buyer(orders, silver)
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchased_at").alias("last_purchase"),
            count("*").alias("frequency"),
            F.round(total("paid_total"), 2).alias("monetary"),
        ),
        "buyers",
    )
    latest_purchase = buyers.agg(F.max("last_purchase")).scalar()
    recency = days_between("last_purchase", latest_purchase).alias("recency_days")
    return buyers.select("customer_unique_id", recency, "frequency", "monetary")


@job
def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, across all their accounts."""
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quantile_scores(
        compute_buyer_rfm(SilverTables.open(spark, data_dir)), measures, levels=5
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    silver = SilverTables.open(spark, data_dir)
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # In both windows, a partition holds at most one row per calendar month.
    buyer_window = Window.partitionBy("customer_unique_id")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _with_known_buyer(_get_dated_orders(silver), silver)
        .groupBy("customer_unique_id", truncate_to_month("purchased_at").alias("month"))
        .agg(count("*").alias("order_count"))
        .withColumn("cohort_month", F.min("month").over(buyer_window))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_buyers"), *sum_columns("order_count"))
        .withColumn("cohort_size", first("active_buyers").over(cohort_window))
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


@job
def active_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct buyers per day, month, year and overall.

    Writes one HyperLogLog sketch per day to `daily_buyer_sketches`. Sketches are mergeable, so
    longer periods are rolled up from that table without rescanning orders.
    """
    silver = SilverTables.open(spark, data_dir)
    daily_sketches = (
        _with_known_buyer(_get_dated_orders(silver), silver)
        .groupBy(truncate_to_day("purchased_at").alias("day"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"),
        )
    )
    periods = [
        col("day"),
        truncate_to_month("day").alias("month"),
        trunc("day", "year").alias("year"),
        lit(None).cast("date").alias("all"),
    ]
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        overwrite_table(daily_sketches, out_dir, "daily_buyer_sketches")
        .unpivot(["order_count", "buyers"], periods, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*sum_columns("order_count"), estimate.alias("approx_buyers"))
    )


def _get_dated_orders(silver: SilverTables) -> DataFrame:
    return current_orders(silver, "customer_id", "purchased_at").dropna()


def _with_known_buyer(orders: DataFrame, silver: SilverTables) -> DataFrame:
    return drop_incomplete(with_buyer(orders, silver), ["customer_unique_id"])
