"""Forecast daily demand per category with a top-down approach.

Daily sales in most categories are too sparse to estimate a level or weekly seasonality, so total
marketplace demand is forecast and allocated by each category's long-run share. Medians prevent
promotional spikes from being mistaken for a trend.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
)

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day
from starmart.functions.measures import zero_if_null
from starmart.plans.entities import (
    current_orders,
    get_product_categories,
    get_sold_items,
    with_category,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

# Half-lives in days for exponential decay over the full history. The level changes quickly,
# while weekly seasonality and category shares change slowly.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 14, 364
# The median minimizes absolute error, and for count data it is about this far below the mean.
MEDIAN_OFFSET = 1 / 3


@job
def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    split: str = "2024-12-04",
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily units per category, starting at `split`."""
    silver = SilverTables.open(spark, data_dir)
    items = get_sold_items(silver, current_orders(silver, "purchased_at").dropna())
    start = lit(split).cast("date")
    day = col("day")
    units = col("units")
    demand = materialize(
        with_category(items, get_product_categories(silver))
        .groupBy(
            "product_category",
            datediff(truncate_to_day("purchased_at"), start).alias("day"),
        )
        .agg(count("*").alias("units")),
        "demand",
    )
    history = demand.where(day < 0)
    rates = _estimate_weekday_rates(
        dict(history.groupBy(day).agg(F.sum(units)).collect())
    )

    expected = col("weighted_units") * get(lit(rates), day % 7)
    return (
        history.groupBy("product_category")
        .agg(F.sum(units * 2 ** (day / PATTERN_HALF_LIFE)).alias("weighted_units"))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(demand, ["product_category", "day"], "left")
        .select(
            "product_category",
            date_add(start, day).alias("forecast_date"),
            zero_if_null(units).alias("actual_units"),
            greatest(expected - MEDIAN_OFFSET, lit(0.0)).alias("forecast_units"),
        )
    )


def _estimate_weekday_rates(daily_totals: dict[int, int]) -> list[float]:
    """Estimate expected units per recency-weighted unit sold, for days 0 to 6 from the split.

    `daily_totals` maps negative day offsets to marketplace units; the date range bounds its size.
    """
    days = np.arange(min([*daily_totals, -7]), 0)
    units = np.array([daily_totals.get(day, 0) for day in days.tolist()])
    weights = 2.0 ** (days / PATTERN_HALF_LIFE)
    weekdays = days % 7
    seasonality = np.array(
        [
            _weighted_median_or_mean(units[weekdays == n], weights[weekdays == n])
            for n in range(7)
        ]
    )
    is_trading_day = seasonality[weekdays] > 0
    if not is_trading_day.any():
        return [0.0] * 7
    deseasonalized = units[is_trading_day] / seasonality[weekdays[is_trading_day]]
    level = _weighted_median_or_mean(
        deseasonalized, 2.0 ** (days[is_trading_day] / LEVEL_HALF_LIFE)
    )
    return (level * seasonality / (units @ weights)).tolist()


def _weighted_median_or_mean(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, or the weighted mean if sparse sales make the median 0."""
    median = np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
    return float(median or np.average(values, weights=weights))
