"""Revenue time series and the sales cube for dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    grouping,
    isnull,
    lag,
    try_divide,
    when,
)

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day, truncate_to_month
from starmart.functions.measures import sum_columns, total
from starmart.operators.timeline import fill_missing_dates
from starmart.plans.entities import (
    current_orders,
    get_product_categories,
    get_sold_items,
    with_buyer,
    with_category,
)
from starmart.plans.silver.tables import SilverTables


@job
def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales with seven-day rolling and cumulative revenue."""
    silver = SilverTables.open(spark, data_dir)
    orders = current_orders(silver, "purchased_at").dropna()
    daily_sales = (
        silver["order_items"]
        .groupBy("order_id")
        .agg(*_item_agg_exprs())
        .join(orders, "order_id")
        .groupBy(truncate_to_day("purchased_at").alias("purchase_date"))
        .agg(
            count("*").alias("order_count"),
            *sum_columns("unit_count", "revenue", "freight"),
        )
    )
    # This unpartitioned window runs in a single task, but there is only one row per day.
    date_window = Window.orderBy("purchase_date")
    return fill_missing_dates(daily_sales, [], "purchase_date").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


@job
def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, revenue share and month-over-month growth."""
    silver = SilverTables.open(spark, data_dir)
    items = get_sold_items(silver, current_orders(silver, "purchased_at").dropna())
    month = col("purchase_month")
    revenue = col("revenue")
    category_window = Window.partitionBy("product_category").orderBy(month)
    month_revenue = F.sum(revenue).over(Window.partitionBy(month))
    is_consecutive = lag(month).over(category_window) == add_months(month, -1)
    return (
        with_category(items, get_product_categories(silver))
        .groupBy(
            "product_category",
            truncate_to_month("purchased_at").alias("purchase_month"),
        )
        .agg(count("*").alias("unit_count"), total("price").alias("revenue"))
        .withColumns(
            {
                "month_share": try_divide(revenue, month_revenue),
                "previous_revenue": when(
                    is_consecutive, lag(revenue).over(category_window)
                ),
            }
        )
        .withColumn("growth_factor", try_divide(revenue, "previous_revenue"))
    )


@job
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over year, customer state and category, with exact distinct counts.

    `rollup_level` is a bitmask of rolled-up dimensions: 4 for year, 2 for state, 1 for category.

    A plain cube with two distinct counts would shuffle each item 24 times. Because an order has
    one buyer, year and state, the counts can be aggregated in stages instead: per order, then per
    buyer, then per cube cell.
    """
    silver = SilverTables.open(spark, data_dir)
    orders = with_buyer(current_orders(silver, "customer_id", "purchased_at"), silver)
    items = get_sold_items(
        silver, orders.withColumn("purchase_year", F.year("purchased_at"))
    )
    year = "purchase_year"
    state = "customer_state"
    category = "product_category"

    order_keys = ["order_id", "customer_unique_id", year, state]
    per_order = (
        with_category(items, get_product_categories(silver))
        .groupingSets([[*order_keys, category], order_keys], *order_keys, category)
        .agg(*_item_agg_exprs())
    )
    # Every item has a category, so a null category marks a rollup across all categories.
    rollup_level = (
        4 * grouping(year) + 2 * grouping(state) + isnull(category).cast("int")
    )
    buyer_keys = ["customer_unique_id", category]
    per_buyer = per_order.groupingSets(
        [
            [*buyer_keys, year, state],
            [*buyer_keys, year],
            [*buyer_keys, state],
            buyer_keys,
        ],
        *buyer_keys,
        year,
        state,
    ).agg(
        rollup_level.cast("int").alias("rollup_level"),
        count("*").alias("order_count"),
        *sum_columns("unit_count", "revenue", "freight"),
    )
    return per_buyer.groupBy("rollup_level", year, state, category).agg(
        *sum_columns("unit_count", "order_count"),
        count("customer_unique_id").alias("buyer_count"),
        *sum_columns("revenue", "freight"),
    )


def _item_agg_exprs() -> list[Column]:
    return [
        count("*").alias("unit_count"),
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
    ]
