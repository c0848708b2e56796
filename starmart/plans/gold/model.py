"""Transformations that build the star schema from the silver tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit, row_number

from starmart.functions.dates import calendar_attributes, truncate_to_day
from starmart.functions.measures import concat_distinct
from starmart.operators.joins import lookup_join
from starmart.operators.keys import business_key, with_surrogate_key
from starmart.operators.rows import union_by_name
from starmart.plans.silver.tables import SilverTables

_ITEM_COLUMN_MAPPING = {
    "order_id": "order_id",
    "product_id": "product_key",
    "seller_id": "seller_key",
    "price": "item_price",
    "freight_value": "item_freight_value",
}


def with_coordinates(addresses: DataFrame, silver: SilverTables) -> DataFrame:
    """Add coordinates by `zip_code`. Silver has one row per prefix, so the row count is unchanged."""
    column_mapping = {
        "zip_prefix": "zip_code",
        "city": "geo_city",
        "state": "geo_state",
    }
    return lookup_join(
        addresses, silver["geolocation"].withColumnsRenamed(column_mapping), "zip_code"
    )


def dim_customers(silver: SilverTables) -> DataFrame:
    """Return one row per customer, with the coordinates, city and state of their zip prefix."""
    return with_coordinates(silver["customers"], silver).select(
        *business_key("customer"),
        "customer_unique_id",
        "zip_code",
        col("city").alias("customer_city"),
        col("state").alias("customer_state"),
        "latitude",
        "longitude",
        "geo_city",
        "geo_state",
    )


def dim_sellers(silver: SilverTables) -> DataFrame:
    """Return one row per seller, with the coordinates of their zip prefix."""
    return with_coordinates(silver["sellers"], silver).select(
        *business_key("seller"), "zip_code", "city", "state", "latitude", "longitude"
    )


def dim_products(silver: SilverTables) -> DataFrame:
    """Return one row per product listing. A product listed twice produces a duplicate key."""
    return silver["products"].select(
        *business_key("product"),
        "product_category",
        "product_weight_kg",
        "product_volume_cm3",
    )


def get_purchase_dates(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null purchase dates as `full_date`."""
    return (
        orders.select(truncate_to_day("order_purchase_timestamp").alias("full_date"))
        .distinct()
        .dropna()
    )


def build_date_rows(dates: DataFrame, key_offset: int = 0) -> DataFrame:
    """Add calendar attributes and a sequential key, from `key_offset` + 1, to distinct dates."""
    # A single-partition sort is safe: there is at most one row per day, regardless of order volume.
    date_key = row_number().over(Window.orderBy("full_date")) + key_offset
    return dates.withColumns(
        {"date_key": date_key, **calendar_attributes(col("full_date"))}
    )


def dim_date(silver: SilverTables) -> DataFrame:
    """Return one row per purchase date, with keys from 1 to N.

    A backdated order can shift the keys of later dates, so rebuild this with the fact table.
    """
    return build_date_rows(get_purchase_dates(silver["orders"]))


def aggregate_payments(silver: SilverTables) -> DataFrame:
    """Return `payment_rows`, `paid_total` and `payment_types` for each order with payments."""
    return _select_payments(silver).groupBy("order_id").agg(*_payment_agg_exprs())


def _select_payments(silver: SilverTables) -> DataFrame:
    row_indicator = lit(1).alias("payment_rows")
    return silver["payments"].select(
        "order_id", "payment_value", "payment_type", row_indicator
    )


def _payment_agg_exprs() -> list[Column]:
    return [
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("payment_value").alias("paid_total"),
        concat_distinct("payment_type").alias("payment_types"),
    ]


def aggregate_reviews(silver: SilverTables) -> DataFrame:
    """Return `review_rows` and `avg_review_score` per reviewed order, including out-of-range scores."""
    return _select_reviews(silver).groupBy("order_id").agg(*_review_agg_exprs())


def _select_reviews(silver: SilverTables) -> DataFrame:
    return silver["reviews"].select(
        "order_id", "review_score", lit(1).alias("review_rows")
    )


def _review_agg_exprs() -> list[Column]:
    return [
        F.sum("review_rows").alias("review_rows"),
        avg("review_score").alias("avg_review_score"),
    ]


def get_order_versions(silver: SilverTables) -> DataFrame:
    """Return each distinct order version with its `order_date` and row count (`order_rows`)."""
    return (
        silver["orders"]
        .groupBy(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            truncate_to_day("order_estimated_delivery_date").alias("estimated_date"),
        )
        .agg(count("*").alias("order_rows"))
        .withColumn("order_date", truncate_to_day("order_purchase_timestamp"))
    )


def with_order_totals(orders: DataFrame, silver: SilverTables) -> DataFrame:
    """Add the same per-order aggregates as `aggregate_payments` and `aggregate_reviews`."""
    by_order = union_by_name(
        [_select_payments(silver), _select_reviews(silver)]
    ).groupBy("order_id")
    return lookup_join(
        orders, by_order.agg(*_payment_agg_exprs(), *_review_agg_exprs()), "order_id"
    )


def compute_order_metrics(
    silver: SilverTables, exact_totals: bool = False
) -> DataFrame:
    """Compute payment totals, payment types and average review score per distinct order version.

    `paid_total` is the actual sum of payments. `total_order_value` reproduces the fan-out of joining
    orders, reviews and payments, which existing dashboards expect: each payment counts once per
    review and per copy of the order row. With `exact_totals`, it equals `paid_total`. Both are
    derived from per-order aggregates, so payments are never actually joined to reviews.
    """
    order_value = col("paid_total")
    if not exact_totals:
        order_value = order_value * col("order_rows") * coalesce("review_rows", lit(1))
    return with_order_totals(get_order_versions(silver), silver).select(
        "order_id",
        "customer_id",
        "order_date",
        truncate_to_day("order_delivered_customer_date").alias("delivered_date"),
        "estimated_date",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        order_value.alias("total_order_value"),
        "paid_total",
        coalesce("payment_types", lit("")).alias("payment_types"),
        "avg_review_score",
    )


def with_date_key(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace `order_date` with the date dimension's `date_key`, or null if there is no match."""
    # Safe to broadcast: at most one 8-byte row per calendar day.
    date_keys = broadcast(
        dates.select(col("full_date").alias("order_date"), "date_key")
    )
    return df.join(date_keys, "order_date", "left").drop("order_date")


def select_item_columns(silver: SilverTables) -> DataFrame:
    """Select the order item columns used by the fact table and rename them to match its schema."""
    return (
        silver["order_items"]
        .select(*_ITEM_COLUMN_MAPPING)
        .withColumnsRenamed(_ITEM_COLUMN_MAPPING)
    )


def item_facts(silver: SilverTables, metrics: DataFrame, date_column: str) -> DataFrame:
    """Join each item to every version of its order, taking `date_column` from `metrics`.

    Only `item_price` and `item_freight_value` are additive: order-level metrics repeat on every
    item. Foreign keys are kept even if they have no matching dimension row.
    """
    return lookup_join(
        select_item_columns(silver), metrics, "order_id", "inner"
    ).select(
        "order_id",
        col("customer_id").alias("customer_key"),
        "product_key",
        "seller_key",
        date_column,
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivered_date",
        "estimated_date",
        "item_price",
        "item_freight_value",
        "total_order_value",
        "avg_review_score",
        "payment_types",
    )


def fact_sales(
    silver: SilverTables, exact_totals: bool = False, dates: DataFrame | None = None
) -> DataFrame:
    """Return every item sold, with a unique `fact_key`, dimension keys and order-level metrics.

    Pass `dates` to reuse a date dimension that has already been built.
    """
    dates = dim_date(silver) if dates is None else dates
    metrics = with_date_key(compute_order_metrics(silver, exact_totals), dates)
    return with_surrogate_key(item_facts(silver, metrics, "date_key"), "fact_key")


def build_fact_keys(silver: SilverTables) -> DataFrame:
    """Build the five key columns of `fact_sales` without reading payments or reviews."""
    orders = with_date_key(get_order_versions(silver), dim_date(silver))
    foreign_keys = lookup_join(
        select_item_columns(silver), orders, "order_id", "inner"
    ).select(
        col("customer_id").alias("customer_key"),
        "product_key",
        "seller_key",
        "date_key",
    )
    return with_surrogate_key(foreign_keys, "fact_key")


DIMENSION_BUILDERS = {
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_sellers": dim_sellers,
    "dim_date": dim_date,
}


def build_dimensions(silver: SilverTables) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by table name."""
    return {name: build(silver) for name, build in DIMENSION_BUILDERS.items()}
