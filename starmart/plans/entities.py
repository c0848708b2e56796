"""Views with one row per order, buyer, seller or product, so reports can join without fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starmart.functions.dates import days_between
from starmart.functions.geo import distance_km, location
from starmart.operators.joins import lookup_join
from starmart.operators.rows import deduplicate_by_key, latest_first
from starmart.plans.gold.model import dim_customers, dim_sellers
from starmart.plans.silver.cleaners import UNKNOWN_CATEGORY
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

LOWEST_SCORE = 1
HIGHEST_LOW_SCORE = 2
HIGHEST_SCORE = 5
ITEM_COLUMNS = (
    "order_id",
    "item_sequence",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)

# Maps the timestamp aliases used in reports to their source columns.
_ORDER_TIMESTAMP_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "delivered_at": "order_delivered_customer_date",
    "promised_at": "order_estimated_delivery_date",
}


def latest_exports(orders: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate orders by latest `landed_at`, breaking ties by latest delivery date."""
    ordering = [
        latest_first("landed_at"),
        latest_first("order_delivered_customer_date"),
    ]
    return deduplicate_by_key(orders, ["order_id"], ordering, keep)


def current_orders(silver: SilverTables, *columns: str) -> DataFrame:
    """Return `order_id` and the given columns for the latest version of each order."""
    source_columns = [_ORDER_TIMESTAMP_COLUMNS.get(name, name) for name in columns]
    return latest_exports(silver["orders"], source_columns).toDF("order_id", *columns)


def get_sold_items(silver: SilverTables, orders: DataFrame) -> DataFrame:
    """Inner join order items to `orders`, which must have one row per order."""
    return lookup_join(
        silver["order_items"].select(*ITEM_COLUMNS), orders, "order_id", "inner"
    )


def delivery_days() -> Column:
    """Return the number of calendar days from `purchased_at` to `delivered_at`."""
    return days_between("purchased_at", "delivered_at")


def is_late() -> Column:
    """Return whether an order was delivered after its promised date, or null if unknown."""
    return col("delivery_delay") > 0


def with_buyer(df: DataFrame, silver: SilverTables) -> DataFrame:
    """Add the buyer ID (`customer_unique_id`) and `customer_state`, joining on `customer_id`."""
    customers = silver["customers"].select(
        "customer_id", "customer_unique_id", col("state").alias("customer_state")
    )
    return lookup_join(df, customers, "customer_id")


def with_seller_state(df: DataFrame, silver: SilverTables) -> DataFrame:
    """Add `seller_state`, joining on `seller_id`."""
    sellers = silver["sellers"].select("seller_id", col("state").alias("seller_state"))
    return lookup_join(df, sellers, "seller_id")


def get_product_categories(silver: SilverTables) -> DataFrame:
    """Return one `product_category` per product, taking the minimum if there are several.

    The result is materialized so Spark knows its size before shuffling any items for a join.
    """
    by_product = silver["products"].groupBy("product_id")
    min_category = F.min("product_category").alias("product_category")
    return materialize(by_product.agg(min_category), "categories")


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category from `get_product_categories`, using 'Unknown' for unmatched products."""
    return lookup_join(df, categories, "product_id").fillna(
        {"product_category": UNKNOWN_CATEGORY}
    )


def get_customer_locations(silver: SilverTables) -> DataFrame:
    """Return each customer's `customer_location`, null if unknown or out of range."""
    return _select_locations(dim_customers(silver), "customer")


def get_seller_locations(silver: SilverTables) -> DataFrame:
    """Return each seller's `seller_location`, null if unknown or out of range."""
    return _select_locations(dim_sellers(silver), "seller")


def get_items_with_distance(silver: SilverTables, orders: DataFrame) -> DataFrame:
    """Return `get_sold_items` with the `distance_km` from the seller to the order's `customer_id`."""
    orders_with_location = lookup_join(
        orders, get_customer_locations(silver), "customer_id"
    )
    items = lookup_join(
        get_sold_items(silver, orders_with_location),
        get_seller_locations(silver),
        "seller_id",
    )
    distance = distance_km(col("customer_location"), col("seller_location"))
    return items.withColumn("distance_km", distance)


def get_valid_reviews(silver: SilverTables) -> DataFrame:
    """Return reviews whose score is within the valid range."""
    return silver["reviews"].where(
        col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )


def get_order_review_scores(silver: SilverTables) -> DataFrame:
    """Return the `avg_review_score` per order, using valid reviews only."""
    reviews_by_order = get_valid_reviews(silver).groupBy("order_id")
    return reviews_by_order.agg(avg("review_score").alias("avg_review_score"))


def _select_locations(dimension: DataFrame, entity: str) -> DataFrame:
    return dimension.select(
        col(f"{entity}_key").alias(f"{entity}_id"),
        location().alias(f"{entity}_location"),
    )
