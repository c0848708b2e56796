"""Tracing jobs that expose the intermediate steps behind the star schema and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from starmart.catalog import job
from starmart.functions.dates import calendar_attributes, truncate_to_day
from starmart.operators.keys import business_key, with_surrogate_key
from starmart.operators.rows import count_by
from starmart.plans.entities import get_product_categories, with_category
from starmart.plans.gold import model
from starmart.plans.gold.integrity import FACT, PRIMARY_KEYS
from starmart.plans.gold.layer import PREVIEW_ROWS
from starmart.plans.silver.tables import SilverTables


@job
def preview_gold(
    spark: SparkSession,
    data_dir: str,
    table: str = "dim_customers",
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of a gold table in primary key order, without writing the table."""
    build_table = {**model.DIMENSION_BUILDERS, FACT: model.fact_sales}[table]
    return (
        build_table(SilverTables.open(spark, data_dir))
        .sort(PRIMARY_KEYS[table])
        .limit(rows)
    )


@job
def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer dimension key with its source id."""
    return SilverTables.open(spark, data_dir)["customers"].select(
        *business_key("customer")
    )


@job
def seller_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's address with the location and coordinates looked up by zip prefix."""
    silver = SilverTables.open(spark, data_dir)
    return model.with_coordinates(silver["sellers"], silver)


@job
def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct purchase dates used to build the date dimension."""
    return model.get_purchase_dates(SilverTables.open(spark, data_dir)["orders"])


@job
def orders_by_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by year, quarter, month and day."""
    return _count_orders_by(spark, data_dir, "year", "quarter", "month", "day")


@job
def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by year and day-of-week number."""
    return _count_orders_by(spark, data_dir, "year", "day_of_week")


@job
def orders_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by day name."""
    return _count_orders_by(spark, data_dir, "day_name")


@job
def orders_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows by year, month and weekend flag. Null dates count as non-weekend."""
    return _count_orders_by(spark, data_dir, "year", "month", "is_weekend")


@job
def order_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total per order id, including ids with no matching order."""
    return model.aggregate_payments(SilverTables.open(spark, data_dir)).drop(
        "payment_types"
    )


@job
def order_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment types per order id, including ids with no matching order."""
    return model.aggregate_payments(SilverTables.open(spark, data_dir)).select(
        "order_id", "payment_types"
    )


@job
def payment_type_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for each possible value of the fact table's `payment_types` column."""
    return count_by(order_payment_types(spark, data_dir), "payment_types")


@job
def order_review_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score per order id, including ids with no matching order."""
    return model.aggregate_reviews(SilverTables.open(spark, data_dir))


@job
def order_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's fan-out when joined to reviews and payments, which inflates totals."""
    count_columns = ["order_rows", "review_rows", "payment_rows"]
    order_rows, review_rows, payment_rows = (
        greatest(name, lit(1)) for name in count_columns
    )
    silver = SilverTables.open(spark, data_dir)
    versions = model.with_order_totals(model.get_order_versions(silver), silver).fillna(
        0, count_columns
    )
    return versions.select(
        "order_id",
        *count_columns,
        (order_rows * review_rows * payment_rows).alias("joined_rows")
    )


@job
def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's purchase timestamp with its date key."""
    silver = SilverTables.open(spark, data_dir)
    timestamp_column = "order_purchase_timestamp"
    orders = silver["orders"].select(
        "order_id",
        timestamp_column,
        truncate_to_day(timestamp_column).alias("order_date"),
    )
    return model.with_date_key(orders, model.dim_date(silver))


@job
def item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with fact column names, including those dropped for having no order."""
    return model.select_item_columns(SilverTables.open(spark, data_dir))


@job
def keyed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with a surrogate `item_key` to distinguish duplicate rows when tracing."""
    return with_surrogate_key(item_measures(spark, data_dir), "item_key")


@job
def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows before key assignment, one per item and order version."""
    silver = SilverTables.open(spark, data_dir)
    return model.item_facts(silver, model.compute_order_metrics(silver), "order_date")


@job
def categorised_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its reporting category, or 'Unknown' if no product matches."""
    silver = SilverTables.open(spark, data_dir)
    return with_category(silver["order_items"], get_product_categories(silver))


def _count_orders_by(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    calendar_columns = calendar_attributes(truncate_to_day("order_purchase_timestamp"))
    return count_by(
        SilverTables.open(spark, data_dir)["orders"].withColumns(calendar_columns),
        *group_columns
    )
