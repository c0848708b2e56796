"""Tracing jobs for individual cleaning rules. Value-level rules list each distinct input once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day
from starmart.functions.parsing import DATE, convert_columns, parse_column
from starmart.operators.rows import drop_incomplete, count_by
from starmart.plans.extracts import TYPE_CONVERSIONS, REQUIRED_IDS
from starmart.plans.silver import cleaners
from starmart.plans.silver.cleaners import (
    PRODUCT_SIZE_COLUMNS,
    ENGLISH_NAME,
    LOCAL_NAME,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import read_table


@job
def city_casing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each raw customer city with its title-cased value."""
    customers = cleaners.standard_customers(
        _read_raw_customers(spark, bronze_dir), "customer_city"
    )
    return count_by(customers, "customer_city", "city")


@job
def state_casing(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each raw customer state with its uppercased value."""
    customers = cleaners.standard_customers(
        _read_raw_customers(spark, bronze_dir), "customer_state"
    )
    return count_by(customers, "customer_state", "state")


@job
def customer_candidates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return all customer rows with silver column names, before deduplication."""
    return cleaners.standard_customers(
        _read_raw_customers(spark, bronze_dir), "landed_at"
    )


@job
def complete_customer_candidates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the customer rows with no nulls, which are used to build the customer history."""
    return drop_incomplete(customer_candidates(spark, bronze_dir))


@job
def chosen_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return deduplicated customers. A null in a row explains why silver drops that customer."""
    return cleaners.deduplicate_customers(_read_raw_customers(spark, bronze_dir))


@job
def point_candidates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return geolocation rows with a parseable zip prefix. Only these can match in a lookup."""
    geolocation = cleaners.standard_geolocation(
        read_table(spark, bronze_dir, "raw_geolocation")
    )
    return drop_incomplete(geolocation, ["zip_prefix"])


@job
def coordinate_rounding(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each raw coordinate pair with its rounded values."""
    raw_columns = ["geolocation_lat", "geolocation_lng"]
    raw = read_table(spark, bronze_dir, "raw_geolocation")
    return count_by(
        cleaners.standard_geolocation(raw, *raw_columns),
        *raw_columns,
        "latitude",
        "longitude"
    )


@job
def landed_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the bronze order items unchanged."""
    return read_table(spark, bronze_dir, "raw_order_items")


@job
def identified_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the items with all ids required by silver, with amounts still as strings."""
    return drop_incomplete(
        landed_items(spark, bronze_dir), REQUIRED_IDS["raw_order_items"]
    )


@job
def converted_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return all items with numeric amounts, including those silver drops for a missing id."""
    return convert_columns(
        landed_items(spark, bronze_dir), TYPE_CONVERSIONS["raw_order_items"]
    )


@job
def delay_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of estimated and actual delivery dates with the computed delay."""
    estimated_date = truncate_to_day("order_estimated_delivery_date").alias(
        "estimated_date"
    )
    delivered_date = truncate_to_day("order_delivered_customer_date").alias(
        "delivered_date"
    )
    return count_by(
        SilverTables.open(spark, data_dir)["orders"],
        estimated_date,
        delivered_date,
        "delivery_delay",
    )


@job
def payment_type_naming(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each raw payment type with its normalized silver value."""
    raw = read_table(spark, bronze_dir, "raw_payments")
    payments = cleaners.clean_payments(raw.withColumn("raw_type", col("payment_type")))
    return count_by(payments, "raw_type", "payment_type")


@job
def review_date_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return each raw review creation date with its parsed value."""
    raw_dates = count_by(
        read_table(spark, bronze_dir, "raw_reviews"), "review_creation_date"
    )
    return raw_dates.withColumn(
        "as_date", parse_column(raw_dates, "review_creation_date", DATE)
    )


@job
def translated_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Join products to category translations. Duplicates here explain duplicate product keys."""
    translation = read_table(spark, bronze_dir, "raw_category_translation")
    return cleaners.join_category_translations(
        read_table(spark, bronze_dir, "raw_products"), translation
    )


@job
def category_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of local and English category names with the resolved category."""
    products = SilverTables.open(spark, data_dir)["products"]
    return count_by(products, LOCAL_NAME, ENGLISH_NAME, "product_category")


@job
def weight_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product weight in both grams and kilograms."""
    return count_by(
        SilverTables.open(spark, data_dir)["products"],
        "product_weight_g",
        "product_weight_kg",
    )


@job
def volume_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set of box dimensions with its computed volume."""
    return count_by(
        SilverTables.open(spark, data_dir)["products"],
        *PRODUCT_SIZE_COLUMNS,
        "product_volume_cm3"
    )


def _read_raw_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_table(spark, bronze_dir, "raw_customers")
