"""Cleaning functions, one per silver table.

Orders, items, payments and reviews use row-level transformations, so their cleaners also accept
streaming DataFrames and pass unknown columns through. Customers, sellers and zip prefixes are
deduplicated by key, selecting rows by value so that reruns are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType

from starmart.functions.dates import days_between
from starmart.functions.geo import round_coordinate
from starmart.functions.measures import box_volume, grams_to_kg
from starmart.functions.parsing import DOUBLE, INT, TEXT, convert_columns, parse_column
from starmart.functions.text import city_name, replace_values, normalize_state_code
from starmart.operators.rows import drop_incomplete, deduplicate_by_key
from starmart.plans.extracts import TYPE_CONVERSIONS, REQUIRED_IDS, get_declared_schema

# English names for payment types, and the default for a missing product category.
PAYMENT_TYPE_NAMES = {"boleto": "bank slip"}
UNKNOWN_CATEGORY = "Unknown"

LOCAL_NAME = "product_category_name"
ENGLISH_NAME = "product_category_name_english"
PRODUCT_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def standard_customers(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the ids, normalized address and any `extra` columns for every customer row."""
    id_columns = _cast_ids(raw, "customer_id", "customer_unique_id")
    return raw.select(*id_columns, *_normalize_address(raw, "customer"), *extra)


def standard_sellers(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the id, normalized address and any `extra` columns for every seller row."""
    return raw.select(
        *_cast_ids(raw, "seller_id"), *_normalize_address(raw, "seller"), *extra
    )


def standard_geolocation(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the normalized address, rounded coordinates and any `extra` columns for every row."""
    zip_code, city, state = _normalize_address(raw, "geolocation")
    return raw.select(
        zip_code.alias("zip_prefix"),
        round_coordinate(parse_column(raw, "geolocation_lat", DOUBLE)).alias(
            "latitude"
        ),
        round_coordinate(parse_column(raw, "geolocation_lng", DOUBLE)).alias(
            "longitude"
        ),
        city,
        state,
        *extra,
    )


def deduplicate_customers(raw: DataFrame) -> DataFrame:
    """Return one row per customer id. The selected row may contain nulls."""
    return deduplicate_by_key(standard_customers(raw), ["customer_id"])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers, then drop any whose selected row contains a null."""
    return drop_incomplete(deduplicate_customers(raw))


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Deduplicate sellers. Unlike customers, rows with nulls are kept, even with a null id."""
    return deduplicate_by_key(standard_sellers(raw), ["seller_id"])


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Deduplicate geolocation rows by zip prefix. Unparseable prefixes collapse into one row."""
    return deduplicate_by_key(standard_geolocation(raw), ["zip_prefix"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse timestamps and add `delivery_delay` in days, keeping every version of an order."""
    delay = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return _drop_missing_ids_and_cast(raw, "raw_orders").withColumn(
        "delivery_delay", delay
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Cast price and freight to numeric types. Duplicate rows are kept as separate units sold."""
    return _drop_missing_ids_and_cast(raw, "raw_order_items")


def clean_payments(raw: DataFrame) -> DataFrame:
    """Cast payment value and installments to numeric types and normalize the payment type."""
    payment_type = replace_values(col("payment_type").cast(TEXT), PAYMENT_TYPE_NAMES)
    return _drop_missing_ids_and_cast(raw, "raw_payments").withColumn(
        "payment_type", payment_type
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Parse review timestamps and cast the score to an integer, without validating its range."""
    return _drop_missing_ids_and_cast(raw, "raw_reviews")


def join_category_translations(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Left join products to their English category names.

    Neither side is deduplicated, so a category with two translations duplicates its products.
    Both sides come directly from a scan, so Spark can either broadcast the translation table
    based on its file size or split a skewed category automatically.
    """
    products = convert_columns(raw, {"product_id": TEXT, LOCAL_NAME: TEXT})
    category_names = convert_columns(
        translation, {LOCAL_NAME: TEXT, ENGLISH_NAME: TEXT}
    )
    return products.join(category_names, LOCAL_NAME, "left")


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category, weight in kilograms and box volume to every product row."""
    products = join_category_translations(raw, translation).withColumns(
        {
            "product_category": coalesce(
                ENGLISH_NAME, LOCAL_NAME, lit(UNKNOWN_CATEGORY)
            ),
            "product_weight_kg": grams_to_kg(
                parse_column(raw, "product_weight_g", DOUBLE)
            ),
            "product_volume_cm3": box_volume(
                *(parse_column(raw, name, DOUBLE) for name in PRODUCT_SIZE_COLUMNS)
            ),
        }
    )
    return convert_columns(products, _get_declared_types(raw, "raw_products"))


def _cast_ids(raw: DataFrame, *column_names: str) -> list[Column]:
    """Cast id columns to strings, even if every id in a load happens to look numeric."""
    return [parse_column(raw, name, TEXT).alias(name) for name in column_names]


def _normalize_address(raw: DataFrame, column_prefix: str) -> list[Column]:
    return [
        parse_column(raw, f"{column_prefix}_zip_code_prefix", INT).alias("zip_code"),
        city_name(f"{column_prefix}_city").alias("city"),
        normalize_state_code(f"{column_prefix}_state").alias("state"),
    ]


def _drop_missing_ids_and_cast(raw: DataFrame, extract: str) -> DataFrame:
    target_types = _get_declared_types(raw, extract) | TYPE_CONVERSIONS[extract]
    return convert_columns(drop_incomplete(raw, REQUIRED_IDS[extract]), target_types)


def _get_declared_types(raw: DataFrame, extract: str) -> dict[str, DataType]:
    """Return declared types for columns bronze inferred differently, to keep silver stable."""
    declared_types = {
        field.name: field.dataType for field in get_declared_schema(extract)
    }
    mismatched = (
        f.name
        for f in raw.schema
        if declared_types.get(f.name, f.dataType) != f.dataType
    )
    return {name: declared_types[name] for name in mismatched}
