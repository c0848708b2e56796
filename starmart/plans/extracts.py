"""Schemas, keys and type conversions for the nine marketplace source extracts."""

import re

from pyspark.sql.types import StructType

from starmart.functions.parsing import DATE, DOUBLE, INT, TIMESTAMP

# Numbers and timestamps that may be malformed are declared as strings and cast in the silver layer.
_EXTRACT_SCHEMAS = {
    "raw_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string, landed_at timestamp_ntz""",
    "raw_geolocation": """
        geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
    "raw_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp string, order_approved_at string,
        order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string, landed_at timestamp_ntz""",
    "raw_order_items": """
        order_id string, item_sequence int, product_id string, seller_id string,
        shipping_limit_date string, price string, freight_value string, landed_at timestamp_ntz""",
    "raw_payments": """
        order_id string, payment_sequence int, payment_type string, payment_installments string,
        payment_value string, landed_at timestamp_ntz""",
    "raw_reviews": """
        review_id string, order_id string, review_score string, review_comment_title string,
        review_comment_message string, review_creation_date string,
        review_answer_timestamp string, landed_at timestamp_ntz""",
    "raw_sellers": """
        seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string""",
    "raw_products": """
        product_id string, product_category_name string, product_photos_qty int,
        product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int""",
    "raw_category_translation": """
        product_category_name string, product_category_name_english string""",
}

EXTRACTS = tuple(_EXTRACT_SCHEMAS)
DATED_EXTRACTS = tuple(
    name for name, ddl in _EXTRACT_SCHEMAS.items() if "landed_at" in ddl
)
TEXT_COLUMNS = frozenset(
    re.findall(r"(\w+) string", ",".join(_EXTRACT_SCHEMAS.values()))
)

# Natural keys in the source systems. These are not enforced.
SOURCE_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "item_sequence"),
    "raw_payments": ("order_id", "payment_sequence"),
    "raw_reviews": ("review_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_category_translation": ("product_category_name",),
}

# Rows missing any of these IDs are excluded from silver.
REQUIRED_IDS = {
    "raw_orders": ("order_id", "customer_id"),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_payments": ("order_id",),
    "raw_reviews": ("review_id", "order_id"),
}

# Target types for the string columns that the silver layer casts.
TYPE_CONVERSIONS = {
    "raw_customers": {"customer_zip_code_prefix": INT},
    "raw_geolocation": {"geolocation_zip_code_prefix": INT},
    "raw_sellers": {"seller_zip_code_prefix": INT},
    "raw_orders": {
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    "raw_order_items": {"price": DOUBLE, "freight_value": DOUBLE},
    "raw_payments": {"payment_installments": INT, "payment_value": DOUBLE},
    "raw_reviews": {
        "review_score": INT,
        "review_creation_date": DATE,
        "review_answer_timestamp": TIMESTAMP,
    },
}


def get_declared_schema(extract: str) -> StructType:
    """Return the declared source schema of an extract."""
    return StructType.fromDDL(_EXTRACT_SCHEMAS[extract])
