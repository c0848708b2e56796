"""Consistency checks within and across tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, trim, when
from pyspark.sql.types import StructType

from starmart.catalog import job
from starmart.functions.measures import total
from starmart.functions.text import spelling_key, normalize_state_code
from starmart.operators.joins import lookup_join
from starmart.operators.quality import count_rows_per_key, count_rule_violations
from starmart.operators.quantiles import exact_medians
from starmart.operators.rows import (
    drop_incomplete,
    deduplicate_by_key,
    union_by_name,
    count_by,
)
from starmart.operators.schema import conform_to_schema
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import read_table
from starmart.sources.scratch import materialize

# Named SQL predicates that each silver table's rows should satisfy.
BUSINESS_RULES = {
    "order_items": {
        "price_positive": "price > 0",
        "freight_not_negative": "freight_value >= 0",
    },
    "payments": {
        "payment_not_negative": "payment_value >= 0",
        "installments_positive": "payment_installments >= 1",
    },
    "reviews": {"score_in_range": "review_score BETWEEN 1 AND 5"},
    "orders": {
        "approved_after_purchase": "order_approved_at >= order_purchase_timestamp",
        "delivered_after_purchase": "order_delivered_customer_date >= order_purchase_timestamp",
    },
    "products": {"weight_positive": "product_weight_kg > 0"},
}

# Join key -> finding name -> (referencing extract, referenced extract).
REFERENTIAL_CHECKS = {
    "order_id": {
        "item_without_order": ("raw_order_items", "raw_orders"),
        "payment_without_order": ("raw_payments", "raw_orders"),
        "review_without_order": ("raw_reviews", "raw_orders"),
        "order_without_item": ("raw_orders", "raw_order_items"),
        "order_without_payment": ("raw_orders", "raw_payments"),
    },
    "customer_id": {"order_without_customer": ("raw_orders", "raw_customers")},
}

# The order schema published to downstream teams, and the columns required in every export.
PUBLISHED_ORDER_SCHEMA = """
    order_id string, customer_id string, order_status string, sales_channel string,
    order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz,
    order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date date"""
REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp")

ADDRESS_PREFIXES = {
    "raw_customers": "customer",
    "raw_sellers": "seller",
    "raw_geolocation": "geolocation",
}

AMOUNT_TOLERANCE = 0.005


@job
def conform_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Validate the order extract and conform it to the published schema."""
    schema = StructType.fromDDL(PUBLISHED_ORDER_SCHEMA)
    return conform_to_schema(
        read_table(spark, bronze_dir, "raw_orders"), schema, REQUIRED_ORDER_COLUMNS
    )


@job
def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each business rule, and those that cannot be evaluated."""
    silver = SilverTables.open(spark, data_dir)
    return union_by_name(
        count_rule_violations(silver[table], rules)
        for table, rules in BUSINESS_RULES.items()
    )


@job
def source_orphans(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List orphaned keys in the extracts, which downstream joins would silently drop."""

    def find_orphans(key: str, checks: dict[str, tuple[str, str]]) -> DataFrame:
        extracts = sorted({extract for pair in checks.values() for extract in pair})
        counts = count_rows_per_key(
            {name: read_table(spark, bronze_dir, name) for name in extracts}, key
        )
        findings = [
            when(col(referenced) == 0, col(referencing)).alias(finding)
            for finding, (referencing, referenced) in checks.items()
        ]
        return (
            counts.where(isnotnull(key))
            .unpivot(key, findings, "finding", "row_count")
            .where(col("row_count") > 0)
            .select("finding", col(key).alias("key_value"), "row_count")
        )

    return union_by_name(
        find_orphans(key, checks) for key, checks in REFERENTIAL_CHECKS.items()
    )


@job
def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each order."""
    silver = SilverTables.open(spark, data_dir)
    billed_totals = (
        silver["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            (total("price") + total("freight_value")).alias("billed"),
            count_if(isnull("price") | isnull("freight_value")).alias(
                "unreadable_items"
            ),
        )
    )
    paid_totals = (
        silver["payments"]
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            total("payment_value").alias("paid"),
            count_if(isnull("payment_value")).alias("unreadable_payments"),
        )
    )
    difference = col("paid") - col("billed")
    status = (
        when(col("item_count") == 0, "no_items")
        .when(col("payment_count") == 0, "no_payments")
        .when(col("unreadable_items") + col("unreadable_payments") > 0, "unreadable")
        .when(F.abs(difference) < AMOUNT_TOLERANCE, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        billed_totals.join(paid_totals, "order_id", "full")
        .fillna(0)
        .select(
            "order_id",
            "item_count",
            "payment_count",
            "billed",
            "paid",
            status.alias("status"),
        )
    )


@job
def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10.0, min_sales: int = 5
) -> DataFrame:
    """Find price outliers relative to each product's median, e.g. from a missing decimal point."""
    columns = ["order_id", "item_sequence", "product_id", "seller_id", "price"]
    price, median = col("price"), col("median")
    items = (
        SilverTables.open(spark, data_dir)["order_items"]
        .select(*columns)
        .where(price > 0)
    )
    median_prices = exact_medians(items, ["product_id"], "price").where(
        col("value_count") >= min_sales
    )
    return (
        lookup_join(items, median_prices, "product_id", "inner")
        .where((price > median * factor) | (price < median / factor))
        .select(
            *columns,
            median.alias("median_price"),
            (price / median).alias("price_ratio"),
        )
    )


@job
def city_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Map each city name variant to its most frequent spelling within the state.

    Title casing alone does not normalize differences in accents, hyphens or spacing.
    """
    cities = union_by_name(
        read_table(spark, bronze_dir, extract).select(
            normalize_state_code(trim(f"{prefix}_state")).alias("state"),
            col(f"{prefix}_city").alias("spelling"),
        )
        for extract, prefix in ADDRESS_PREFIXES.items()
    )
    counts = count_by(drop_incomplete(cities), "state", "spelling")
    spellings = materialize(
        counts.withColumn("city_key", spelling_key("spelling")), "spellings"
    )
    city_keys = ["state", "city_key"]
    canonical_spellings = deduplicate_by_key(
        spellings, city_keys, prefer=[-col("row_count")], keep=["spelling"]
    )
    return lookup_join(
        spellings,
        canonical_spellings.withColumnRenamed("spelling", "standard_spelling"),
        city_keys,
    )
