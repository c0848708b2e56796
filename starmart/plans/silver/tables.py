"""Access to silver tables, either read from storage or cleaned from bronze on the fly."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.extracts import EXTRACTS
from starmart.plans.silver import cleaners
from starmart.sources.parquet import table_exists, read_table

# Maps each silver table to its cleaner and the cleaner's input extracts.
TABLE_DEFINITIONS = {
    "customers": (cleaners.clean_customers, ["raw_customers"]),
    "geolocation": (cleaners.clean_geolocation, ["raw_geolocation"]),
    "orders": (cleaners.clean_orders, ["raw_orders"]),
    "order_items": (cleaners.clean_order_items, ["raw_order_items"]),
    "payments": (cleaners.clean_payments, ["raw_payments"]),
    "reviews": (cleaners.clean_reviews, ["raw_reviews"]),
    "sellers": (cleaners.clean_sellers, ["raw_sellers"]),
    "products": (cleaners.clean_products, ["raw_products", "raw_category_translation"]),
}

SILVER_TABLES = tuple(TABLE_DEFINITIONS)


class SilverTables:
    """Lazily opened silver tables, accessed by name, e.g. `silver["orders"]`."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def stored(cls, spark: SparkSession, silver_dir: str) -> SilverTables:
        """Read the tables written by the silver layer."""
        return cls(lambda name: read_table(spark, silver_dir, name))

    @classmethod
    def cleaned(cls, read_extract: Callable[[str], DataFrame]) -> SilverTables:
        """Build the tables as lazy plans over the extracts. Only columns in use are converted."""

        def clean_table(name: str) -> DataFrame:
            cleaner, extracts = TABLE_DEFINITIONS[name]
            return cleaner(*map(read_extract, extracts))

        return cls(clean_table)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> SilverTables:
        """Open the tables, detecting whether `data_dir` holds bronze or silver data."""
        if any(table_exists(spark, data_dir, extract) for extract in EXTRACTS):
            return cls.cleaned(lambda extract: read_table(spark, data_dir, extract))
        return cls.stored(spark, data_dir)
