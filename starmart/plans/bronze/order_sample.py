"""Sample the order extracts for development, preserving referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import job
from starmart.operators.joins import lookup_join
from starmart.operators.quality import count_rows_per_key
from starmart.operators.rows import drop_incomplete, in_sample
from starmart.session import run_concurrently
from starmart.sources.parquet import overwrite_table, read_table

# Child tables of orders, keyed by the name of their row count column in the result.
_CHILD_TABLES = {
    "item_rows": "raw_order_items",
    "payment_rows": "raw_payments",
    "review_rows": "raw_reviews",
}


@job
def sample_orders(
    spark: SparkSession,
    bronze_dir: str,
    sample_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of orders with all their items, payments and reviews.

    Returns each sampled order with its row counts in the four output tables.
    """

    def read_sample(table_name: str) -> DataFrame:
        df = drop_incomplete(read_table(spark, bronze_dir, table_name), ["order_id"])
        return df.where(in_sample("order_id", fraction, seed))

    orders = overwrite_table(read_sample("raw_orders"), sample_dir, "raw_orders")

    def write_child_table(count_col: str) -> DataFrame:
        # Each table independently samples the same IDs; the join only drops orphan rows.
        table_name = _CHILD_TABLES[count_col]
        df = lookup_join(
            read_sample(table_name),
            orders.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        return overwrite_table(df, sample_dir, table_name)

    return count_rows_per_key(
        {
            "order_rows": orders,
            **run_concurrently(spark, _CHILD_TABLES, write_child_table),
        },
        "order_id",
    )
