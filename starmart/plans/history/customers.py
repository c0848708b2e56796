"""Track the address history and changes that are lost when the customer dimension is overwritten."""

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import job
from starmart.operators.changes import diff_tables, build_scd2_history
from starmart.operators.joins import as_of_join
from starmart.operators.rows import drop_incomplete, union_by_name
from starmart.plans.entities import current_orders
from starmart.plans.history.landing import landed
from starmart.plans.silver.cleaners import clean_customers, standard_customers
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import overwrite_table, read_table


@job
def load_customer_history(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `customer_history` with the SCD Type 2 history of complete customer records."""
    customers = standard_customers(
        read_table(spark, bronze_dir, "raw_customers"), "landed_at"
    )
    history = build_scd2_history(
        drop_incomplete(customers), ["customer_id"], "landed_at"
    )
    return overwrite_table(history, out_dir, "customer_history")


@job
def addresses_at_purchase(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Join each order to the customer address known as of its purchase time."""
    silver = SilverTables.open(spark, bronze_dir)
    orders = current_orders(silver, "customer_id", "purchased_at")
    addresses = load_customer_history(spark, bronze_dir).select(
        "customer_id", "valid_from", "version_no", "zip_code", "city", "state"
    )
    customer_ids = union_by_name(
        table.select("customer_id") for table in (silver["orders"], addresses)
    )
    joined = as_of_join(
        orders, addresses, ["customer_id"], "purchased_at", "valid_from", customer_ids
    )
    return joined.drop("valid_from")


@job
def customer_changes(
    spark: SparkSession, bronze_dir: str, since: str = "2024-07-01"
) -> DataFrame:
    """Return customers a full refresh inserts, updates or deletes relative to a load at `since`."""
    raw = read_table(spark, bronze_dir, "raw_customers")
    previous_snapshot = clean_customers(raw.where(landed(before=since)))
    return diff_tables(previous_snapshot, clean_customers(raw), ["customer_id"])
