"""Silver orders partitioned by purchase month, so single-month reads use partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from starmart.catalog import job
from starmart.functions.dates import month_label
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import overwrite_table, read_table

TABLE = "orders_by_month"


@job
def partition_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `orders_by_month`, partitioned by purchase month, and return a monthly summary."""
    purchased_at = col("order_purchase_timestamp")
    orders = SilverTables.open(spark, data_dir)["orders"]
    orders_with_month = orders.withColumn("purchase_month", month_label(purchased_at))
    return (
        overwrite_table(
            orders_with_month, out_dir, TABLE, partition_by=["purchase_month"]
        )
        .groupBy("purchase_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            count_if(col("delivery_delay") > 0).alias("late_rows"),
            F.min(purchased_at).alias("first_purchase"),
            F.max(purchased_at).alias("last_purchase"),
        )
    )


def read_month(spark: SparkSession, folder: str, month: str) -> DataFrame:
    """Read the orders partition for `month`, given as 'yyyy-MM' or 'unknown'."""
    return read_table(spark, folder, TABLE).where(col("purchase_month") == month)
