"""Maintain a table of the latest version of each order by upserting order exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import job
from starmart.functions.dates import month_label
from starmart.plans.entities import latest_exports
from starmart.plans.history.landing import build_load_filters
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.versioned import VersionedTable


def open_order_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Open the order table, partitioned by purchase month.

    Orders stop changing after a few weeks, so merges can skip older partitions.
    """
    return VersionedTable(spark, table_dir, month_label("order_purchase_timestamp"))


def merge_exports(table: VersionedTable, exports: DataFrame) -> None:
    """Upsert the latest version of each order. Batches may be replayed or arrive out of order."""
    table.merge(exports, ["order_id"], latest_exports)


@job
def upsert_orders(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Upsert order exports into the order table, in batches split at the `landed_at` cutoffs."""
    table = open_order_table(spark, table_dir or create_scratch_folder(spark, "orders"))
    exports = SilverTables.open(spark, data_dir)["orders"]
    for batch_filter in build_load_filters(cutoffs):
        merge_exports(table, exports.where(batch_filter))
    return table.read()
