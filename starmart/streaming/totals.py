"""Streaming jobs that maintain running totals.

Each batch is aggregated and merged into a stored table. Unlike watermarked windows, these totals
are never finalized: arbitrarily late rows are counted, and the latest periods are visible.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import truncate_to_day, truncate_to_hour, month_label
from starmart.functions.measures import total
from starmart.operators.rows import drop_incomplete, union_by_name
from starmart.plans.entities import get_product_categories, with_category
from starmart.plans.silver.cleaners import clean_order_items, clean_orders
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialized
from starmart.sources.versioned import VersionedTable
from starmart.streaming.base import StreamJob, add_to_totals, is_batch_applied

LATENESS_THRESHOLD = timedelta(days=30)
WINDOW_DAYS = 7


class HourlyOrders(StreamJob):
    """Count order rows and distinct orders per purchase hour.

    Rows that land more than 30 days after purchase are counted separately and written to a side
    table. Previously counted orders are partitioned by month, and each batch reads only the
    partitions for its purchase months, so its cost does not grow with the history.
    """

    def result(self) -> DataFrame:
        return self._counts.read()

    def late_rows(self) -> DataFrame:
        """Return the side table of cleaned rows that exceeded the lateness threshold."""
        return self._read_batches("late_orders")

    def _writer(self) -> DataStreamWriter:
        orders = clean_orders(self._arrivals("raw_orders"))
        valid_orders = drop_incomplete(orders, ["order_purchase_timestamp"])
        return valid_orders.writeStream.foreachBatch(self._count)

    @cached_property
    def _counts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out_dir}/hourly_orders")

    @cached_property
    def _counted(self) -> VersionedTable:
        root = f"{self.out_dir}/counted_orders"
        return VersionedTable(self.spark, root, month_label("hour_start"))

    def _count(self, orders: DataFrame, batch_id: int) -> None:
        # Counted orders are committed last, so a replay identifies the same orders as new.
        if is_batch_applied(self._counted, batch_id):
            return
        purchased_at = col("order_purchase_timestamp")
        is_late = col("landed_at") > purchased_at + LATENESS_THRESHOLD
        self._write_batch("late_orders", orders.where(is_late), batch_id)

        order_counts = orders.groupBy(
            truncate_to_hour(purchased_at).alias("hour_start"), "order_id"
        ).agg(
            count_if(~is_late).alias("row_count"), count_if(is_late).alias("late_rows")
        )
        with materialized(order_counts, "order-hours") as order_counts:
            new_orders = order_counts.where(col("row_count") > 0).select(
                "hour_start", "order_id"
            )
            if self._counted.exists():
                counted_orders = self._counted.read(
                    self._counted.partitions_of(new_orders)
                )
                new_orders = new_orders.join(
                    counted_orders, new_orders.columns, "left_anti"
                )
            increments = union_by_name(
                [order_counts, new_orders.withColumn("order_count", lit(1))]
            ).select("hour_start", "row_count", "order_count", "late_rows")
            add_to_totals(self._counts, increments, ["hour_start"], batch_id)
            self._counted.append(new_orders, batch_id=batch_id)


@dataclass
class CategoryRevenue(StreamJob):
    """Sum units and revenue per category over seven-day landing time windows that slide daily.

    Products are read once per run from the bronze or silver folder `data_dir`.
    """

    data_dir: str

    def result(self) -> DataFrame:
        return self._totals.read()

    def _writer(self) -> DataStreamWriter:
        items = clean_order_items(self._arrivals("raw_order_items"))
        return items.select(
            "product_id", "price", "landed_at"
        ).writeStream.foreachBatch(self._add)

    @cached_property
    def _totals(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out_dir}/category_revenue")

    @cached_property
    def _categories(self) -> DataFrame:
        return get_product_categories(SilverTables.open(self.spark, self.data_dir))

    def _add(self, items: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day to avoid exploding every item into seven windows.
        window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        increments = (
            with_category(items, self._categories)
            .groupBy(truncate_to_day("landed_at").alias("day"), "product_category")
            .agg(count("*").alias("unit_count"), total("price").alias("revenue"))
            .select(
                window_starts.alias("window_start"),
                "product_category",
                "unit_count",
                "revenue",
            )
        )
        add_to_totals(
            self._totals, increments, ["window_start", "product_category"], batch_id
        )
