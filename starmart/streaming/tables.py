"""Streaming jobs that incrementally update silver and dimension tables."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.joins import lookup_join
from starmart.operators.rows import drop_incomplete, deduplicate_by_key, latest_first
from starmart.plans.silver.cleaners import (
    clean_payments,
    clean_reviews,
    standard_customers,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.keyed import MergeOnReadTable
from starmart.sources.parquet import read_table, table_path
from starmart.sources.scratch import materialize
from starmart.streaming.base import StreamJob


class SilverReviews(StreamJob):
    """Clean incoming reviews and append them to the silver table `reviews`."""

    def result(self) -> DataFrame:
        return read_table(self.spark, self.out_dir, "reviews")

    def _writer(self) -> DataStreamWriter:
        # The file sink logs the files committed by each batch, and readers see only those.
        reviews = clean_reviews(self._arrivals("raw_reviews"))
        path = table_path(self.out_dir, "reviews")
        return reviews.writeStream.format("parquet").option("path", path)


class UniquePayments(StreamJob):
    """Deduplicate payments, which the source may redeliver weeks later.

    Duplicates can arrive arbitrarily late, so state is never evicted.
    """

    def result(self) -> DataFrame:
        return self._read_batches("payments")

    def _writer(self) -> DataStreamWriter:
        payments = clean_payments(self._arrivals("raw_payments")).drop("landed_at")
        # dropDuplicates would shuffle all duplicates of a payment to one task. Partial aggregation
        # combines them before the shuffle. A payment is new if its first batch is also its latest.
        return (
            payments.withColumn("batch_time", current_timestamp())
            .groupBy(*payments.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .drop("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(partial(self._write_batch, "payments"))
        )


@dataclass
class CurrentCustomers(StreamJob):
    """Maintain an SCD Type 1 dimension of each customer's latest complete address and coordinates.

    The latest record is kept regardless of arrival order, so replays and out-of-order data need
    no extra state. Geolocation is read once per run from the bronze or silver folder `data_dir`.
    """

    data_dir: str

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        changes = drop_incomplete(
            standard_customers(self._arrivals("raw_customers"), "landed_at")
        )
        return changes.writeStream.foreachBatch(self._upsert)

    @cached_property
    def _table(self) -> MergeOnReadTable:
        root = f"{self.out_dir}/dim_customers"
        return MergeOnReadTable(self.spark, root, "customer_key", _get_latest_addresses)

    @cached_property
    def _coordinates(self) -> DataFrame:
        geolocation = SilverTables.open(self.spark, self.data_dir)["geolocation"]
        zip_code = col("zip_prefix").alias("zip_code")
        return materialize(
            geolocation.select(zip_code, "latitude", "longitude"), "coordinates"
        )

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        enriched_df = lookup_join(changes, self._coordinates, "zip_code").select(
            col("customer_id").alias("customer_key"),
            "customer_unique_id",
            "zip_code",
            col("city").alias("customer_city"),
            col("state").alias("customer_state"),
            "latitude",
            "longitude",
            col("landed_at").alias("updated_at"),
        )
        self._table.upsert(_get_latest_addresses(enriched_df), batch_id=batch_id)


def _get_latest_addresses(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        rows, ["customer_key"], prefer=[latest_first("updated_at")]
    )
