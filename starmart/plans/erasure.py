"""Erase accounts past their retention date from the bronze, silver and gold layers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit

from starmart.functions.parsing import TEXT
from starmart.operators.quality import count_rows_per_key
from starmart.operators.rows import union_by_name
from starmart.operators.screening import ExactKeyFilter, key_remover
from starmart.plans.history.landing import landed
from starmart.sources.files import Journal
from starmart.sources.parquet import (
    truncate_target_table,
    move_files,
    overwrite_table,
    read_table,
)
from starmart.sources.scratch import materialized

# (layer, table, column linking it to an account). The last two tables determine which accounts
# have expired, so a run interrupted before reaching them finds the same accounts on retry.
PII_TABLES = (
    ("gold", "fact_sales", "customer_key"),
    ("gold", "dim_customers", "customer_key"),
    ("silver", "order_items", "order_id"),
    ("silver", "payments", "order_id"),
    ("silver", "reviews", "order_id"),
    ("silver", "orders", "customer_id"),
    ("silver", "customers", "customer_id"),
    ("bronze", "raw_order_items", "order_id"),
    ("bronze", "raw_payments", "order_id"),
    ("bronze", "raw_reviews", "order_id"),
    ("bronze", "raw_orders", "customer_id"),
    ("bronze", "raw_customers", "customer_id"),
)


def erase_expired_accounts(
    spark: SparkSession, lake_dir: str, retention_date: str
) -> DataFrame:
    """Erase accounts whose rows all landed before `retention_date`, and orders exclusive to them.

    `lake_dir` contains the `bronze`, `silver` and `gold` directories. Each table is rewritten so
    the rows are physically deleted. Rerun with the same arguments to resume an interrupted run.
    Returns `rows_deleted` (by this call) and `rows_kept` for each table.
    """
    swapper = _TableSwapper(spark, lake_dir)
    swapper.finish()
    stored = _read_pii_tables(spark, lake_dir)
    counts_before = _count_rows(stored)
    with _expired_key_removers(stored, retention_date) as (
        remove_customers,
        remove_orders,
    ):
        for layer, name, column in PII_TABLES:
            remove_expired = remove_orders if column == "order_id" else remove_customers
            keyed_df = stored[name].withColumn("_id", _id(column))
            swapper.replace(layer, name, remove_expired(keyed_df).drop("_id"))
    counts_after = _count_rows(_read_pii_tables(spark, lake_dir))
    return union_by_name(
        spark.range(1).select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(counts_before[name] - counts_after[name])
            .cast("long")
            .alias("rows_deleted"),
            lit(counts_after[name]).cast("long").alias("rows_kept"),
        )
        for layer, name, _ in PII_TABLES
    )


def _read_pii_tables(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, f"{lake_dir}/{layer}", name)
        for layer, name, _ in PII_TABLES
    }


def _count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows in each table using a single aggregation that reads no columns."""
    return count_rows_per_key(tables).collect()[0].asDict()


@contextmanager
def _expired_key_removers(
    stored: Mapping[str, DataFrame], retention_date: str
) -> Iterator[tuple[ExactKeyFilter, ExactKeyFilter]]:
    """Yield a customer filter and an order filter, each dropping rows whose `_id` has expired."""

    def select_stored_ids(*columns: str) -> DataFrame:
        return union_by_name(
            stored[name].select(_id(column))
            for _, name, column in PII_TABLES
            if column in columns
        )

    customers = stored["raw_customers"]
    orders = stored["raw_orders"]
    with (
        materialized(
            _find_expired_customers(customers, orders, retention_date), "expired"
        ) as expired_customers,
        key_remover(
            expired_customers, "_id", select_stored_ids("customer_id", "customer_key")
        ) as customer_filter,
        materialized(
            _find_expired_orders(orders, customer_filter), "expired"
        ) as expired_orders,
        key_remover(
            expired_orders, "_id", select_stored_ids("order_id")
        ) as order_filter,
    ):
        yield customer_filter, order_filter


def _find_expired_customers(
    customers: DataFrame, orders: DataFrame, retention_date: str
) -> DataFrame:
    return (
        union_by_name(
            table.select(_id("customer_id"), "landed_at")
            for table in (customers, orders)
        )
        .groupBy("_id")
        .agg(every(landed(before=retention_date)).alias("expired"))
        .where("expired")
    )


def _find_expired_orders(
    orders: DataFrame, customer_filter: ExactKeyFilter
) -> DataFrame:
    return (
        customer_filter.mark(orders.select("order_id", _id("customer_id")), "expired")
        .groupBy(_id("order_id"))
        .agg(every("expired").alias("expired"))
        .where("expired")
    )


def _id(column: str) -> Column:
    return col(column).cast(TEXT).alias("_id")


class _TableSwapper:
    """Replaces one table at a time with staged files, journaling each step so it can resume."""

    def __init__(self, spark: SparkSession, lake_dir: str):
        self._spark = spark
        self._lake_dir = lake_dir
        self._staging_dir = f"{lake_dir}/erasure"
        self._journal = Journal(spark, f"{self._staging_dir}/_progress")

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows`, which may be derived from that same table."""
        overwrite_table(rows, self._staging_dir, name)
        self._journal.append({"layer": layer, "name": name, "step": "staged"})
        self.finish()

    def finish(self) -> None:
        """Complete any pending steps of the most recent replacement."""
        record = self._journal.latest()
        if record and record["step"] != "done":
            path_args = (
                self._staging_dir,
                f"{self._lake_dir}/{record['layer']}",
                record["name"],
            )
            if record["step"] == "staged":
                truncate_target_table(self._spark, *path_args)
                self._journal.append(record | {"step": "moving"})
            move_files(self._spark, *path_args)
            self._journal.append(record | {"step": "done"})
