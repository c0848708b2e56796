"""Load the star schema into a warehouse, either all five tables together or individually.

`warehouse` is a `Database`, a `Folder` or a folder path. If omitted, the job writes to a scratch
directory, which is useful for trial runs.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from starmart.catalog import job
from starmart.operators.ordered import number_rows
from starmart.operators.quality import count_primary_key_violations, count_table_rows
from starmart.plans.gold import model
from starmart.plans.gold.integrity import DIMENSIONS, FACT, PRIMARY_KEYS, key_report
from starmart.plans.silver.tables import SILVER_TABLES, SilverTables
from starmart.session import run_concurrently
from starmart.sources.parquet import overwrite_table, read_table
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.warehouse import Folder, Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Numeric partition columns for reading the gold tables from a database in parallel.
SPLIT_COLUMNS = {
    "dim_customers": "zip_code",
    "dim_products": "product_weight_kg",
    "dim_sellers": "zip_code",
    "fact_sales": "date_key",
}

WarehouseTarget = Warehouse | str | None


class KeyIntegrityError(RuntimeError):
    """Raised when a strict load finds null, duplicate or orphaned keys."""


def reach(spark: SparkSession, warehouse: WarehouseTarget) -> Warehouse:
    """Resolve the target to a `Warehouse` and check that it is reachable."""
    if warehouse is None or isinstance(warehouse, str):
        warehouse = Folder(warehouse or create_scratch_folder(spark, "gold"))
    warehouse.check(spark)
    return warehouse


def load_gold(
    spark: SparkSession,
    silver_dir: str,
    warehouse: WarehouseTarget,
    exact_totals: bool = False,
    strict: bool = False,
    on_stored: Callable[[str], None] | None = None,
    silver_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the star schema from the stored silver tables, load it and validate its keys.

    Returns `row_count`, `null_keys`, `duplicate_keys` and `orphan_rows` for each loaded table.
    Key violations are logged as warnings; with `strict` they also fail the job after the load.
    `on_stored` is called with each table's name once it is loaded. Silver tables with a row count
    in `silver_counts` are not recounted.
    """
    target = reach(spark, warehouse)
    silver, _ = read_silver(spark, silver_dir, silver_counts)
    report = key_report(
        publish_star_schema(spark, silver, target, exact_totals, on_stored)
    )
    invalid_tables = [
        row.table_name
        for row in report.collect()
        if _log_validation_results(**row.asDict())
    ]
    if strict and invalid_tables:
        raise KeyIntegrityError(f"key faults in {', '.join(sorted(invalid_tables))}")
    return report


def read_silver(
    spark: SparkSession, silver_dir: str, known_counts: Mapping[str, int] | None = None
) -> tuple[SilverTables, dict[str, int]]:
    """Read the silver tables, count those not in `known_counts`, and warn about empty tables."""
    tables = run_concurrently(
        spark, SILVER_TABLES, lambda name: read_table(spark, silver_dir, name)
    )
    counts = dict(known_counts or {})
    if uncounted := {
        name: table for name, table in tables.items() if name not in counts
    }:
        counts.update(count_table_rows(uncounted).collect())
    for name, count in counts.items():
        log.info("gold: read %d rows from silver %s", count, name)
        if not count:
            log.warning("gold: silver %s is empty", name)
    return SilverTables(tables.__getitem__), counts


def publish_star_schema(
    spark: SparkSession,
    silver: SilverTables,
    warehouse: Warehouse,
    exact_totals: bool = False,
    on_stored: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Build and stage each of the five tables once, then overwrite the warehouse tables."""
    with warehouse.staging(spark) as staging_dir:

        def stage_table(name: str) -> None:
            staged_df = overwrite_table(
                model.DIMENSION_BUILDERS[name](silver), staging_dir, name
            )
            if name == "dim_date":
                overwrite_table(
                    model.fact_sales(silver, exact_totals, staged_df), staging_dir, FACT
                )

        run_concurrently(spark, DIMENSIONS, stage_table)
        return publish_staged_tables(spark, staging_dir, warehouse, on_stored)


def publish_staged_tables(
    spark: SparkSession,
    staging_dir: str,
    warehouse: Warehouse,
    on_stored: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Publish the four staged dimensions, then the fact table, and return the loaded tables."""

    def publish_table(name: str) -> DataFrame:
        _log_preview(name, read_table(spark, staging_dir, name))
        table = warehouse.adopt(spark, staging_dir, name)
        if on_stored:
            on_stored(name)
        return table

    return {
        **run_concurrently(spark, DIMENSIONS, publish_table),
        FACT: publish_table(FACT),
    }


@job
def load_dim_customers(
    spark: SparkSession, data_dir: str, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Overwrite `dim_customers`: customers with the coordinates, city and state of their zip prefix."""
    return _load_table(spark, data_dir, warehouse, "dim_customers", model.dim_customers)


@job
def load_dim_products(
    spark: SparkSession, data_dir: str, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Overwrite `dim_products`: products with category, weight and volume."""
    return _load_table(spark, data_dir, warehouse, "dim_products", model.dim_products)


@job
def load_dim_sellers(
    spark: SparkSession, data_dir: str, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Overwrite `dim_sellers`: sellers with the coordinates of their zip prefix."""
    return _load_table(spark, data_dir, warehouse, "dim_sellers", model.dim_sellers)


@job
def load_dim_date(
    spark: SparkSession, data_dir: str, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Overwrite `dim_date`: one row per distinct purchase date."""
    return _load_table(spark, data_dir, warehouse, "dim_date", model.dim_date)


@job
def load_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Overwrite `fact_sales`: every item sold, with its keys and order-level metrics."""
    return _load_table(spark, data_dir, warehouse, FACT, model.fact_sales)


@job
def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's fact table total, actual paid total, payment types and review score."""
    return model.compute_order_metrics(SilverTables.open(spark, data_dir))


@job
def number_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers sequential surrogate keys from 1 to N, ordered by `customer_id`."""
    customer_ids = SilverTables.open(spark, data_dir)["customers"].select(
        "customer_id", "customer_unique_id"
    )
    numbered_df = number_rows(customer_ids, ["customer_id"], "customer_number")
    return numbered_df.select("customer_id", "customer_number", "customer_unique_id")


def _load_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseTarget,
    name: str,
    build: Callable[[SilverTables], DataFrame],
) -> DataFrame:
    loaded_df = reach(spark, warehouse).replace(
        name, build(SilverTables.open(spark, data_dir))
    )
    _log_validation_results(
        name,
        **count_primary_key_violations(loaded_df, PRIMARY_KEYS[name]).first().asDict(),
    )
    return loaded_df


def _log_preview(name: str, table: DataFrame) -> None:
    rows = table.select(to_json(struct("*"))).head(PREVIEW_ROWS)
    log.info(
        "gold %s: %s\n%s",
        name,
        table.schema.simpleString(),
        "\n".join(r[0] for r in rows),
    )


def _log_validation_results(
    table_name: str, row_count: int, **violation_counts: int
) -> bool:
    """Log a table's row count and key violations, and return whether it has any violations."""
    log.info("gold %s: loaded %d rows", table_name, row_count)
    violations = [
        f"{check}={count}" for check, count in violation_counts.items() if count
    ]
    if violations:
        log.warning("gold %s has key faults: %s", table_name, ", ".join(violations))
    return bool(violations)
