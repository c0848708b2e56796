"""Repair key integrity in the star schema and reconcile fact totals against the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from starmart.catalog import job
from starmart.functions.measures import zero_if_null, total
from starmart.functions.parsing import DOUBLE, TEXT, parse_column
from starmart.operators.keys import complete_dimension
from starmart.operators.quality import union_reports
from starmart.operators.rows import aggregate_rows, is_complete
from starmart.plans.extracts import REQUIRED_IDS
from starmart.plans.gold import model
from starmart.plans.gold.integrity import FACT, PRIMARY_KEYS, key_report
from starmart.plans.gold.layer import WarehouseTarget, publish_staged_tables, reach
from starmart.plans.silver.tables import SilverTables
from starmart.session import run_concurrently
from starmart.sources.parquet import overwrite_table, read_table
from starmart.sources.scratch import materialized


@job
def load_repaired_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: WarehouseTarget = None,
    exact_totals: bool = False,
) -> DataFrame:
    """Load the star schema with dimensions that satisfy all primary and foreign key constraints.

    After a standard load, dashboard joins drop sales for unknown customers and double-count
    products listed twice. This load deduplicates dimension keys and adds inferred members for
    missing ones; the fact is unchanged. Returns the key report with `inferred_rows` per table.
    """
    target = reach(spark, warehouse)
    silver = SilverTables.open(spark, data_dir)
    with target.staging(spark) as staging_dir, materialized(
        model.dim_date(silver), "dates"
    ) as dates:
        fact = overwrite_table(
            model.fact_sales(silver, exact_totals, dates), staging_dir, FACT
        )
        dimensions = model.build_dimensions(silver) | {"dim_date": dates}

        def stage_dimension(name: str) -> None:
            repaired_df = complete_dimension(dimensions[name], fact, PRIMARY_KEYS[name])
            overwrite_table(repaired_df, staging_dir, name)

        run_concurrently(spark, dimensions, stage_dimension)
        loaded_tables = publish_staged_tables(spark, staging_dir, target)
    inferred_count = count_if("is_inferred").alias("inferred_rows")
    inferred_report = union_reports(
        {name: loaded_tables[name].agg(inferred_count) for name in dimensions}
    )
    return (
        key_report(loaded_tables).join(inferred_report, "table_name", "left").fillna(0)
    )


@job
def revenue_bridge(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Reconcile units and revenue between the order items extract and the sales fact table.

    The fact table drops items with a missing ID or no matching order, and duplicates items whose
    order has multiple versions. The first four steps sum to the last.
    """
    raw = read_table(spark, bronze_dir, "raw_order_items")
    is_valid = is_complete(raw, REQUIRED_IDS["raw_order_items"])
    item_totals = raw.groupBy(
        when(is_valid, parse_column(raw, "order_id", TEXT)).alias("order_id")
    ).agg(
        count("*").alias("units"),
        total(parse_column(raw, "price", DOUBLE)).alias("revenue"),
    )
    versions_per_order = (
        model.get_order_versions(SilverTables.open(spark, bronze_dir))
        .groupBy("order_id")
        .count()
    )
    version_count = zero_if_null("count")
    has_ids = isnotnull("order_id")
    step_multipliers = {
        "extract": lit(1),
        "missing_id": when(~has_ids, -1),
        "unknown_order": when(has_ids & (version_count == 0), -1),
        "repeated_order": when(version_count > 1, version_count - 1),
        "fact": version_count,
    }

    def build_step(step_no: int, name: str, multiplier: Column) -> dict[str, Column]:
        return {
            "step_no": lit(step_no),
            "step": lit(name),
            "unit_count": total(multiplier * col("units")),
            "revenue": total(multiplier * col("revenue")),
        }

    steps = [
        build_step(step_no, *entry)
        for step_no, entry in enumerate(step_multipliers.items(), start=1)
    ]
    return aggregate_rows(
        item_totals.join(versions_per_order, "order_id", "left"), steps
    )
