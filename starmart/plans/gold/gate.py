"""Quality gate that logs every run and keeps the last good load if any silver table is empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from starmart.plans.gold.integrity import FACT
from starmart.plans.gold.layer import (
    WarehouseTarget,
    publish_star_schema,
    reach,
    read_silver,
)
from starmart.sources.versioned import VersionedTable


def load_gold_if_complete(
    spark: SparkSession,
    silver_dir: str,
    warehouse: WarehouseTarget,
    log_dir: str,
    exact_totals: bool = False,
) -> DataFrame:
    """Publish the star schema unless a silver table is empty, and append the run to an audit log.

    Returns the log, with one row per `run_no` and silver table: `rows_read`, `previous_rows` (from
    the last published run), the `published` flag, and `fact_rows` (fact row count after the run).
    """
    target = reach(spark, warehouse)
    run_log = VersionedTable(spark, log_dir)
    silver, counts = read_silver(spark, silver_dir)
    previous_state = {
        "run_no": 0,
        "published_counts": {},
        "fact_rows": 0,
    } | run_log.notes()
    new_state, is_complete = previous_state | {
        "run_no": previous_state["run_no"] + 1
    }, all(counts.values())
    if is_complete:
        fact = publish_star_schema(spark, silver, target, exact_totals)[FACT]
        new_state |= {"published_counts": counts, "fact_rows": fact.count()}

    entries = (
        struct(
            lit(new_state["run_no"]).alias("run_no"),
            lit(name).alias("table_name"),
            lit(count).cast("long").alias("rows_read"),
            lit(previous_state["published_counts"].get(name))
            .cast("long")
            .alias("previous_rows"),
            lit(is_complete).alias("published"),
            lit(new_state["fact_rows"]).cast("long").alias("fact_rows"),
        )
        for name, count in counts.items()
    )
    run_log.append(spark.range(1).select(inline(array(*entries))), **new_state)
    return run_log.read()
