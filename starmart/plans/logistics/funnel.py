"""Order fulfilment funnel: drop-off and duration per stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from starmart.catalog import job
from starmart.functions.dates import elapsed_days, truncate_to_month
from starmart.functions.parsing import to_timestamp
from starmart.operators.quantiles import exact_quantiles
from starmart.plans.entities import current_orders
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

# Stage name -> (start timestamp column, end timestamp column).
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}


@job
def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel order counts and durations in hours, per purchase month and stage."""
    timestamp_columns = (
        "purchased_at",
        "approved_at",
        "order_delivered_carrier_date",
        "delivered_at",
    )
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            isnotnull(start).alias("entered"),
            (elapsed_days(start, end) * 24).alias("hours"),
        )
        for stage, (start, end) in STAGES.items()
    )
    order_stages = materialize(
        current_orders(SilverTables.open(spark, data_dir), *timestamp_columns)
        .where(isnotnull("purchased_at"))
        .withColumn("shipped_at", to_timestamp(col("order_delivered_carrier_date")))
        .select(
            truncate_to_month("purchased_at").alias("purchase_month"),
            inline(array(*stage_structs)),
        ),
        "stages",
    )
    keys = ["purchase_month", "stage"]
    hours = col("hours")
    stage_stats = order_stages.groupBy(*keys).agg(
        count_if("entered").alias("entered_orders"),
        count_if(col("entered") & hours.isNull()).alias("unfinished_orders"),
        count_if(hours < 0).alias("reversed_orders"),
        count_if(hours >= 0).alias("finished_orders"),
        avg(when(hours >= 0, hours)).alias("avg_hours"),
    )
    finished_stages = order_stages.where(hours >= 0)
    quantiles = exact_quantiles(
        finished_stages, keys, "hours", median_hours=0.5, p90_hours=0.9
    )
    return stage_stats.join(quantiles.drop("value_count"), keys, "left")
