"""An append-only date dimension that keeps the date keys in existing fact rows valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.catalog import job
from starmart.plans.gold.model import build_date_rows, get_purchase_dates
from starmart.plans.history.landing import build_load_filters
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.versioned import VersionedTable


def append_new_dates(table: VersionedTable, orders: DataFrame, load_no: int) -> None:
    """Append purchase dates missing from the dimension, continuing from its maximum `date_key`."""
    dates, max_key = get_purchase_dates(orders), 0
    if table.exists():
        existing_dates = table.read()
        dates = dates.join(existing_dates, "full_date", "left_anti")
        max_key = existing_dates.agg(F.max("date_key")).first()[0] or 0
    table.append(build_date_rows(dates, max_key).withColumn("load_no", lit(load_no)))


@job
def extend_dim_date(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-07-01",),
) -> DataFrame:
    """Load the date dimension incrementally and return each date's key and first load number."""
    table = VersionedTable(spark, table_dir or create_scratch_folder(spark, "dates"))
    orders = SilverTables.open(spark, data_dir)["orders"]
    for load_no, load_filter in enumerate(build_load_filters(cutoffs), start=1):
        append_new_dates(table, orders.where(load_filter), load_no)
    return table.read().select("full_date", "date_key", "load_no")
