"""Immutable load archive for rebuilding the sales fact as of any load."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starmart.catalog import job
from starmart.functions.dates import truncate_to_month
from starmart.functions.measures import total
from starmart.operators.rows import union_by_name
from starmart.plans.gold.model import fact_sales
from starmart.plans.history.facts import FACT_SOURCES
from starmart.plans.history.landing import build_load_filters
from starmart.plans.silver.tables import SilverTables
from starmart.session import run_concurrently
from starmart.sources.files import Journal
from starmart.sources.parquet import read_table, table_path
from starmart.sources.scratch import create_scratch_folder


def archive_load(
    spark: SparkSession,
    archive_dir: str,
    load_no: int,
    extracts: Mapping[str, DataFrame],
) -> None:
    """Archive a load unless it is already archived. Load numbers start at 1.

    Each attempt writes to its own folder, which is committed to the journal only once complete.
    """
    journal = _journal(spark, archive_dir, load_no)
    attempt_id = f"load-{load_no}-{uuid.uuid4().hex}"
    if journal.latest() is None:
        folder = f"{archive_dir}/{attempt_id}"
        run_concurrently(
            spark,
            extracts,
            lambda name: extracts[name].write.parquet(table_path(folder, name)),
        )
        journal.append({"folder": attempt_id})


def replay_fact(spark: SparkSession, archive_dir: str, load_no: int) -> DataFrame:
    """Rebuild the sales fact as of load `load_no`, using only the archive."""
    records = [_journal(spark, archive_dir, n).latest() for n in range(1, load_no + 1)]
    if None in records:
        raise FileNotFoundError(
            f"load {records.index(None) + 1} is not complete in {archive_dir}"
        )
    folders = [f"{archive_dir}/{record['folder']}" for record in records]
    return fact_sales(
        SilverTables.cleaned(
            lambda name: union_by_name(read_table(spark, f, name) for f in folders)
        )
    )


@job
def replay_loads(
    spark: SparkSession,
    bronze_dir: str,
    archive_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Archive loads split at the ingestion time `cutoffs`; return monthly sales as of each load."""
    archive_dir = archive_dir or create_scratch_folder(spark, "archive")
    extracts = {
        f"raw_{name}": read_table(spark, bronze_dir, f"raw_{name}")
        for name in FACT_SOURCES
    }
    load_filters = dict(enumerate(build_load_filters(cutoffs), start=1))
    for load_no, load_filter in load_filters.items():
        archive_load(
            spark,
            archive_dir,
            load_no,
            {name: df.where(load_filter) for name, df in extracts.items()},
        )
    return (
        union_by_name(
            replay_fact(spark, archive_dir, n).withColumn("load_no", lit(n))
            for n in load_filters
        )
        .groupBy(
            "load_no",
            truncate_to_month("order_purchase_timestamp").alias("purchase_month"),
        )
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("order_id").alias("order_count"),
            count("total_order_value").alias("paid_rows"),
            count("avg_review_score").alias("reviewed_rows"),
            total("item_price").alias("revenue"),
        )
    )


def _journal(spark: SparkSession, archive_dir: str, load_no: int) -> Journal:
    return Journal(spark, f"{archive_dir}/_loads/{load_no}")
