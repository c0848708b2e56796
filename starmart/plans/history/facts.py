"""Incrementally refresh the sales fact table, rebuilding only orders affected by new rows.

This table uses `order_date` and omits `fact_key` and `date_key`. Those keys change with every
full load, so they would be inconsistent across rows from different loads.
"""

import logging
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit

from starmart.catalog import job
from starmart.functions.dates import truncate_to_month
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name
from starmart.operators.screening import KeyBloomFilter
from starmart.plans.gold.model import item_facts, compute_order_metrics
from starmart.plans.history.landing import landed
from starmart.plans.silver.tables import SilverTables
from starmart.sources.keyed import CHANGE_NO, MergeOnReadTable
from starmart.sources.scratch import materialized, create_scratch_folder
from starmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

FACT_SOURCES = ("orders", "order_items", "payments", "reviews")


class FactTable:
    """An incrementally loaded fact table, with an index of the months each order's rows landed in.

    Each increment reads only the source months containing rows for the affected orders, and
    upserts only those orders' fact rows.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._facts = MergeOnReadTable(
            spark,
            f"{table_dir}/facts",
            "order_id",
            _filter_latest_builds,
            rebalance_appends=False,
        )
        self._index = VersionedTable(
            spark, f"{table_dir}/landing_months", rebalance_appends=False
        )

    def read(self) -> DataFrame:
        """Read the fact table as of the last committed increment."""
        return self._facts.read()

    def apply_increment(self, silver: SilverTables, before: str | None = None) -> None:
        """Apply rows that landed since the last increment and before `before` (unbounded if None).

        The watermark is committed atomically with the rows, so an interrupted increment leaves
        the facts unchanged and an already committed one is skipped.
        """
        watermark = self._facts.versions.notes().get("complete_before")
        if (
            watermark
            and before
            and datetime.fromisoformat(before) <= datetime.fromisoformat(watermark)
        ):
            log.info("the fact already holds the rows landed before %s", before)
            return

        new_rows = union_by_name(
            silver[name].select("order_id", "landed_at") for name in FACT_SOURCES
        )
        new_rows = new_rows.where(landed(watermark, before))
        # More rows may still arrive with the latest `landed_at`, so the next increment includes it.
        next_watermark = (
            before
            or new_rows.agg(F.max("landed_at").cast("string")).first()[0]
            or watermark
        )
        order_months = new_rows.select(
            "order_id", truncate_to_month("landed_at").alias("month")
        ).distinct()

        snapshot = SilverTables(lambda name: silver[name].where(landed(before=before)))
        with materialized(order_months, "landings") as index_entries:
            # Write the index first: extra entries left by a failed run only cause a wider scan.
            self._index.append(index_entries)
            with (
                self._histories(index_entries, snapshot)
                if watermark
                else nullcontext(snapshot)
            ) as sources:
                self._facts.upsert(_facts(sources), complete_before=next_watermark)

    @contextmanager
    def _histories(
        self, order_months: DataFrame, silver: SilverTables
    ) -> Iterator[SilverTables]:
        """Yield exactly the orders in `order_months`, with all their items, payments and reviews.

        Child tables may include Bloom filter false positives, which the join to orders drops.
        """
        order_ids = order_months.select("order_id").distinct()
        with KeyBloomFilter.of(order_months, "order_id").stored() as bloom_filter:

            def filter_affected_orders(df: DataFrame) -> DataFrame:
                return lookup_join(
                    bloom_filter.passing(df), order_ids, "order_id", "left_semi"
                )

            months = (
                filter_affected_orders(self._index.read()).select("month").distinct()
            )
            periods = months.withColumn("end", add_months("month", 1)).collect()
            month_filter = reduce(
                operator.or_, (landed(*map(str, p)) for p in periods), lit(False)
            )

            def read_history(name: str) -> DataFrame:
                df = silver[name].where(month_filter)
                return (
                    filter_affected_orders(df)
                    if name == "orders"
                    else bloom_filter.passing(df)
                )

            yield SilverTables(read_history)


@job
def refresh_facts(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-10-01", "2024-12-01"),
) -> DataFrame:
    """Refresh the sales fact table in increments split at the given `landed_at` cutoffs."""
    table = FactTable(spark, table_dir or create_scratch_folder(spark, "facts"))
    silver = SilverTables.open(spark, data_dir)
    for cutoff in (*cutoffs, None):
        table.apply_increment(silver, cutoff)
    return table.read()


def _facts(silver: SilverTables) -> DataFrame:
    return item_facts(silver, compute_order_metrics(silver), "order_date")


def _filter_latest_builds(facts: DataFrame) -> DataFrame:
    """Keep each order's latest version. Sources are append-only, so no order loses all its rows."""
    latest_versions = facts.groupBy("order_id").agg(F.max(CHANGE_NO).alias(CHANGE_NO))
    return lookup_join(facts, latest_versions, latest_versions.columns, "left_semi")
