"""Ingest a folder of CSV extracts as Parquet, so downstream layers never have to parse CSV."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.operators.quality import (
    profile_column_types,
    union_reports,
    profile_table_shape,
)
from starmart.plans.extracts import EXTRACTS, TEXT_COLUMNS, get_declared_schema
from starmart.session import run_concurrently
from starmart.sources.csv import SUFFIX, read_csv
from starmart.sources.files import FileEntry, list_folder
from starmart.sources.parquet import overwrite_table, read_table

log = logging.getLogger(__name__)


def find_extracts(spark: SparkSession, raw_dir: str) -> dict[str, FileEntry]:
    """Return the top-level '.csv' files (case-sensitive) in `raw_dir`, keyed by file stem."""
    return {
        entry.name.removesuffix(SUFFIX): entry
        for entry in list_folder(spark, raw_dir)
        if entry.name.endswith(SUFFIX) and not entry.is_folder
    }


def load_bronze(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    declared_types: bool = False,
    on_stored: Callable[[str], None] | None = None,
    on_counted: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Overwrite one Parquet table per CSV file. Nothing is filtered, trimmed or deduplicated.

    Types are inferred, but IDs and other declared string columns are cast only if every value
    round-trips unchanged. With `declared_types`, the declared schemas of the nine known extracts
    are enforced instead, which saves a pass over their files and keeps types stable across loads.
    Extra columns are then loaded as strings, and a value that cannot be cast raises an error.

    The first error fails the job; tables already written are not rolled back. After each table is
    written, `on_counted(name, row_count)` is called, followed by `on_stored(name)`. Returns the
    row, column and null cell counts of each table.
    """
    extracts = find_extracts(spark, raw_dir)
    if not extracts:
        raise FileNotFoundError(f"no {SUFFIX} files in {raw_dir}")

    def ingest_extract(name: str) -> DataFrame:
        schema = (
            get_declared_schema(name) if declared_types and name in EXTRACTS else None
        )
        raw_df = read_csv(spark, extracts[name].path, schema, verbatim=TEXT_COLUMNS)
        bronze_df = overwrite_table(raw_df, bronze_dir, name)
        row_count = bronze_df.count()
        log.info(
            "bronze %s: loaded %d rows from %s", name, row_count, extracts[name].path
        )
        if on_counted:
            on_counted(name, row_count)
        if on_stored:
            on_stored(name)
        return profile_table_shape(bronze_df)

    largest_first = sorted(extracts, key=lambda name: -extracts[name].size)
    return union_reports(run_concurrently(spark, largest_first, ingest_extract))


def landed_columns(
    spark: SparkSession, bronze_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Report each bronze column's position, name and `value_count`, to verify header repairs."""

    def profile_table(name: str) -> DataFrame:
        bronze_df = read_table(spark, bronze_dir, name)
        row_count = lit(bronze_df.count()).cast("long").alias("row_count")
        return profile_column_types(bronze_df).select(
            "column_no", "column_name", row_count, "value_count"
        )

    return union_reports(run_concurrently(spark, tables, profile_table))
