"""Read and write named Parquet tables. Table `orders` is the file or folder `orders.parquet`."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.compression import get_compressed_writer
from starmart.sources.files import exists, list_folder, escape_glob, move
from starmart.sources.scratch import create_scratch_folder


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in the folder."""
    return exists(spark, table_path(folder, name))


def compute_table_digest(spark: SparkSession, folder: str, name: str) -> str | None:
    """Hash a table's file names, sizes and modification times. Return None if it is missing."""
    if not table_exists(spark, folder, name):
        return None
    file_stats = [
        (f.name, f.size, f.modified)
        for f in list_folder(spark, table_path(folder, name))
    ]
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, failing immediately if it does not exist."""
    return spark.read.parquet(escape_glob(table_path(folder, name)))


def overwrite_table(
    df: DataFrame, folder: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back. Use a scratch folder if no folder is given.

    Partitioned tables are rebalanced first, so small partitions get one file each while skewed
    partitions are still written by multiple tasks.
    """
    spark = df.sparkSession
    path = table_path(folder or create_scratch_folder(spark, "table"), name)
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        get_compressed_writer(output_df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def move_table(
    spark: SparkSession, staging_dir: str, folder: str, name: str
) -> DataFrame:
    """Replace a table with one staged on the same file system, without copying data."""
    if table_exists(spark, folder, name):
        truncate_target_table(spark, staging_dir, folder, name)
        move_files(spark, staging_dir, folder, name)
    else:
        move(spark, table_path(staging_dir, name), table_path(folder, name))
    return read_table(spark, folder, name)


def truncate_target_table(
    spark: SparkSession, staging_dir: str, folder: str, name: str
) -> None:
    """Overwrite the target with an empty table that has the staged schema and no success marker."""
    writer = read_table(spark, staging_dir, name).limit(0).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(table_path(folder, name), "overwrite")


def move_files(spark: SparkSession, staging_dir: str, folder: str, name: str) -> None:
    """Move the remaining staged files into the target table, with the success marker last."""
    files = list_folder(spark, table_path(staging_dir, name))
    for file in sorted(files, key=lambda file: file.is_hidden):
        move(spark, file.path, f"{table_path(folder, name)}/{file.name}")
