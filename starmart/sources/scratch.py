"""Working space in the folder that all executors share, named by `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import escape_glob, resolve_hadoop_path, make_folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{(parent or get_checkpoint_folder(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Like `create_scratch_folder`, but delete the folder when the context exits."""
    folder = create_scratch_folder(spark, label, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    Unlike a cache, the table survives executor loss and keeps nondeterministic values stable.
    It also enables column pruning and gives the planner accurate size statistics.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the context exits."""
    with temporary_folder(df.sparkSession, label) as folder:
        yield _write_and_reload(df, folder)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="starmart-")


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(f"{folder}/rows"))
