"""Helpers for comparing job output with DuckDB reference results."""

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.specs import render_spec_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("raw_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_spec(data_dir: str, name: str) -> pa.Table:
    """Run the spec `name.sql` against the raw tables in `data_dir`."""
    return run_sql(data_dir, render_spec_sql(name))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, it includes adaptive query execution changes."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_shuffle_rows(df: DataFrame) -> float:
    """Run a small query and return its largest shuffle's row count to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return max(map(float, row_counts), default=0)


@contextmanager
def parquet_scans(spark: SparkSession) -> Iterator[Counter]:
    """Count the block's Parquet scans by folder name and columns read. Populated on exit."""
    scan_counts = Counter()
    with parquet_scans_by_query(spark) as scans_by_query:
        yield scan_counts
    scan_counts.update(scan for scans in scans_by_query for scan in scans)


@contextmanager
def parquet_scans_by_query(
    spark: SparkSession,
) -> Iterator[list[list[tuple[str, ...]]]]:
    """Capture each query's Parquet scans as `(folder_name, *columns)`. Populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans_by_query = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    # Raise the limit so that long paths are not truncated in query plans.
    conf_key = "spark.sql.maxMetadataStringLength"
    original_limit = spark.conf.get(conf_key)
    first_execution_id = get_last_execution_id() + 1
    spark.conf.set(conf_key, "2000")
    try:
        yield scans_by_query
    finally:
        spark.conf.set(conf_key, original_limit)
    scan_pattern = r"FileScan parquet \[(.*?)\].* Location: [^\]]*/([^/\]]+)\]"
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        scans = []
        for i in range(nodes.size()):
            if match := re.match(scan_pattern, nodes.apply(i).desc()):
                scans.append(
                    (
                        match[2].removesuffix(".parquet"),
                        *re.findall(r"(\w+)#", match[1]),
                    )
                )
        scans_by_query.append(scans)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, _sort_rows(actual), _sort_rows(expected)
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{field.name}: {[(a, b) for a, b in pairs if a != b][:5]}"
            )


def _sort_rows(table: pa.Table) -> list[pa.ChunkedArray]:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_cols + float_cols)}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices).columns
