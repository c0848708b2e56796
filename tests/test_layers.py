"""Tests for the bronze, silver and gold jobs: stored output and failure handling."""

import logging
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starmart.plans.bronze.drop_folder import load_dropped_points
from starmart.plans.bronze.layer import load_bronze
from starmart.plans.gold.layer import load_gold
from starmart.plans.gold.model import compute_order_metrics
from starmart.plans.quality.rejects import quarantine_rejects
from starmart.plans.sales.revenue import daily_revenue
from starmart.plans.silver.monthly_orders import partition_orders, read_month
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import read_table
from tests.compare import assert_tables_equal, rows, run_spec
from tests.marketplace import (
    make_edge_case_extracts,
    write_csv_extracts,
    write_extracts,
)


class SimulatedFailure(Exception):
    """Injected error that simulates a job failing mid-run."""


def fail_at_layer(failing_layer: str):
    def on_stored(layer: str, table: str) -> None:
        if layer == failing_layer:
            raise SimulatedFailure(table)

    return on_stored


@pytest.fixture(scope="module")
def raw_dir(odd_dir, tmp_path_factory) -> str:
    return write_csv_extracts(odd_dir, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory) -> str:
    """Write the edge-case extracts with empty strings as nulls, matching a CSV round trip."""
    tables = {
        name: [{column: v for column, v in row.items() if v != ""} for row in table]
        for name, table in make_edge_case_extracts().items()
    }
    return write_extracts(tmp_path_factory.mktemp("landed"), **tables)


@pytest.mark.parametrize("declared", [False, True])
def test_bronze_preserves_all_rows_and_values(
    spark, raw_dir, odd_dir, landed_dir, tmp_path, declared
):
    report = load_bronze(spark, raw_dir, str(tmp_path), declared_types=declared)
    assert_tables_equal(report, run_spec(odd_dir, "bronze_shapes"))
    reviews = read_table(spark, str(tmp_path), "raw_reviews")
    assert_tables_equal(reviews, read_table(spark, landed_dir, "raw_reviews"))


def test_bronze_ingests_only_top_level_csv_files(spark, tmp_path):
    for name in (
        "a.csv",
        "b.v2.csv",
        "_c.csv",
        "D.CSV",
        "notes.txt",
        "folder.csv/e.csv",
    ):
        file = tmp_path / "raw" / name
        file.parent.mkdir(exist_ok=True)
        file.write_text("n,s\n1,\n")
    for _ in range(2):
        report = load_bronze(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze")
        assert rows(report) == [(name, 1, 2, 1) for name in ("_c", "a", "b.v2")]


def test_bronze_fails_on_invalid_file_but_keeps_loaded_tables(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n")
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(ValueError, match="b.csv"):
        load_bronze(spark, str(tmp_path), f"{tmp_path}/bronze")
    assert rows(read_table(spark, f"{tmp_path}/bronze", "a")) == [(1,)]


@pytest.mark.parametrize("exact_totals, order_value", [(False, 400.0), (True, 100.0)])
def test_join_fanout_inflates_order_value_unless_exact_totals(
    spark, tmp_path, exact_totals, order_value
):
    bronze_dir = write_extracts(
        tmp_path,
        raw_orders=[
            {"order_id": order, "customer_id": "c"}
            for order in ("busy", "busy", "bare")
        ],
        raw_payments=[
            {"order_id": "busy", "payment_type": "voucher", "payment_value": "60"},
            {"order_id": "busy", "payment_type": "boleto", "payment_value": "40"},
        ],
        raw_reviews=[
            {"order_id": "busy", "review_id": "r", "review_score": s}
            for s in ("4", "x")
        ],
    )
    metrics = compute_order_metrics(SilverTables.open(spark, bronze_dir), exact_totals)
    actual = metrics.select(
        "total_order_value", "paid_total", "payment_types", "avg_review_score"
    )
    assert rows(actual) == [
        (order_value, 100, "bank slip, voucher", 4),
        (None, None, "", None),
    ]


def test_gold_checks_warehouse_before_reading_silver(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(ConnectionError):
        load_gold(spark, f"{tmp_path}/no-silver", f"{tmp_path}/file/gold")


def test_read_month_prunes_other_partitions(spark, odd_dir, tmp_path):
    summary = partition_orders(spark, odd_dir, str(tmp_path))
    counts_by_month = dict(rows(summary.select("purchase_month", "row_count")))
    march_df = read_month(spark, str(tmp_path), "2024-03")
    for file in tmp_path.rglob("part-*"):
        if file.parent.name != "purchase_month=2024-03":
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"unreadable")
    assert len(march_df.collect()) == counts_by_month["2024-03"]


def test_rejected_rows_are_quarantined_with_raw_values(spark, tmp_path):
    sellers = [
        {"seller_id": "s", "seller_city": city}
        for city in ("b town", "a town", "a town")
    ]
    bronze_dir = write_extracts(
        tmp_path / "bronze",
        raw_sellers=sellers,
        raw_payments=[{"payment_value": " 1,5"}],
    )
    quarantine_rejects(spark, bronze_dir, str(tmp_path))
    read_quarantine = partial(read_table, spark, str(tmp_path))
    rejected_df = read_quarantine("raw_sellers").select(
        "seller_city", "source_row", "outcome"
    )
    assert rows(rejected_df) == [
        ("a town", 2, "duplicate_key"),
        ("b town", 0, "duplicate_key"),
    ]
    rejected_df = read_quarantine("raw_payments").select(
        "payment_value", "landed_at", "outcome"
    )
    assert rows(rejected_df) == [(" 1,5", datetime(2024, 1, 1), "missing_value")]


def test_invalid_drop_folder_records_are_quarantined_with_raw_text(
    spark, odd_dir, tmp_path
):
    records = load_dropped_points(spark, odd_dir, str(tmp_path))
    quarantined_rows = rows(read_table(spark, str(tmp_path), "quarantine"))
    assert ("plain.csv", 8, '1,2,3,"open,xa', "malformed") in quarantined_rows
    assert ("windows.v2.csv", 11, "n/a,2,3,city,xa\r", "bad_value") in quarantined_rows
    valid_df = records.where(col("status") == "ok").drop("status")
    assert_tables_equal(read_table(spark, str(tmp_path), "points"), valid_df)
