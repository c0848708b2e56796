"""Streaming output must match the batch result regardless of batching, restarts and replays."""

import random
import time
import uuid
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.streaming.base import StreamJob
from starmart.streaming.matching import OrderPayments
from starmart.streaming.tables import CurrentCustomers, SilverReviews, UniquePayments
from starmart.streaming.totals import CategoryRevenue, HourlyOrders
from tests.compare import assert_tables_equal, rows, run_spec
from tests.marketplace import Rows, to_arrow_table, read_extracts

pytestmark = pytest.mark.usefixtures("daylight_saving")


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_job(
    spark, job_class: type[StreamJob], base_dir: Path, data_dir: str = "", **options
):
    static_args = [data_dir] if job_class in (CurrentCustomers, CategoryRevenue) else []
    return job_class(
        spark, f"{base_dir}/landing", f"{base_dir}/out", *static_args, **options
    )


def write_landing_file(job: StreamJob, extract: str, records: Rows) -> None:
    extract_dir = Path(job.landing_dir, extract)
    extract_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(extract, records), extract_dir / "_incoming")
    (extract_dir / "_incoming").rename(extract_dir / f"{uuid.uuid4().hex}.parquet")


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(job.out_dir, "_progress", "commits")
    last_batch_id = max(
        (file.name for file in commits_dir.iterdir() if file.name.isdigit()), key=int
    )
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_joins_orders_to_payments_across_batches_and_replays(spark, data_dir, tmp_path):
    extracts = read_extracts(data_dir)
    boundaries = [
        datetime.min,
        datetime(2024, 3, 10),
        datetime(2024, 11, 3),
        datetime.max,
    ]
    for start, end in pairwise(boundaries):
        job = make_job(spark, OrderPayments, tmp_path)
        for name in ("raw_orders", "raw_payments"):
            write_landing_file(
                job, name, [r for r in extracts[name] if start <= r["landed_at"] < end]
            )
        job.catch_up()
        if start == boundaries[1]:
            delete_last_commit(job)
    job.heartbeat("2030-01-01")
    job.catch_up()
    assert_tables_equal(job.result(), run_spec(data_dir, "order_payments"))


def test_join_window_is_48_wall_clock_hours(spark, tmp_path):
    job = make_job(spark, OrderPayments, tmp_path)
    dst_dates = {"spring": datetime(2024, 3, 10), "autumn": datetime(2024, 11, 3)}
    orders = [
        {"order_id": n, "customer_id": "c", "landed_at": t}
        for n, t in dst_dates.items()
    ]
    payments = [
        {
            "order_id": name,
            "payment_sequence": offset,
            "landed_at": ts + timedelta(hours=offset),
        }
        for name, ts in dst_dates.items()
        for offset in (-49, -48, 48, 49)
    ]
    write_landing_file(job, "raw_orders", orders)
    write_landing_file(job, "raw_payments", payments)
    job.catch_up()
    matches = rows(job.result().select("order_id", "payment_sequence"))
    assert matches == [("autumn", -48), ("autumn", 48), ("spring", -48), ("spring", 48)]


def test_small_batches_preserve_all_matches_across_overlapping_files(
    spark, odd_dir, tmp_path
):
    job = make_job(spark, OrderPayments, tmp_path, max_batch_bytes=1)
    for name, part in product(("raw_orders", "raw_payments"), range(2)):
        write_landing_file(job, name, read_extracts(odd_dir)[name][part::2])
    job.heartbeat("2030-01-01")
    assert len(job.catch_up().recentProgress) == 5
    assert_tables_equal(job.result(), run_spec(odd_dir, "order_payments"))
    assert job.late_rows().isEmpty()


def test_rows_arriving_after_heartbeat_are_reported_late_and_still_joined(
    spark, tmp_path
):
    job = make_job(spark, OrderPayments, tmp_path)
    write_landing_file(job, "raw_orders", [{"order_id": "early", "customer_id": "c"}])
    job.heartbeat("2024-06-01")
    job.catch_up()
    assert rows(job.result().select("order_id", "payment_value")) == [("early", None)]

    write_landing_file(job, "raw_orders", [{"order_id": "late", "customer_id": "c"}])
    write_landing_file(
        job, "raw_payments", [{"order_id": "early", "payment_value": "5"}]
    )
    job.catch_up()
    assert rows(job.result().select("order_id", "payment_value")) == [
        ("early", 5),
        ("late", None),
    ]
    assert rows(job.late_rows().select("order_id")) == [("early",), ("late",)]


@pytest.mark.usefixtures("many_tasks")
def test_skewed_join_key_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.files.minPartitionNum": "16",
        }
    )
    job = make_job(spark, OrderPayments, tmp_path)
    ids = [str(n % 3 and n) for n in range(24_000)]
    write_landing_file(
        job, "raw_orders", [{"order_id": key, "customer_id": "c"} for key in set(ids)]
    )
    payments = [{"order_id": key, "payment_sequence": n} for n, key in enumerate(ids)]
    for part in range(8):
        write_landing_file(job, "raw_payments", payments[part::8])
    job.catch_up()
    files = Path(job.out_dir).glob("order_payments.parquet/*/part-*")
    hot_key_counts = [
        pq.ParquetFile(file).read()["order_id"].to_pylist().count("0") for file in files
    ]
    assert sum(hot_key_counts) == 8_000 and max(hot_key_counts) <= 4_000


def test_quarantines_only_rows_more_than_30_days_late(spark, tmp_path):
    job = make_job(spark, HourlyOrders, tmp_path)
    order = {
        "order_id": "o",
        "customer_id": "c",
        "order_purchase_timestamp": "2024-03-01 10:00",
    }
    arrival_times = [
        datetime(2024, 3, 31, 10),
        datetime(2024, 3, 31, 10),
        datetime(2024, 3, 31, 11),
    ]
    write_landing_file(
        job, "raw_orders", [{**order, "landed_at": ts} for ts in arrival_times]
    )
    job.catch_up()
    assert rows(job.result()) == [(datetime(2024, 3, 1, 10), 2, 1, 1)]
    assert rows(job.late_rows().select("order_id", "landed_at")) == [
        ("o", arrival_times[-1])
    ]


def test_backlog_is_split_into_micro_batches(spark, tmp_path):
    job = make_job(spark, UniquePayments, tmp_path, max_batch_bytes=1)
    for value in ("5", " 5.0", "6"):
        write_landing_file(
            job, "raw_payments", [{"order_id": "o", "payment_value": value}]
        )
    assert len(job.catch_up().recentProgress) == 3
    assert rows(job.result().select("payment_value")) == [(5.0,), (6.0,)]


def test_running_stream_processes_new_files(spark, tmp_path):
    job = make_job(spark, SilverReviews, tmp_path)
    query = job.follow("100 milliseconds")
    try:
        write_landing_file(
            job,
            "raw_reviews",
            [{"review_id": "r", "order_id": "o", "review_score": "4.7"}],
        )
        deadline = time.monotonic() + 60
        while not any(batch.numInputRows for batch in query.recentProgress):
            assert time.monotonic() < deadline
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result().select("review_id", "review_score")) == [("r", 4)]
