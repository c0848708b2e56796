"""Tests that incremental loads match a full load despite replays, reordering and interruptions."""

from datetime import datetime
from hashlib import sha256
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from starmart.operators import screening
from starmart.plans.history.dates import extend_dim_date
from starmart.plans.history.facts import FactTable, refresh_facts
from starmart.plans.history.landing import build_load_filters
from starmart.plans.history.orders import merge_exports, open_order_table
from starmart.plans.silver.tables import SilverTables
from starmart.sources.files import Journal
from starmart.sources.keyed import MergeOnReadTable
from starmart.sources.parquet import overwrite_table
from tests.compare import assert_tables_equal, measure_max_shuffle_rows, rows, run_spec
from tests.marketplace import write_extracts


def order(order_id: str, purchase_date: str) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "c",
        "order_purchase_timestamp": purchase_date,
    }


def item(order_id: str) -> dict:
    return {"order_id": order_id, "product_id": "p", "seller_id": "s"}


def test_merge_exports_handles_replayed_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    table = open_order_table(spark, str(tmp_path))
    exports = SilverTables.open(spark, odd_dir)["orders"]
    first, second, third = build_load_filters(["2024-02-01", "2024-09-01"])
    for batch_filter in (third, first, third, second, first):
        merge_exports(table, exports.where(batch_filter))
    assert_tables_equal(table.read(), run_spec(odd_dir, "current_orders"))


def test_interrupted_refresh_resumes_and_replay_is_idempotent(spark, odd_dir, tmp_path):
    table = FactTable(spark, str(tmp_path))
    silver = SilverTables.open(spark, odd_dir)
    table.apply_increment(silver, "2020-01-01")
    table.apply_increment(silver, "2024-03-10 02:00")
    initial_snapshot = table.read().toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "append", Mock(side_effect=OSError("stopped")))
        table.apply_increment(silver, "2024-08-01")
    table.apply_increment(silver, "2024-03-10 02:00")
    assert_tables_equal(table.read(), initial_snapshot)

    for _ in range(2):
        refreshed = refresh_facts(
            spark, odd_dir, str(tmp_path), ["2024-03-10 02:00", "2024-08-01"]
        )
        assert_tables_equal(refreshed, run_spec(odd_dir, "item_facts"))


def test_incremental_load_prunes_partitions_and_writes_only_changed_orders(
    spark, tmp_path
):
    late_arrival = {"landed_at": datetime(2024, 6, 1)}
    unchanged = [
        (f"old {n}", {"landed_at": datetime(2023, 1, 9)}) for n in range(5_000)
    ]
    bronze_dir = write_extracts(
        tmp_path / "bronze",
        raw_orders=[
            *(
                order(order_id, "2023-01-05") | arrival
                for order_id, arrival in unchanged
            ),
            order("paid late", "2023-02-05"),
            order("after its item", "2023-03-05") | late_arrival,
        ],
        raw_order_items=[
            *(item(order_id) | arrival for order_id, arrival in unchanged),
            item("paid late"),
            item("after its item"),
        ],
        raw_payments=[{"order_id": "paid late", "payment_value": "5", **late_arrival}],
    )
    cleaned = SilverTables.open(spark, bronze_dir)
    silver = SilverTables(
        lambda n: overwrite_table(cleaned[n], f"{tmp_path}/silver", n, ["landed_at"])
    )
    table = FactTable(spark, f"{tmp_path}/table")
    table.apply_increment(silver, "2024-02-01")

    initial_files = set(tmp_path.glob("table/**/part-*"))
    for file in tmp_path.glob("silver/*/landed_at=2023-01*/part-*"):
        # Corrupt this month's partitions so that the load fails unless they are pruned.
        file.write_bytes(b"unreadable")
    table.apply_increment(silver)
    new_files = set(tmp_path.glob("table/**/part-*")) - initial_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2 + 2
    totals = dict(rows(table.read().select("order_id", "total_order_value")))
    assert (len(totals), totals["after its item"], totals["paid late"]) == (
        5_002,
        None,
        5.0,
    )
    assert table.read().count() == 5_002


def write_late_payment_extracts(folder, order_count: int, late_count: int) -> str:
    """Write orders with one item and payment each; `late_count` get another payment a year later."""
    order_ids = [sha256(str(n).encode()).hexdigest() for n in range(order_count)]
    early, late = ({"landed_at": datetime(year, 6, 1)} for year in (2023, 2024))
    payments = [{"order_id": order_id, "payment_value": "5"} for order_id in order_ids]
    return write_extracts(
        folder,
        raw_orders=[order(order_id, "2023-05-05") | early for order_id in order_ids],
        raw_order_items=[item(order_id) | early for order_id in order_ids],
        raw_payments=[
            *(p | early for p in payments),
            *(p | late for p in payments[:late_count]),
        ],
    )


def test_refresh_and_read_do_not_shuffle_unchanged_orders(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bronze_dir = write_late_payment_extracts(tmp_path / "bronze", 3_000, 50)
    table = FactTable(spark, f"{tmp_path}/table")
    silver = SilverTables.open(spark, bronze_dir)
    table.apply_increment(silver, "2024-01-01")
    shuffle_row_counts = []
    original_upsert = MergeOnReadTable.upsert

    def measure_and_upsert(target_table, facts, **kwargs):
        shuffle_row_counts.append(measure_max_shuffle_rows(facts))
        original_upsert(target_table, facts, **kwargs)

    monkeypatch.setattr(MergeOnReadTable, "upsert", measure_and_upsert)
    table.apply_increment(silver)
    assert 50 <= max(shuffle_row_counts) < 300
    assert 50 <= measure_max_shuffle_rows(table.read()) < 300
    assert_tables_equal(table.read(), run_spec(bronze_dir, "item_facts"))


def test_refresh_is_exact_when_key_prefilter_is_saturated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(screening, "_MAX_BLOCKS", 1)
    bronze_dir = write_late_payment_extracts(tmp_path / "bronze", 3_000, 400)
    refreshed = refresh_facts(spark, bronze_dir, f"{tmp_path}/table", ["2024-01-01"])
    assert_tables_equal(refreshed, run_spec(bronze_dir, "item_facts"))


def test_extend_dim_date_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        dim_date = extend_dim_date(spark, odd_dir, str(tmp_path))
    assert_tables_equal(dim_date, run_spec(odd_dir, "stable_date_keys"))
