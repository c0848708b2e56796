"""Tests for expired account erasure: recovery after interruption, scan counts and shuffle size."""

from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart.operators import screening
from starmart.plans import erasure
from starmart.plans.erasure import PII_TABLES, erase_expired_accounts
from starmart.sources import parquet
from starmart.sources.parquet import overwrite_table, read_table
from tests.compare import (
    measure_max_shuffle_rows,
    parquet_scans,
    parquet_scans_by_query,
    rows,
)


def test_interrupted_erasure_resumes_and_purges_all_files(spark, tmp_path):
    owner_ids = ["gone", "kept", None]
    landing_times = [datetime(year, 6, 1) for year in (2023, 2024, 2023)]
    for layer, name, column in PII_TABLES:
        (tmp_path / layer).mkdir(exist_ok=True)
        table = pa.table(
            {"order_id": owner_ids, column: owner_ids, "landed_at": landing_times}
        )
        pq.write_table(table, tmp_path / layer / f"{name}.parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(parquet, "move", Mock(side_effect=OSError("stopped")))
        erase_expired_accounts(spark, str(tmp_path), "2024-01-01")

    report = erase_expired_accounts(spark, str(tmp_path), "2024-01-01")
    assert rows(report.select("rows_deleted", "rows_kept")) == [(0, 2), *[(1, 2)] * 11]
    files = [file for file in tmp_path.rglob("*.parquet") if file.is_file()]
    stored_keys = [
        key for file in files for key in pq.read_table(file)["order_id"].to_pylist()
    ]
    assert len(stored_keys) == 24 and "gone" not in stored_keys


def test_erasure_rewrites_each_table_in_one_scan(spark, tmp_path, monkeypatch):
    # Hash all keys to the same bits to force Bloom filter false positives, as in large tables.
    monkeypatch.setattr(
        screening, "_bits", lambda _: dict.fromkeys(screening._WORD_COLUMNS, lit(1))
    )
    old = datetime(2023, 6, 1)
    new = datetime(2024, 6, 1)
    order_ids, owner_ids, landing_times = zip(
        *[("repeated", "gone", old)] * 2,
        ("shared", "gone", old),
        ("shared", "kept", new),
        ("ownerless", None, old),
        (None, "gone", old),
    )
    for layer, name, column in PII_TABLES:
        (tmp_path / layer).mkdir(exist_ok=True)
        table = pa.table(
            {
                column: owner_ids,
                "order_id": order_ids,
                "landed_at": landing_times,
                "n": range(6),
            }
        )
        pq.write_table(
            table[: 0 if name == "reviews" else 6], tmp_path / layer / f"{name}.parquet"
        )
    with parquet_scans(spark) as scans:
        report = rows(erase_expired_accounts(spark, str(tmp_path), "2024-01-01"))

    full_scans = {
        name: count for (name, *columns), count in scans.items() if "n" in columns
    }
    for layer, name, column in PII_TABLES:
        retained = (
            []
            if name == "reviews"
            else [2, 3, 4, 5] if column == "order_id" else [3, 4]
        )
        stored_df = read_table(spark, f"{tmp_path}/{layer}", name)
        assert sorted(row.n for row in stored_df.collect()) == retained
        assert (
            layer,
            name,
            6 - len(retained) if retained else 0,
            len(retained),
        ) in report
    assert full_scans == {name: 1 for _, name, _ in PII_TABLES}


def test_erasure_counts_all_tables_in_one_query_before_and_after(spark, tmp_path):
    for layer, name, column in PII_TABLES:
        (tmp_path / layer).mkdir(exist_ok=True)
        row = {"order_id": "gone", column: "gone", "landed_at": datetime(2023, 6, 1)}
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / layer / f"{name}.parquet"
        )
    with parquet_scans_by_query(spark) as queries:
        report = erase_expired_accounts(spark, str(tmp_path), "2024-01-01")

    assert rows(report.select("rows_deleted", "rows_kept")) == [(1, 0)] * 12
    count_only_scans = {(name,) for _, name, _ in PII_TABLES}
    tables_per_query = [len(count_only_scans.intersection(scans)) for scans in queries]
    assert list(filter(None, tables_per_query)) == [12, 12]


def test_erasure_avoids_full_table_shuffle_when_too_large_to_broadcast(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    owner_ids = [f"owner {n}" for n in range(2_000)]
    landing_times = [datetime(2023 if n < 100 else 2024, 6, 1) for n in range(2_000)]
    for layer, name, column in PII_TABLES:
        (tmp_path / layer).mkdir(exist_ok=True)
        table = pa.table(
            {"order_id": owner_ids, column: owner_ids, "landed_at": landing_times}
        )
        pq.write_table(table, tmp_path / layer / f"{name}.parquet")
    shuffle_row_counts = []

    def measure_and_write(retained_df, *args):
        shuffle_row_counts.append(measure_max_shuffle_rows(retained_df))
        return overwrite_table(retained_df, *args)

    monkeypatch.setattr(erasure, "overwrite_table", measure_and_write)
    report = erase_expired_accounts(spark, str(tmp_path), "2024-01-01")
    assert rows(report.select("rows_deleted", "rows_kept")) == [(100, 1_900)] * 12
    assert len(shuffle_row_counts) == 12 and max(shuffle_row_counts) < 200
