"""Tests for scratch storage, Parquet tables and versioned tables."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from starmart.operators.rows import deduplicate_by_key
from starmart.session import run_concurrently
from starmart.sources import versioned
from starmart.sources.files import Journal
from starmart.sources.keyed import MergeOnReadTable
from starmart.sources.parquet import overwrite_table, read_table
from starmart.sources.scratch import materialize, materialized, get_checkpoint_folder
from starmart.sources.versioned import VersionedTable
from tests.compare import rows

SCHEMA = "id int, month string, version int"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, str(tmp_path), col("month"))
    versioned_table.append(
        spark.createDataFrame([(1, "jan", 1), (2, "feb", 1), (3, "feb", 5)], SCHEMA)
    )
    return versioned_table


def latest(versions):
    return deduplicate_by_key(versions, ["id"], [-col("version")])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_temporary_table_is_removed_after_use(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    with materialized(spark.range(3), "short-lived") as df:
        assert df.count() == 3 and list(checkpoint_dir.glob("short-lived-*"))
    assert not list(checkpoint_dir.glob("short-lived-*"))


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for month in ("jan", "feb"):
        batch_df = spark.createDataFrame([(1, month)], "id int, month string")
        overwrite_table(batch_df, str(tmp_path), "sales", ["month"])
    assert rows(read_table(spark, str(tmp_path), "sales")) == [(1, "feb")]


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()

    def write_and_get_codec() -> str:
        overwrite_table(session.range(3, numPartitions=1), str(tmp_path), "numbers")
        return (
            pq.read_metadata(next(tmp_path.rglob("part-*")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec() == "ZSTD"
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codec() == "SNAPPY"


def test_journal_returns_latest_committed_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    # Simulate a partial record left by an interrupted writer.
    (tmp_path / "draft-stopped").write_text('{"n": ')
    assert journal.latest() is None
    for n in range(20):
        journal.append({"n": n})
        assert journal.latest() == {"n": n}


def test_merge_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    january_files = table.read(["jan"]).inputFiles()
    snapshot_df = table.read()
    changes = spark.createDataFrame(
        [(2, "mar", 2), (3, "mar", 4), (4, "mar", 1)], SCHEMA
    )
    table.merge(changes, ["id"], latest, batch_id=7)
    assert rows(table.read()) == [
        (1, "jan", 1),
        (2, "mar", 2),
        (3, "feb", 5),
        (4, "mar", 1),
    ]
    assert table.read(["jan"]).inputFiles() == january_files
    assert table.notes() == {"batch_id": 7}
    assert rows(snapshot_df) == [(1, "jan", 1), (2, "feb", 1), (3, "feb", 5)]
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=feb"]


def test_overwrite_with_empty_dataframe_truncates_table(spark, table):
    table.overwrite(spark.createDataFrame([], SCHEMA))
    assert table.read().columns == ["id", "month", "version"] and table.read().isEmpty()


def test_failed_commit_leaves_table_unchanged(spark, table, monkeypatch):
    before = rows(table.read())
    monkeypatch.setattr(Journal, "append", Mock(side_effect=OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        table.merge(
            spark.createDataFrame([(1, "jan", 9)], SCHEMA), ["id"], latest, batch_id=1
        )
    assert rows(table.read()) == before and table.notes() == {}


def test_repeated_appends_trigger_partition_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_FOLDERS_PER_PARTITION", 3)
    for n in range(10, 16):
        table.append(spark.sql(f"SELECT {n} AS id, 'jan' AS month, 1 AS version"))
    assert len(table.read(["jan"]).inputFiles()) <= 3
    assert [row[0] for row in rows(table.read())] == [1, 2, 3, *range(10, 16)]


def test_run_vacuums_only_its_own_old_versions(spark, table, tmp_path):
    existing_files = table.read().inputFiles()
    reopened_table = VersionedTable(spark, str(tmp_path), col("month"), kept_versions=1)
    for version in range(4):
        reopened_table.overwrite(
            spark.sql(f"SELECT 1 AS id, 'jan' AS month, {version} AS version")
        )
    assert len(list(tmp_path.rglob("part-*"))) == len(existing_files) + 2
    assert rows(table.read()) == [(1, "jan", 3)]


def test_small_upserts_write_only_deltas_until_compaction(spark, tmp_path):
    def make_batch(count: int, version: int):
        return spark.range(count).select("id", lit(version).alias("version"))

    target = MergeOnReadTable(spark, str(tmp_path), "id", latest)
    for count, version in ((10_000, 1), (5, 3), (7, 2)):
        target.upsert(make_batch(count, version))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*"))
        == 10_012
    )
    assert rows(target.read().groupBy("version").count()) == [
        (1, 9_993),
        (2, 2),
        (3, 5),
    ]

    target.upsert(make_batch(9_000, 2), batch_id=4)
    assert (
        target.versions.read().count() == 10_000
        and target.versions.notes()["batch_id"] == 4
    )
    assert rows(target.read().groupBy("version").count()) == [
        (1, 1_000),
        (2, 8_995),
        (3, 5),
    ]


def test_run_concurrently_skips_pending_steps_after_failure(spark):
    started = []

    def run_step(n: int) -> float:
        started.append(n)
        return 1 / n

    assert run_concurrently(spark, [4, 2], run_step) == {4: 0.25, 2: 0.5}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [1, 0, 3], run_step, at_once=1)
    assert 3 not in started
