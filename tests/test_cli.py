"""Tests for the command-line interface."""

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starmart.catalog import get_all_jobs
from starmart.cli import LAYERS, STREAMS, main
from starmart.sources.csv import read_csv
from tests.compare import rows
from tests.marketplace import to_arrow_table

pytestmark = pytest.mark.usefixtures("spark")

REPO_ROOT = Path(__file__).parent.parent


def test_every_command_prints_help(capsys):
    commands = [[name] for name in LAYERS]
    commands += [["run", name] for name in get_all_jobs()] + [
        ["stream", name] for name in STREAMS
    ]
    for command in commands:
        with pytest.raises(SystemExit) as exc_info:
            main([*command, "--help"])
        assert exc_info.value.code == 0 and "_dir" in capsys.readouterr().out


def test_readme_lists_every_job_and_stream():
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert [
        name for name in (*get_all_jobs(), *STREAMS) if f"`{name}`" not in readme
    ] == []


def test_job_accepts_options_and_does_not_overwrite_output(spark, small_dir, tmp_path):
    command = [
        "run",
        "top_products",
        small_dir,
        "--count",
        "2",
        "--save",
        f"{tmp_path}/top",
    ]
    main([*command, "--format", "csv"])
    assert rows(read_csv(spark, f"{tmp_path}/top").select("sales_rank").distinct()) == [
        (1,),
        (2,),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_stream_resumes_and_emits_unpaid_order_after_heartbeat(tmp_path, capsys):
    (tmp_path / "raw_orders").mkdir()
    orders = to_arrow_table(
        "raw_orders", [{"order_id": "never paid", "customer_id": "c"}]
    )
    pq.write_table(orders, tmp_path / "raw_orders" / "monday.parquet")
    command = ["stream", "order_payments", str(tmp_path), f"{tmp_path}/out"]
    main(command)
    assert "never paid" not in capsys.readouterr().out
    main([*command, "--heartbeat", "2024-01-05"])
    assert capsys.readouterr().out.count("never paid") == 1


def test_failed_load_exits_with_nonzero_status(tmp_path):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "starmart",
            "etl",
            "no-such-folder",
            "out",
            "--master",
            "local[1]",
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(REPO_ROOT)},
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert (
        result.returncode != 0 and "FileNotFoundError: no-such-folder" in result.stderr
    )
