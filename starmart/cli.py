"""Load marketplace extracts into a star schema, and run checks, reports and streams on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import get_all_jobs
from starmart.plans.bronze.archive import replay_fact
from starmart.plans.bronze.layer import load_bronze
from starmart.plans.erasure import erase_expired_accounts
from starmart.plans.etl import run_etl
from starmart.plans.gold.gate import load_gold_if_complete
from starmart.plans.gold.layer import SPLIT_COLUMNS, WarehouseTarget, load_gold
from starmart.plans.silver.layer import load_silver
from starmart.session import start_session
from starmart.sources.csv import write_csv
from starmart.sources.warehouse import Database
from starmart.streaming.base import StreamJob
from starmart.streaming.matching import OrderPayments
from starmart.streaming.tables import CurrentCustomers, SilverReviews, UniquePayments
from starmart.streaming.totals import CategoryRevenue, HourlyOrders

LAYERS = {
    "bronze": load_bronze,
    "silver": load_silver,
    "gold": load_gold,
    "gated-gold": load_gold_if_complete,
    "etl": run_etl,
    "replay": replay_fact,
    "erase": erase_expired_accounts,
}

STREAMS = {
    "silver_reviews": SilverReviews,
    "unique_payments": UniquePayments,
    "current_customers": CurrentCustomers,
    "hourly_orders": HourlyOrders,
    "category_revenue": CategoryRevenue,
    "order_payments": OrderPayments,
}


class _Pairs(argparse.Action):
    """Argparse action that parses NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, _parse_key_value_pairs(values))


# Argparse options by parameter type. Other types, such as callbacks, are not exposed in the CLI.
_ARGUMENT_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
    Mapping[str, str] | None: {"nargs": "+", "action": _Pairs, "metavar": "NAME=VALUE"},
    WarehouseTarget: {"metavar": "FOLDER_OR_JDBC_URL"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print or save its result. Exit with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)

    spark = start_session(f"starmart {args.function.__name__}", args.master)
    result = _call_command(spark, args)
    if isinstance(result, StreamJob):
        result = _run_stream(result, args)
    if not args.save:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.save)
    else:
        result.write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in LAYERS.items():
        # A scheduled load must never fall back to scratch space.
        _add_command(subparsers, name, function, required=["silver_dir"])

    run_parser = subparsers.add_parser(
        "run", help="Run one job: a table, a check, a report or a model."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, function in get_all_jobs().items():
        _add_command(job_subparsers, name, function)

    stream_parser = subparsers.add_parser(
        "stream", help="Process extracts as they land."
    )
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="STREAM")
    for name, stream_type in STREAMS.items():
        command = _add_command(stream_subparsers, name, stream_type)
        command.set_defaults(heartbeat=None)
        mode_group = command.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--follow", metavar="INTERVAL", help="keep running; say '1 minute'"
        )
        if stream_type is OrderPayments:
            mode_group.add_argument(
                "--heartbeat", metavar="TIME", help="all up to TIME has landed"
            )
    return parser


def _add_command(
    subparsers: Any, name: str, function: Callable, required: Sequence[str] = ()
) -> argparse.ArgumentParser:
    """Add a subcommand with arguments from the function's signature and help from its docstring."""
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        options = _ARGUMENT_OPTIONS_BY_TYPE[parameter.annotation]
        default = parameter.default
        if default is parameter.empty or parameter.name in required:
            command.add_argument(parameter.name, **options)
        else:
            flag = parameter.name.replace("_", "-")
            help_text = default and f"default: {default}"
            command.add_argument(
                f"--{flag}", default=default, help=help_text or None, **options
            )
        if parameter.annotation == WarehouseTarget:
            command.add_argument(
                "--jdbc-properties",
                type=Path,
                metavar="FILE",
                help="lines such as user=loader",
            )

    common_group = command.add_argument_group("session and result")
    common_group.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives it"
    )
    common_group.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )
    common_group.add_argument(
        "--save", metavar="NEW_FOLDER", help="store the whole result instead"
    )
    common_group.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return command


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _ARGUMENT_OPTIONS_BY_TYPE
    ]


def _call_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | StreamJob:
    options = {
        p.name: getattr(args, p.name) for p in _get_cli_parameters(args.function)
    }
    if (options.get("warehouse") or "").startswith("jdbc:"):
        # Read credentials from a file to keep them out of process lists and shell history.
        path = args.jdbc_properties
        properties = _parse_key_value_pairs(
            path.read_text("utf-8").splitlines() if path else []
        )
        options["warehouse"] = Database(options["warehouse"], properties, SPLIT_COLUMNS)
    return args.function(spark, **options)


def _run_stream(stream: StreamJob, args: argparse.Namespace) -> DataFrame:
    if args.heartbeat:
        stream.heartbeat(args.heartbeat)
    if args.follow:
        stream.follow(args.follow).awaitTermination()
    else:
        stream.catch_up()
    return stream.result()


def _parse_key_value_pairs(lines: Sequence[str]) -> dict[str, str]:
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in pairs}
