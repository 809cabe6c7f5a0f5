"""Command-line interface. Each plan is a subcommand, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs import erasure
from beaconlake.jobs.delivery import retry_failed_backups
from beaconlake.plans.catalog import all_plans
from beaconlake.plans.common import resolve_run_time
from beaconlake.session import build_session
from beaconlake.sources import stored
from beaconlake.sources.files import scratch_scope
from beaconlake.sources.lake import Lake, Table

# Maps a parameter's type annotation to the argparse settings for its option.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "dict": {"type": json.loads},
    "list[str]": {"nargs": "+"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (``sys.argv`` by default) and run the selected command."""
    options = vars(_parser().parse_args(arguments))
    spark = build_session()
    with scratch_scope(spark):
        options.pop("command")(spark, **options)


def compact(spark: SparkSession, lake_dir: str) -> None:
    """Compact the small folders left in a lake's tables by appends and streaming writes."""
    lake = Lake(spark, lake_dir)
    for table in vars(stored).values():
        if isinstance(table, Table) and lake.has(table):
            lake.publish(lake.compact(table))


def retry_backups(spark: SparkSession, lake_dir: str) -> None:
    """Retry the backups that failed during earlier exports."""
    retry_failed_backups(Lake(spark, lake_dir))


def unused_folders(spark: SparkSession, lake_dir: str) -> None:
    """List a lake's unused folders. Delete them only while no job is running."""
    for folder in Lake(spark, lake_dir).unused_folders():
        print(folder)


def confirm_erasures(spark: SparkSession, lake_dir: str) -> None:
    """Complete pending erasure receipts, or list the folders that must be deleted first."""
    for folder in erasure.confirm_erasures(
        Lake(spark, lake_dir), resolve_run_time(None)
    ):
        print(folder)


def _run_plan(
    plan: Callable[..., DataFrame],
    spark: SparkSession,
    output: str | None,
    show: int,
    **arguments,
) -> None:
    result_df = plan(spark, **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(show, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beaconlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(func: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func).replace("``", "")
        return subparsers.add_parser(
            func.__name__, help=doc.splitlines()[0], description=doc
        )

    for plan in all_plans().values():
        command = add_command(plan)
        command.set_defaults(command=partial(_run_plan, plan))
        command.add_argument("data_dir", help="folder of input tables, or a lake")
        command.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in list(inspect.signature(plan).parameters.values())[2:]:
            _add_option(command, parameter)
    for maintenance_task in (compact, retry_backups, unused_folders, confirm_erasures):
        command = add_command(maintenance_task)
        command.set_defaults(command=maintenance_task)
        command.add_argument("lake_dir")
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
        **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
    )
