"""Shared helpers for plans."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beaconlake.functions.times import as_utc
from beaconlake.jobs.maintenance import bulk_load, read_current_log
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import has_event_log

# A scheduler can set this to a run's logical time, in ISO format, to make the run reproducible.
NOW_VARIABLE = "BEACONLAKE_NOW"


def resolve_run_time(now: datetime | None) -> datetime:
    """Return the UTC run time: ``now``, falling back to ``BEACONLAKE_NOW``, then system time."""
    if now is None and NOW_VARIABLE in os.environ:
        now = datetime.fromisoformat(os.environ[NOW_VARIABLE])
    return as_utc(now or datetime.now(timezone.utc))


def read_log(
    spark: SparkSession, data_dir: str, client_id: str | None = None
) -> DataFrame:
    """Read the lake's event log if present, else the input table, optionally filtered by client."""
    lake = Lake(spark, data_dir)
    log = (
        read_current_log(lake)
        if has_event_log(lake)
        else read_table(spark, data_dir, "events_log")
    )
    return log if client_id is None else log.filter(col("client_id") == client_id)


def open_or_bootstrap_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, now: datetime
) -> Lake:
    """Open the lake in ``lake_dir``, bulk loading the input event log if the lake has none."""
    lake = Lake(spark, lake_dir)
    if not has_event_log(lake):
        bulk_load(lake, read_log(spark, data_dir), now)
    return lake


def resolve_export_target(lake: Lake, name: str, target: str | None) -> str:
    """Return the export ``target``, defaulting to ``exports/<name>`` under the lake root."""
    if target and lake.is_scratch:
        raise ValueError(
            "exporting to a real target needs a lake_dir, to remember what was sent"
        )
    return f"{lake.root}/exports/{name}" if target is None else target


def equivalent_sql() -> dict[str, str]:
    """Map plan names to DuckDB SQL that reproduces their default results in a UTC session."""
    sql_dir = resources.files(__package__) / "sql"
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
