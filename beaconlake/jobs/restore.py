"""Restore events from backup exports, which overlap and may use any of the three file formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    substring,
    try_to_timestamp,
)

from beaconlake.functions.text import extract_first_group
from beaconlake.operators import lifecycle
from beaconlake.sources import files
from beaconlake.sources.export_files import read_files
from beaconlake.sources.formats import FILE_FORMATS
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import RESTORED_EVENTS

_TEXT_FIELDS = """event_id event_type session_id visitor_id site_id timestamp url path user_agent
    ip_address created_at raw_event_data client_id export_id uploaded_at"""
BACKUP_RECORD_TYPES = {"id": "bigint", **dict.fromkeys(_TEXT_FIELDS.split(), "string")}


def read_backups(spark: SparkSession, bucket: str) -> DataFrame:
    """Read all records under ``<bucket>/analytics`` using the event log's column names and types.

    Records must include a ``client_id``. Missing ``export_id`` and ``uploaded_at`` values are
    parsed from the export's directory name.
    """
    backup_paths = files.glob_paths(spark, f"{bucket}/analytics")
    scans = (
        read_files(
            spark,
            backup_paths,
            file_format,
            BACKUP_RECORD_TYPES,
            recursiveFileLookup="true",
            pathGlobFilter=f"*.{file_format}",
            mode="PERMISSIVE",
        )
        for file_format in FILE_FORMATS
    )
    path_export_id = extract_first_group(
        col("file_path"), r".*[/=](export_\d{8}_\d{6}_\w+)/"
    )
    path_timestamp = try_to_timestamp(
        substring(path_export_id, 8, 15), lit("yyyyMMdd_HHmmss")
    )
    return reduce(DataFrame.union, scans).withColumns(
        {
            "event_ts": col("timestamp").cast("timestamp"),
            "created_at": col("created_at").cast("timestamp"),
            "export_id": coalesce("export_id", path_export_id, "file_path"),
            "uploaded_at": coalesce(
                col("uploaded_at").cast("timestamp"), path_timestamp
            ),
        }
    )


def restore_events(lake: Lake, bucket: str, tickets: DataFrame) -> None:
    """Overwrite the restored events with deduplicated backups, excluding erased visitors.

    Keeps the latest copy of each event in ``bucket``, since it has had the most hashing and
    scrubbing applied. The table is replaced atomically, so reruns and restarts add no duplicates.
    """
    # Duplicates share ``created_at``, so one shuffle both groups them and clusters rows by day.
    dedup_keys = ["created_at", "id"]
    excluded_cols = [*dedup_keys, "copies", "first_backup_at", "ingest_date"]
    value_cols = [name for name in RESTORED_EVENTS.columns if name not in excluded_cols]
    events = (
        lifecycle.flag_erased(read_backups(lake.spark, bucket), tickets)
        .filter("NOT erased")
        .repartitionByRange(*dedup_keys)
        .groupBy(*dedup_keys)
        .agg(
            max_by(struct(*value_cols), struct("uploaded_at", "export_id")).alias(
                "latest"
            ),
            count_distinct("export_id").alias("copies"),
            F.min("uploaded_at").alias("first_backup_at"),
        )
    )
    lake.publish(
        lake.replace(RESTORED_EVENTS, events.select("*", "latest.*"), regroup=False)
    )
