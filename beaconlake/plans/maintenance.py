"""Maintenance plans that modify the stored event log.

These plans never modify the input. A lake without an event log is first bootstrapped from it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    octet_length,
)

from beaconlake.jobs import maintenance
from beaconlake.operators.lifecycle import ARCHIVE_PENDING_DAYS, KEEP_EXPORTED_DAYS
from beaconlake.plans.common import open_or_bootstrap_lake, resolve_run_time
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EVENTS_LOG, read_event_log


def event_log_bulk_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the log into a table partitioned by ingest date and return daily verification stats.

    A new table is loaded twice, which demonstrates that the load is idempotent.
    """
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    maintenance.bulk_load(lake, read_table(spark, data_dir, "events_log"), now)
    return (
        lake.read(EVENTS_LOG)
        .groupBy("ingest_date")
        .agg(
            count("*").alias("events"),
            count_distinct("client_id").alias("clients"),
            count_if(isnull("processed_at")).alias("pending"),
            F.sum(octet_length("raw_event_data")).alias("payload_bytes"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def mark_exported_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge upload receipts into the log, marking only events the client received as exported."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    marked = maintenance.merge_receipts(
        lake, read_table(spark, data_dir, "export_receipts"), now
    )
    return _log_with_flag(lake, marked, "marked").select(
        "id",
        "client_id",
        "processed_at",
        "export_status",
        col("marked").alias("newly_marked"),
    )


def mark_older_exported(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clients: list[str] | None = None,
    age_hours: float = 1.0,
    now: datetime | None = None,
) -> DataFrame:
    """Mark stale pending events as exported for ``clients`` (default: all configured clients)."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    if clients is None:
        clients_df = read_table(spark, data_dir, "tenant_configs")
    else:
        clients_df = spark.createDataFrame(
            [(client,) for client in clients], "client_id string"
        )
    marked = maintenance.mark_stale_events(
        lake, clients_df, now, timedelta(hours=age_hours)
    )
    return (
        _log_with_flag(lake, marked, "marked")
        .groupBy("client_id")
        .agg(
            count_if("marked").alias("newly_marked"),
            (count("processed_at") - count_if("marked")).alias("already_exported"),
            count_if(isnull("processed_at")).alias("still_pending"),
            F.max("processed_at").alias("last_export"),
        )
    )


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    keep_exported_days: int = KEEP_EXPORTED_DAYS,
    archive_pending_days: int = ARCHIVE_PENDING_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Delete expired exported events, archive stale pending ones and return the remaining log."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    archived = maintenance.apply_retention(
        lake, now, keep_exported_days, archive_pending_days
    )
    return _log_with_flag(lake, archived, "archived").select(
        "id", "event_id", "client_id", "created_at", "processed_at", "archived"
    )


def gdpr_hash_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Hash the IP addresses stored for GDPR tenants, using a per-tenant salt."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    hashed = maintenance.hash_addresses(
        lake, read_table(spark, data_dir, "tenant_configs"), now
    )
    return _log_with_flag(lake, hashed, "hashed").select(
        "id", "client_id", "ip_address", "hashed"
    )


def erase_data_subjects(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Process erasure requests, write a receipt for each and return the remaining events."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    subject_requests = read_table(spark, data_dir, "subject_requests")
    maintenance.erase_subjects(
        lake, subject_requests, now, _registry_loader(spark, data_dir)
    )
    return read_event_log(lake).select(
        "id", "event_id", "client_id", "visitor_id", "created_at"
    )


def reattribute_events(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Reattribute events with a failed tenant lookup to their site's owner and return them."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    updates = maintenance.reattribute(
        lake, read_table(spark, data_dir, "domain_registry"), now
    )
    reattributed = read_event_log(lake).join(updates, "id")
    return reattributed.select("id", "site_id", "old_client_id", "client_id")


def scrub_stored_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Redact sensitive values that leaked into the log and return the affected events."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    leaks = maintenance.scrub_payloads(lake, now)
    scrubbed = read_event_log(lake).join(leaks, "id")
    return scrubbed.select("id", "client_id", "leaks", "leaked_keys", "raw_event_data")


def nightly_log_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge receipts, process erasures, apply retention and hash IPs in one atomic commit."""
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    tables = ("export_receipts", "subject_requests", "tenant_configs")
    inputs = (read_table(spark, data_dir, table) for table in tables)
    maintenance.run_nightly_maintenance(
        lake, *inputs, now, _registry_loader(spark, data_dir)
    )
    return read_event_log(lake).select(
        "id", "client_id", "visitor_id", "ip_address", "processed_at"
    )


def _registry_loader(spark: SparkSession, data_dir: str) -> maintenance.RegistryLoader:
    return lambda: read_table(spark, data_dir, "domain_registry")


def _log_with_flag(lake: Lake, updates: DataFrame, flag_col: str) -> DataFrame:
    return (
        maintenance.read_current_log(lake)
        .join(updates, "id", "left")
        .fillna({flag_col: False})
    )
