"""Export plans: deliver pending events and report on delivery status.

Exports record delivered events in the lake's ledger without modifying the event log. Targets
default to directories inside the lake.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    row_number,
    when,
    zeroifnull,
)

from beaconlake.functions.times import start_of_day
from beaconlake.jobs import drain, export, maintenance, restore
from beaconlake.jobs.delivery import (
    BACKUP,
    CLIENT,
    Delivery,
    recover_open_deliveries,
    get_undelivered_events,
)
from beaconlake.jobs.export import TenantBuckets, ExportSettings
from beaconlake.operators import exports
from beaconlake.operators.joins import join_null_safe
from beaconlake.operators.ordering import oldest_first
from beaconlake.operators.tenants import check_settings
from beaconlake.plans.common import (
    resolve_export_target,
    open_or_bootstrap_lake,
    read_log,
    resolve_run_time,
)
from beaconlake.sources.files import materialize
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import (
    EXPORT_MANIFEST,
    RESTORED_EVENTS,
    has_event_log,
    read_event_log,
)

_TOTALS = ("event_count", "range_start", "range_end")


def export_run_json(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    client_target: str | None = None,
    backup_target: str | None = None,
    file_format: str = "json",
    since: datetime | None = None,
    limit: int = exports.EVENTS_PER_EXPORT,
    site_id: str = export.DEFAULT_SITE_ID,
    now: datetime | None = None,
) -> DataFrame:
    """Deliver the oldest pending events to the client and backup targets and mark them exported.

    Returns the records in each target's files with the export's totals. Pass an empty string as
    ``backup_target`` to disable the backup.
    """
    lake = Lake(spark, lake_dir)
    targets = resolve_export_target(lake, CLIENT, client_target), resolve_export_target(
        lake, BACKUP, backup_target
    )
    settings = ExportSettings(*targets, file_format, site_id)
    log = _log_to_export(lake, data_dir)
    delivery = export.export_pending(
        lake, log, settings, resolve_run_time(now), since=since, limit=limit
    )
    records = reduce(
        DataFrame.unionByName, (delivery.read(spark, name) for name in delivery.roots)
    )
    return _with_totals(lake, records).select("target", *delivery.columns, *_TOTALS)


def export_pending_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    client_target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Deliver all pending events as CSV, mark them exported and return the written records."""
    lake = Lake(spark, lake_dir)
    settings = ExportSettings(
        resolve_export_target(lake, CLIENT, client_target), file_format="csv"
    )
    log = _log_to_export(lake, data_dir)
    return _read_delivered_records(
        spark,
        export.export_pending(lake, log, settings, resolve_run_time(now), limit=None),
    )


def export_since_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    client_target: str | None = None,
    since: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Deliver pending events from ``since`` onward as Parquet and mark them exported.

    The output is partitioned by client. ``since`` defaults to the start of the month. Returns the
    written records.
    """
    now = resolve_run_time(now)
    since = since or start_of_day(now).replace(day=1)
    lake = Lake(spark, lake_dir)
    settings = ExportSettings(
        resolve_export_target(lake, CLIENT, client_target), file_format="parquet"
    )
    delivery = export.export_pending(
        lake,
        _log_to_export(lake, data_dir),
        settings,
        now,
        since=since,
        limit=None,
        by_client=True,
    )
    return _read_delivered_records(spark, delivery)


def export_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    client_target: str | None = None,
    file_format: str = "parquet",
    size: int = exports.EVENTS_PER_EXPORT,
    exports_per_wave: int = drain.EXPORTS_PER_WAVE,
    now: datetime | None = None,
) -> DataFrame:
    """Drain the backlog, oldest first, in consecutive exports of ``size`` events.

    Returns each delivered event with its position in its export and that export's totals,
    including exports recovered from an interrupted run.
    """
    now = resolve_run_time(now)
    lake = Lake(spark, lake_dir)
    settings = ExportSettings(
        resolve_export_target(lake, CLIENT, client_target), file_format=file_format
    )
    log = _log_to_export(lake, data_dir)
    records = drain.drain_backlog(
        lake, log, settings, now, size, exports_per_wave
    ).read(spark)
    export_window = Window.partitionBy("export_id").orderBy(*oldest_first())
    return (
        _with_totals(lake, records)
        .withColumn("created_at", col("created_at").cast("timestamp"))
        .select(
            "id",
            "event_id",
            export.parse_export_number(col("export_id")).alias("export_no"),
            row_number().over(export_window).alias("position"),
            *_TOTALS,
        )
    )


def export_per_client(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    buckets_root: str | None = None,
    bucket_locations: dict | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Deliver each tenant's pending events using its configured buckets and file format.

    ``bucket_locations`` maps bucket names to URIs; unmapped buckets are directories under
    ``buckets_root``. Returns the export status and counts for each client with pending events.
    """
    now = resolve_run_time(now)
    lake = Lake(spark, lake_dir)
    log = _log_to_export(lake, data_dir)
    tenants = read_table(spark, data_dir, "tenant_configs")
    pending_before = (
        get_undelivered_events(lake, log)
        .groupBy("client_id")
        .agg(count("*").alias("pending_events"))
    )
    delivered = _export_to_tenants(
        tenants, lake, log, _resolve_buckets(lake, buckets_root, bucket_locations), now
    )
    pending_after = (
        get_undelivered_events(lake, log)
        .groupBy("client_id")
        .agg(count("*").alias("still_pending"))
    )
    config_ok = col("bucket_ok") & col("format_ok")
    status = (
        when(config_ok, _export_outcome())
        .when(~config_ok, "bad_config")
        .otherwise("no_config")
    )
    return (
        join_null_safe(pending_before, pending_after, ["client_id"], "left")
        .join(delivered, "client_id", "left")
        .join(check_settings(tenants), "client_id", "left")
        .select(
            "client_id",
            status.alias("status"),
            when(config_ok, col("format")).alias("format"),
            "pending_events",
            zeroifnull(CLIENT).alias("client_events"),
            zeroifnull(BACKUP).alias("backup_events"),
            zeroifnull("still_pending").alias("still_pending"),
        )
    )


def export_due_tenants(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    buckets_root: str | None = None,
    bucket_locations: dict | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the hourly or daily tenant exports that are due and mark the events exported in the log.

    Buckets are resolved as in ``export_per_client``. A tenant whose own bucket is not writable is
    reported as ``failed`` and remains due. Returns the export status and counts for each tenant.
    """
    now = resolve_run_time(now)
    lake = open_or_bootstrap_lake(spark, data_dir, lake_dir, now)
    buckets = _resolve_buckets(lake, buckets_root, bucket_locations)
    recover_open_deliveries(lake)
    tenants = read_table(spark, data_dir, "tenant_configs")
    schedule = materialize(
        exports.with_export_schedule(maintenance.read_current_log(lake), tenants, now)
    )
    is_due = isnull("reason_to_skip")
    delivered = _export_to_tenants(
        schedule.filter(is_due), lake, read_event_log(lake), buckets, now
    )
    maintenance.merge_ledger(lake, now)
    pending_after = (
        exports.pending_events(read_event_log(lake)).groupBy("client_id").count()
    )
    return (
        schedule.join(delivered, "client_id", "left")
        .join(pending_after, "client_id", "left")
        .select(
            *("client_id", "schedule_hours", "last_export"),
            coalesce("reason_to_skip", _export_outcome()).alias("status"),
            zeroifnull(CLIENT).alias("client_events"),
            zeroifnull(BACKUP).alias("backup_events"),
            zeroifnull("count").alias("still_pending"),
        )
    )


def restore_from_backups(
    spark: SparkSession,
    data_dir: str,
    *,
    backup_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Restore events from a backup bucket, deduplicating them and excluding erased visitors.

    Data subject requests are read from ``data_dir``. ``backup_dir`` is the bucket location and
    defaults to the lake's own backup target. Returns the lake's restored events table.
    """
    lake = Lake(spark, lake_dir)
    subject_requests = read_table(spark, data_dir, "subject_requests")
    restore.restore_events(
        lake, backup_dir or resolve_export_target(lake, BACKUP, None), subject_requests
    )
    return lake.read(RESTORED_EVENTS).drop("ingest_date")


def export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, exported and pending event counts and the latest export time."""
    return exports.export_status_summary(read_log(spark, data_dir))


def export_health(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Compare the count and mean age of exported and pending events from the last 24 hours."""
    return exports.health(read_log(spark, data_dir), resolve_run_time(now))


def client_pending_queue(
    spark: SparkSession, data_dir: str, *, client_id: str | None = None
) -> DataFrame:
    """Return each client's full export queue, oldest first, optionally filtered by client."""
    return exports.queue_positions(read_log(spark, data_dir, client_id))


def export_lag_by_client(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Report each client's export lag and the number of events overdue under its schedule."""
    tenants = read_table(spark, data_dir, "tenant_configs")
    return exports.lag_by_client(
        read_log(spark, data_dir), tenants, resolve_run_time(now)
    )


def export_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the manifest of past exports from their receipts: size, failures and time range."""
    receipts = read_table(spark, data_dir, "export_receipts")
    return exports.run_history(receipts, read_log(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile upload receipts with the log to find data loss, duplicates and missing backups."""
    receipts = read_table(spark, data_dir, "export_receipts")
    return exports.reconcile_receipts(receipts, read_log(spark, data_dir))


def _log_to_export(lake: Lake, data_dir: str) -> DataFrame:
    """Read the log, preferring the lake's, which reflects erasures, hashing and export status."""
    return (
        read_event_log(lake) if has_event_log(lake) else read_log(lake.spark, data_dir)
    )


def _resolve_buckets(
    lake: Lake, root: str | None, locations: dict | None
) -> TenantBuckets:
    bucket_uris = {
        name: resolve_export_target(lake, name, uri)
        for name, uri in (locations or {}).items()
    }
    return TenantBuckets(resolve_export_target(lake, "buckets", root), bucket_uris)


def _export_to_tenants(
    tenants: DataFrame,
    lake: Lake,
    log: DataFrame,
    buckets: TenantBuckets,
    now: datetime,
) -> DataFrame:
    """Run the export and return per-client counts of the records read back from each target."""
    export_id = export.export_to_tenants(lake, log, tenants, buckets, now)
    manifest = lake.read(EXPORT_MANIFEST).filter(col("export_id") == export_id)
    return (
        manifest.groupBy("client_id")
        .pivot("target", [CLIENT, BACKUP])
        .sum("event_count")
    )


def _export_outcome() -> Column:
    return when(col(CLIENT) > 0, "exported").otherwise("failed")


def _read_delivered_records(spark: SparkSession, delivery: Delivery) -> DataFrame:
    return delivery.read(spark).select(*delivery.columns).drop(*delivery.folders_by)


def _with_totals(lake: Lake, records: DataFrame) -> DataFrame:
    totals = lake.read(EXPORT_MANIFEST).select("export_id", "target", *_TOTALS)
    return records.join(totals, ["export_id", "target"])
