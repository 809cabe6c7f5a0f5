"""Streaming version of the scheduled event log export."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, to_date
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.functions.times import as_utc, timestamp_literal
from beaconlake.jobs.delivery import (
    CLIENT,
    deliver,
    manifest_aggregates,
    recover_open_deliveries,
)
from beaconlake.jobs.export import ExportSettings
from beaconlake.operators.activity import hourly_counts
from beaconlake.operators.exports import export_records, pending_events
from beaconlake.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    id_range_filter,
)
from beaconlake.operators.sizing import repartition_for_write
from beaconlake.sources.inputs import SCHEMAS
from beaconlake.sources.lake import (
    Change,
    Lake,
    collect_distinct_dates,
    get_month_starts,
    empty_dataframe,
)
from beaconlake.sources.stored import (
    EXPORT_LEDGER,
    EXPORT_MANIFEST,
    HELD_EVENTS,
    HOURLY_MANIFEST,
)
from beaconlake.streaming.sink import build_lake_writer

_CLIENT_HOUR_KEYS = ["client_id", "hour"]


def hourly_export_stream(
    log: DataFrame, lake: Lake, settings: ExportSettings, clock: Callable[[], datetime]
) -> DataStreamWriter:
    """Export incoming pending events by ingest date and maintain a manifest per client and hour.

    A late event is exported with the micro-batch it arrives in and counted in the manifest row for
    its hour. Events created at or after ``clock()`` are deferred to a later micro-batch.
    """
    exportable_events = pending_events(log).filter(isnotnull("created_at"))
    return build_lake_writer(
        exportable_events,
        lake,
        "hourly_export",
        lambda batch_df: _export_batch(lake, batch_df, settings, clock()),
    )


def export_held_events(lake: Lake, settings: ExportSettings, now: datetime) -> None:
    """Export deferred events that are now due. Use when no micro-batch arrives to flush them."""
    lake.refresh()
    if _get_due_partitions(lake, now):
        lake.publish(
            *_export_batch(
                lake, empty_dataframe(lake.spark, SCHEMAS["events_log"]), settings, now
            )
        )


def _export_batch(
    lake: Lake, batch_df: DataFrame, settings: ExportSettings, now: datetime
) -> list[Change]:
    recover_open_deliveries(lake)
    due_partitions = _get_due_partitions(lake, now)
    is_due = col("created_at") < timestamp_literal(now)
    held_events = lake.read(HELD_EVENTS, due_partitions).drop("ingest_date")
    events = batch_df.select(*held_events.columns).union(held_events)
    changes = [
        lake.replace(HELD_EVENTS, events.filter(~is_due), due_partitions, regroup=False)
    ]
    due_events = events.filter(is_due)
    if not (
        months := get_month_starts(collect_distinct_dates(due_events, "created_at"))
    ):
        return changes

    already_exported = lake.read(EXPORT_LEDGER, months).filter(
        id_range_filter(due_events, "id")
    )
    new_events = due_events.join(already_exported, "id", "left_anti").withColumn(
        "ingest_date", to_date("created_at")
    )
    delivery = settings.delivery(
        now, folders_by=["ingest_date"], manifest_by=_CLIENT_HOUR_KEYS
    )
    repartitioned_events = repartition_for_write(new_events, ["ingest_date"], ["id"])
    deliver(lake, delivery, export_records(repartitioned_events, "ingest_date"))

    # Recompute totals from all deliveries in the affected hours so that retries are idempotent.
    affected_hours = broadcast_if_small(
        hourly_counts(due_events).select(*_CLIENT_HOUR_KEYS)
    )
    client_manifest = lake.read(EXPORT_MANIFEST, months).filter(col("target") == CLIENT)
    affected_entries = join_null_safe(
        client_manifest, affected_hours, _CLIENT_HOUR_KEYS, "left_semi"
    )
    hourly_totals = affected_entries.groupBy(*_CLIENT_HOUR_KEYS).agg(
        *manifest_aggregates()
    )
    return [*changes, lake.upsert(HOURLY_MANIFEST, hourly_totals)]


def _get_due_partitions(lake: Lake, now: datetime) -> list[str]:
    return [
        day
        for day in lake.partitions(HELD_EVENTS)
        if day <= as_utc(now).date().isoformat()
    ]
