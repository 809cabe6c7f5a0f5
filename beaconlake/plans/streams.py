"""Structured Streaming plans.

With an ``inbox``, a plan processes the Parquet files that have arrived there since its last run on
the same lake. Without one, it backfills a new lake by replaying the input table in several
micro-batches. Either way it returns the stream's output table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs.delivery import CLIENT
from beaconlake.jobs.export import ExportSettings
from beaconlake.plans.collection import ingested_events
from beaconlake.plans.common import resolve_export_target, read_log, resolve_run_time
from beaconlake.sources import files, stored
from beaconlake.sources.inputs import read_input_stream, read_table
from beaconlake.sources.lake import Lake
from beaconlake.streaming import aggregates, export, metering, rate_limit, requests
from beaconlake.streaming.replay import StreamBuilder, replay
from beaconlake.streaming.sink import get_checkpoint_dir

BACKFILL_BATCHES = 3


def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Ingest incoming requests into the event log exactly once, even across restarts."""
    lake = Lake(spark, lake_dir)
    read_registry = partial(read_table, spark, data_dir, "domain_registry")
    build_stream = partial(requests.ingest_stream, lake=lake, registry=read_registry)
    _process_available_data(lake, build_stream, "collect_requests", data_dir, inbox)
    return ingested_events(lake)


def stream_registry_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Attribute incoming requests to clients, refreshing the registry every five minutes."""
    lake = Lake(spark, lake_dir)
    build_stream = partial(
        requests.attribution_stream,
        lake=lake,
        registry=partial(read_table, spark, data_dir, "domain_registry"),
        registry_changes=partial(read_table, spark, data_dir, "registry_changes"),
    )
    _process_available_data(lake, build_stream, "collect_requests", data_dir, inbox)
    attributed_df = lake.read(stored.ATTRIBUTED_REQUESTS)
    return attributed_df.select("request_id", "domain", "refreshed_at", "client_id")


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Deduplicate requests by submission so that retries are not logged or billed twice."""
    lake = Lake(spark, lake_dir)
    _process_available_data(
        lake,
        partial(requests.resend_stream, lake=lake),
        "collect_requests",
        data_dir,
        inbox,
    )
    return requests.read_submissions(lake).select(
        "request_id", "received_at", "host", "resends"
    )


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Apply rate limits to incoming requests and record the rejected ones."""
    lake = Lake(spark, lake_dir)
    _process_available_data(
        lake,
        partial(rate_limit.rate_limit_stream, lake=lake),
        "access_log",
        data_dir,
        inbox,
    )
    return lake.read(stored.RATE_REFUSALS).drop("month")


def stream_export_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
    client_target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Export incoming pending events as JSON, with a manifest per client and ingest hour.

    Events stored at or after ``now`` are deferred until a run with a later ``now``.
    """
    now = resolve_run_time(now)
    lake = Lake(spark, lake_dir)
    settings = ExportSettings(resolve_export_target(lake, CLIENT, client_target))
    build_stream = partial(
        export.hourly_export_stream, lake=lake, settings=settings, clock=lambda: now
    )
    _process_available_data(lake, build_stream, "events_log", data_dir, inbox)
    export.export_held_events(lake, settings, now)
    return lake.read(stored.HOURLY_MANIFEST).drop("month")


def stream_billing_meter(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Meter usage from incoming backup receipts, billing each event once despite retries."""
    lake = Lake(spark, lake_dir)
    read_events = partial(read_log, spark, data_dir)
    build_stream = partial(metering.meter_stream, lake=lake, log=read_events)
    _process_available_data(lake, build_stream, "export_receipts", data_dir, inbox)
    return lake.read(stored.METER).drop("month")


def stream_hourly_client_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain running event counts per client and ingest hour."""
    lake = Lake(spark, lake_dir)
    build_stream = partial(aggregates.hourly_counts_stream, lake=lake)
    _process_available_data(lake, build_stream, "events_log", data_dir, inbox)
    return lake.read(stored.HOURLY_COUNTS).drop("month")


def stream_session_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert sessions from incoming events, including late-arriving ones."""
    lake = Lake(spark, lake_dir)
    _process_available_data(
        lake,
        partial(aggregates.sessions_stream, lake=lake),
        "events_log",
        data_dir,
        inbox,
    )
    return lake.read(stored.SESSIONS).drop("last_id", "last_stored_at", "ingest_date")


def stream_insert_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Flag one-hour sliding windows in which a collector's insert failure rate exceeds 1%."""
    lake = Lake(spark, lake_dir)
    build_stream = partial(aggregates.insert_alerts_stream, lake=lake)
    with aggregates.limit_state_partitions(spark):
        _process_available_data(lake, build_stream, "service_logs", data_dir, inbox)
    return lake.read(stored.INSERT_ALERTS).drop("month")


def _process_available_data(
    lake: Lake,
    build_stream: StreamBuilder,
    table: str,
    data_dir: str,
    inbox: str | None,
) -> None:
    if inbox:
        writer = build_stream(read_input_stream(lake.spark, inbox, table))
        writer.trigger(availableNow=True).start().awaitTermination()
    elif files.exists(lake.spark, get_checkpoint_dir(lake)):
        raise ValueError(
            "streams have already written to this lake; a backfill could count twice"
        )
    else:
        replay(
            read_table(lake.spark, data_dir, table),
            table,
            build_stream,
            BACKFILL_BATCHES,
        )
