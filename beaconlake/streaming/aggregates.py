"""Streaming aggregations: hourly counts, insert alerts and sessions."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.operators.activity import hourly_counts
from beaconlake.operators.alerts import sliding_insert_failures
from beaconlake.operators.sessions import SESSION_KEY, session_events
from beaconlake.operators.sizing import shuffle_partitions
from beaconlake.session import temporary_settings
from beaconlake.sources.lake import Change, Lake
from beaconlake.sources.stored import HOURLY_COUNTS, INSERT_ALERTS, SESSIONS
from beaconlake.streaming.sink import build_lake_writer

MAX_STATE_PARTITIONS = 32


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap shuffle partitions. Start the insert alerts stream inside this context.

    Spark commits one state store per shuffle partition in every micro-batch, and this stream's
    state is far too small for the thousands of partitions that batch jobs on the event log need.
    """
    num_partitions = min(shuffle_partitions(spark), MAX_STATE_PARTITIONS)
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def hourly_counts_stream(log: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain event counts per client and ingest hour.

    Each micro-batch appends partial counts, so the stream is stateless and never drops late data.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [lake.append(HOURLY_COUNTS, hourly_counts(batch_df))]

    return build_lake_writer(
        log.select("client_id", "created_at"), lake, HOURLY_COUNTS.name, build_changes
    )


def insert_alerts_stream(service_logs: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain insert failure rates per collector and sliding hour. Late data is never dropped."""

    def build_changes(updates_df: DataFrame) -> list[Change]:
        return [lake.upsert(INSERT_ALERTS, updates_df, regroup=False)]

    return build_lake_writer(
        sliding_insert_failures(service_logs), lake, INSERT_ALERTS.name, build_changes
    )


def sessions_stream(log: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain one row per session, updating it for arbitrarily late events.

    Sessions scale with traffic and never expire, so the stream is stateless. Each micro-batch
    appends partial session aggregates without reading existing ones, and the table merges them.
    """
    single_event_sessions = session_events(log).select(
        *SESSION_KEY,
        lit(1).alias("events"),
        col("event_ts").alias("started_at"),
        col("event_ts").alias("ended_at"),
        col("id").alias("last_id"),
        col("path").alias("last_path"),
        (col("event_type") == "purchase").alias("purchased"),
        col("created_at").alias("last_stored_at"),
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [lake.append(SESSIONS, SESSIONS.combined(batch_df))]

    return build_lake_writer(single_event_sessions, lake, SESSIONS.name, build_changes)
