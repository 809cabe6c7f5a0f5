"""Operations plans: event log metrics, billing, collector service logs and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from beaconlake.jobs import summaries
from beaconlake.operators import (
    activity,
    alerts,
    attribution,
    batches,
    billing,
    service_logs,
)
from beaconlake.plans.common import read_log, resolve_run_time
from beaconlake.sources.files import materialize
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import BILLING, DELETED_EVENTS


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return activity.event_count(read_log(spark, data_dir))


def table_growth(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return the total event count and the number added in the last 24 hours."""
    return activity.event_growth(read_log(spark, data_dir), resolve_run_time(now))


def recent_events(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the most recently ingested events, as a quick check that collection is working."""
    return activity.latest_events(read_log(spark, data_dir), limit)


def hourly_client_counts(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the latest event counts by client and ingest hour."""
    counts = activity.hourly_counts(read_log(spark, data_dir))
    return counts.orderBy(desc("hour"), asc_nulls_last("client_id")).limit(limit)


def client_last_hour(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Summarize each client's events ingested in the past hour: count, earliest and latest."""
    return activity.last_hour_by_client(
        read_log(spark, data_dir), resolve_run_time(now)
    )


def client_type_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    client_id: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Count events per client and type in the last 24 hours, optionally filtered by client."""
    return activity.last_day_by_type(
        read_log(spark, data_dir, client_id), resolve_run_time(now)
    )


def attribution_rate(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Compute the shares of the past hour's events with a client id and with a valid tenant."""
    return activity.attribution_rate(read_log(spark, data_dir), resolve_run_time(now))


def unattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events not attributed to a valid tenant, with the cause."""
    return attribution.unattributed(read_log(spark, data_dir))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, peak and variability of events ingested per minute."""
    return activity.daily_throughput(read_log(spark, data_dir))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency per client to detect late-arriving events and clock skew."""
    return activity.ingest_delay_distribution(read_log(spark, data_dir))


def batch_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored request's row count matches the events listed in its envelope."""
    return batches.check_batch_integrity(read_log(spark, data_dir))


def batching_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's events per request and the share of transactions saved by batching."""
    return batches.batch_efficiency(read_log(spark, data_dir))


def billing_export_metrics(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Report today's usage per client: events stored, events exported and the last export."""
    return billing.usage_today(read_log(spark, data_dir), resolve_run_time(now))


def billing_monthly_usage(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert a billing record per client and month and return the billing table.

    Usage includes events deleted from the lake by retention or erasure.
    """
    lake = Lake(spark, lake_dir)
    deleted = Lake(spark, data_dir).read(DELETED_EVENTS).drop("month")
    all_events = read_log(spark, data_dir).select(*deleted.columns).union(deleted)
    summaries.update_monthly_billing(
        lake, all_events, read_table(spark, data_dir, "tenant_configs")
    )
    return lake.read(BILLING).select(
        "client_id", "month", "events", "exported_events", "sites", "billable", "amount"
    )


def batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each batch size in the collector service logs."""
    return service_logs.batch_sizes(read_table(spark, data_dir, "service_logs"))


def service_log_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches, inserts, errors and connection pool issues per collector and day."""
    return service_logs.daily_summary(read_table(spark, data_dir, "service_logs"))


def authorization_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List domains with denied or failed lookups and whether the registry allows them."""
    logs = read_table(spark, data_dir, "service_logs")
    return service_logs.authorization_failures(
        logs, read_table(spark, data_dir, "domain_registry")
    )


def monitoring_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Evaluate the five operational alerts for each day and store those that fire."""
    log = read_log(spark, data_dir)
    collector_logs = read_table(spark, data_dir, "service_logs")
    alert_results = materialize(
        alerts.daily_alerts(log, collector_logs, resolve_run_time(now))
    )
    summaries.record_alerts(Lake(spark, lake_dir), alert_results)
    return alert_results
