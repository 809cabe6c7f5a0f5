"""Analytics on stored events: payloads, sessions, orders, visitors and predictions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from beaconlake.functions.times import start_of_day
from beaconlake.jobs import summaries
from beaconlake.operators import (
    engagement,
    forecast,
    orders,
    payloads,
    sessions,
    visitors,
)
from beaconlake.plans.common import read_log, resolve_run_time
from beaconlake.sources.files import materialize
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import VISITOR_SKETCHES

DEFAULT_PATTERNS = {
    "premium": {"eventData": {"user_tier": "premium"}},
    "two_in_euro": {"eventData": {"currency": "EUR", "items": [{"quantity": 2}]}},
    "exit_purchase": {
        "events": [{"eventType": "purchase"}],
        "batchMetadata": {"sentOnExit": True},
    },
}


def payload_containment_search(
    spark: SparkSession, data_dir: str, *, patterns: dict | None = None
) -> DataFrame:
    """Find the events whose payload contains one of the named JSON ``patterns``."""
    search_patterns = DEFAULT_PATTERNS if patterns is None else patterns
    return payloads.search(read_log(spark, data_dir), search_patterns)


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of each event type's data to detect schema drift."""
    return payloads.schema_profile(read_log(spark, data_dir))


def utm_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, sessions and visitors per client and UTM source, medium and campaign."""
    return engagement.campaign_traffic(read_log(spark, data_dir))


def scroll_depth_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reached 25, 50, 75 and 100 percent scroll depth on each page."""
    return engagement.scroll_milestones(read_log(spark, data_dir))


def form_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count focus events, submits and sessions that abandoned the form, per form field."""
    return engagement.form_fields(read_log(spark, data_dir))


def interaction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, copies, downloads, video plays and feature usage per client and target."""
    return engagement.interactions(read_log(spark, data_dir))


def purchase_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchase events by order and explode them into line items with amounts."""
    return orders.line_items(read_log(spark, data_dir))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per UTM source, attributing each order to the visitor's last tagged page view."""
    return orders.revenue_by_source(read_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each browser session: time span, events, page views, entry and exit page."""
    return sessions.summarize_sessions(read_log(spark, data_dir))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's events in event-time order, with the gap since the previous event."""
    return sessions.timeline(read_log(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per client at each step of the ordered funnel: page view, cart, purchase."""
    return sessions.funnel(read_log(spark, data_dir))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance of all events, in order, for each visitor who requested an audit."""
    subject_requests = read_table(spark, data_dir, "subject_requests")
    return visitors.audit_trail(read_log(spark, data_dir), subject_requests)


def linked_visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor ids linked by shared sessions, so a data subject request can cover them all."""
    return visitors.linked_groups(read_log(spark, data_dir))


def subject_request_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events each subject request covers and would miss under linked visitor ids."""
    subject_requests = read_table(spark, data_dir, "subject_requests")
    return visitors.ticket_scope(read_log(spark, data_dir), subject_requests)


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per client by day and month from stored daily sketches."""
    lake = Lake(spark, lake_dir)
    summaries.update_visitor_sketches(lake, read_log(spark, data_dir))
    return visitors.visitor_estimates(lake.read(VISITOR_SKETCHES))


def session_purchase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    held_out_days: int = 10,
    now: datetime | None = None,
) -> DataFrame:
    """Train on earlier sessions and predict the purchase probability of each holdout session.

    The holdout set contains the sessions that landed today or in the previous ``held_out_days``.
    """
    train_before = start_of_day(resolve_run_time(now)) - timedelta(days=held_out_days)
    lake = Lake(spark, lake_dir)
    return summaries.train_and_score_purchases(
        lake, read_log(spark, data_dir), train_before
    )


def ingest_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days_back: int = 8,
    now: datetime | None = None,
) -> DataFrame:
    """Forecast each client's daily event volume for one week, alongside the actuals.

    The week starts ``days_back`` days before today; pass 0 to forecast the week ahead.
    """
    now = resolve_run_time(now)
    volumes = materialize(forecast.daily_volumes(read_log(spark, data_dir)))
    return forecast.forecast_week(
        volumes, start_of_day(now).date() - timedelta(days=days_back)
    )
