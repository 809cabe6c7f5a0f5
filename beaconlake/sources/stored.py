"""Definitions of the lake tables written by jobs.

Tables that scale with request volume are partitioned by day, smaller ones by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconlake.sources.inputs import SCHEMAS
from beaconlake.sources.lake import Lake, Table


def _day_partitioned_table(name: str, schema: str, time_col: str, **options) -> Table:
    return Table(
        name,
        f"{schema}, ingest_date date",
        "ingest_date",
        f"to_date({time_col})",
        **options,
    )


def _month_partitioned_table(name: str, schema: str, time_col: str, **options) -> Table:
    return Table(
        name, f"{schema}, month date", "month", f"trunc({time_col}, 'month')", **options
    )


_REQUEST_SCHEMA = SCHEMAS["collect_requests"]
_EVENT_SCHEMA = f"{SCHEMAS['events_log']}, request_id bigint, seq int"
_REQUIRED_EVENT_COLUMNS = ("id", "event_id", "event_type", "event_ts", "raw_event_data")

# Collection

EVENTS_LOG = _day_partitioned_table(
    "events_log",
    _EVENT_SCHEMA,
    "created_at",
    sort_by=("client_id", "created_at", "id"),
    required=_REQUIRED_EVENT_COLUMNS,
)
QUARANTINE = _month_partitioned_table(
    "quarantine", f"{_REQUEST_SCHEMA}, reasons string", "received_at"
)
DELETED_REQUESTS = _day_partitioned_table(
    "deleted_requests", "request_id bigint, created_at timestamp", "created_at"
)
# Tombstones retain just enough to reject a deleted event on reload and to bill for it.
DELETED_EVENTS = _month_partitioned_table(
    "deleted_events",
    "id bigint, client_id string, site_id string, created_at timestamp, processed_at timestamp",
    "created_at",
)
CLEAN_REQUESTS = _day_partitioned_table(
    "clean_requests", _REQUEST_SCHEMA, "received_at", sort_by=("request_id",)
)
INVALID_REQUESTS = _month_partitioned_table(
    "invalid_requests", f"{_REQUEST_SCHEMA}, reasons string", "received_at"
)
INVALID_CHILDREN = _month_partitioned_table(
    "invalid_children",
    "request_id bigint, seq int, received_at timestamp, reason string, entry string,"
    " host string, site_id string, visitor_id string",
    "received_at",
    key=("month", "request_id", "seq"),
)
ATTRIBUTED_REQUESTS = _day_partitioned_table(
    "attributed_requests",
    "request_id bigint, received_at timestamp, domain string, refreshed_at timestamp,"
    " client_id string",
    "received_at",
)
SUBMISSIONS = _day_partitioned_table(
    "submissions",
    f"{_REQUEST_SCHEMA}, submission string",
    "received_at",
    sort_by=("request_id",),
    key=("ingest_date", "submission"),
)
SUBMISSION_SIGHTINGS = _day_partitioned_table(
    "submission_sightings",
    "request_id bigint, received_at timestamp, submission string",
    "received_at",
)
REGISTRY = Table("registry_entries", SCHEMAS["registry_changes"])

# Privacy

TENANT_EVENTS = Table(
    "tenant_events",
    f"{_EVENT_SCHEMA}, ip_handling string, client string",
    partition_by="client",
    sort_by=("created_at", "id"),
    required=_REQUIRED_EVENT_COLUMNS,
)
BLOCKED_REQUESTS = _month_partitioned_table(
    "blocked_requests",
    "request_id bigint, received_at timestamp, host string, site_id string, reasons string",
    "received_at",
)
CONSENT_DECISIONS = _month_partitioned_table(
    "consent_decisions",
    "request_id bigint, received_at timestamp, client_id string, events int, decision string,"
    " basis string, hipaa boolean, stated boolean, visitor_id string",
    "received_at",
)
HIPAA_AUDIT = _month_partitioned_table(
    "hipaa_audit",
    "request_id bigint, received_at timestamp, client_id string, site_id string, events int,"
    " decision string, basis string, visitor_hash string, address_hash string, body_hash string",
    "received_at",
)
ERASURE_RECEIPTS = Table(
    "erasure_receipts",
    "ticket_id bigint, client_id string, requested_at timestamp, withdrawn_at timestamp,"
    " erased_at timestamp, matching_rows bigint",
)
MAINTENANCE_RUNS = Table(
    "maintenance_runs", "job string, run_at timestamp, outcome string, events bigint"
)

# Export

EXPORT_LEDGER = _month_partitioned_table(
    "export_ledger",
    "id bigint, export_id string, delivered_at timestamp, created_at timestamp",
    "created_at",
)
EXPORT_MANIFEST = _month_partitioned_table(
    "export_manifest",
    "export_id string, target string, client_id string, hour timestamp, export_time timestamp,"
    " format string, site_id string, event_count bigint, range_start timestamp,"
    " range_end timestamp, location string, size_bytes bigint, success boolean, error string",
    "hour",
)
DRAIN_PLAN = Table(
    "drain_plan",
    "id bigint, created_at timestamp, export_no bigint, wave int",
    partition_by="wave",
)
HELD_EVENTS = _day_partitioned_table("held_events", SCHEMAS["events_log"], "created_at")
RESTORED_EVENTS = _day_partitioned_table(
    "restored_events",
    "id bigint, event_id string, event_type string, session_id string, visitor_id string,"
    " site_id string, event_ts timestamp, url string, path string, user_agent string,"
    " ip_address string, raw_event_data string, created_at timestamp, client_id string,"
    " copies bigint, first_backup_at timestamp",
    "created_at",
    required=_REQUIRED_EVENT_COLUMNS,
)
HOURLY_MANIFEST = _month_partitioned_table(
    "hourly_manifest",
    "client_id string, hour timestamp, event_count bigint, range_start timestamp,"
    " range_end timestamp",
    "hour",
    key=("month", "client_id", "hour"),
)

# Gateway

_RATE_LIMIT_SCHEMA = (
    "access_id bigint, address string, received_at timestamp, rate_limit int"
)
RATE_HISTORY = Table("rate_history", _RATE_LIMIT_SCHEMA)
RATE_REFUSALS = _month_partitioned_table(
    "rate_refusals", f"{_RATE_LIMIT_SCHEMA}, retry_after int", "received_at"
)
GATEWAY_AUDIT = _month_partitioned_table(
    "gateway_audit",
    "access_id bigint, received_at timestamp, address string, http_method string, path string,"
    " origin_domain string, decision string",
    "received_at",
    key=("month", "access_id"),
)

# Billing and reports

BILLING = Table(
    "billing",
    "client_id string, events bigint, exported_events bigint, sites bigint, billable boolean,"
    " amount decimal(20,5), month date",
    partition_by="month",
)
METER = _month_partitioned_table(
    "meter",
    "client_id string, day date, metered_events bigint, amount decimal(20,5)",
    "day",
)
METERED_EVENTS = Table(
    "metered_events",
    "log_id bigint, client_id string, day date, previous_day date",
    sort_by=("log_id",),
)
HOURLY_COUNTS = _month_partitioned_table(
    "hourly_counts",
    "client_id string, hour timestamp, events bigint",
    "hour",
    key=("client_id", "hour"),
    combine=("sum(events) AS events",),
)
SESSIONS = _day_partitioned_table(
    "sessions",
    "client_id string, session_id string, events bigint, started_at timestamp,"
    " ended_at timestamp, last_id bigint, last_path string, purchased boolean,"
    " last_stored_at timestamp",
    "last_stored_at",
    key=("client_id", "session_id"),
    combine=(
        "sum(events) AS events",
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "max_by(last_id, (ended_at, last_id)) AS last_id",
        "max_by(last_path, (ended_at, last_id)) AS last_path",
        "bool_or(purchased) AS purchased",
        "max(last_stored_at) AS last_stored_at",
    ),
)
VISITOR_SKETCHES = _month_partitioned_table(
    "visitor_sketches", "client_id string, day date, sketch binary", "day"
)
FIRING_ALERTS = Table("firing_alerts", "day date, alert string, value double")
INSERT_ALERTS = _month_partitioned_table(
    "insert_alerts",
    "collector string, period_start timestamp, attempts bigint, failures bigint,"
    " failure_percent double, firing boolean",
    "period_start",
    key=("month", "collector", "period_start"),
)
MODEL_QUALITY = Table(
    "model_quality",
    "model string, sessions bigint, purchases bigint, area_under_roc double,"
    " mean_squared_error double",
)


def resolve_event_log_table(lake: Lake) -> Table:
    """Return ``EVENTS_LOG``, or the private ingest's ``TENANT_EVENTS`` if only that exists."""
    return (
        TENANT_EVENTS
        if lake.has(TENANT_EVENTS) and not lake.has(EVENTS_LOG)
        else EVENTS_LOG
    )


def has_event_log(lake: Lake) -> bool:
    """Return whether ``lake`` has an event log."""
    return lake.has(resolve_event_log_table(lake))


def read_event_log(lake: Lake) -> DataFrame:
    """Read the lake's event log."""
    return lake.read(resolve_event_log_table(lake))
