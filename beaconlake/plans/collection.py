"""Collection plans: ingest captured requests into the event log, end to end or step by step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from beaconlake.functions.json_values import extract_object_member
from beaconlake.functions.web import host_domain
from beaconlake.jobs import ingest
from beaconlake.jobs.delivery import CLIENT
from beaconlake.jobs.export import (
    ExportSettings,
    parse_export_number,
    export_on_triggers,
)
from beaconlake.operators import (
    attribution,
    envelopes,
    exports,
    privacy,
    records,
    validation,
)
from beaconlake.operators.envelopes import (
    deduplicate_requests,
    parse_requests,
    with_envelope,
)
from beaconlake.plans.common import resolve_export_target, resolve_run_time
from beaconlake.sources import stored
from beaconlake.sources.files import materialize
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Validate, attribute, explode and redact requests into the log; quarantine invalid ones.

    Returns the ingested events as stored. Reruns on the same requests are idempotent. The domain
    registry is read from ``registry_dir`` if given, otherwise from ``data_dir``.
    """
    lake = Lake(spark, lake_dir)
    registry = read_table(spark, registry_dir or data_dir, "domain_registry")
    lake.publish(*ingest.ingest(lake, _read_requests(spark, data_dir), registry))
    return ingested_events(lake)


def ingest_valid_children(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Ingest requests, skipping invalid child events instead of rejecting the whole batch.

    Returns the ingested events as stored, with ``seq`` numbering only the valid children.
    """
    lake = Lake(spark, lake_dir)
    registry = read_table(spark, data_dir, "domain_registry")
    lake.publish(
        *ingest.ingest_leniently(lake, _read_requests(spark, data_dir), registry)
    )
    return ingested_events(lake)


def ingest_authorized_private(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Ingest only from configured tenants' own sites, hashing or dropping IPs before storage.

    Returns each stored event and how its IP address was handled.
    """
    lake = Lake(spark, lake_dir)
    lake.publish(
        *ingest.ingest_private(lake, *_read_requests_and_tenancy(spark, data_dir))
    )
    return lake.read(stored.TENANT_EVENTS).select(
        "request_id",
        "seq",
        "event_type",
        "site_id",
        "client_id",
        "ip_handling",
        "ip_address",
    )


def enforce_consent_and_hipaa(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    collect_silent_under: str = privacy.IMPLIED_CONSENT_MODE,
) -> DataFrame:
    """Ingest with privacy rules, withholding requests without consent and auditing HIPAA tenants.

    Returns whether each valid tenant request had its events stored, and on what basis.
    Visitors with no consent response are tracked only for tenants whose default behaviour is
    ``collect_silent_under``. To withhold them all, pass a value no tenant uses, such as ``never``.
    """
    return _with_consent(
        Lake(spark, lake_dir), data_dir, "collect_requests", collect_silent_under
    )


def enforce_banner_consent(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    collect_silent_under: str = privacy.IMPLIED_CONSENT_MODE,
) -> DataFrame:
    """Enforce visitors' consent choices on requests from pages with a consent banner."""
    return _with_consent(
        Lake(spark, lake_dir), data_dir, "consent_requests", collect_silent_under
    )


def ingest_with_export_trigger(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    client_target: str | None = None,
    trigger_size: int = exports.TRIGGER_SIZE,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest, exporting the backlog whenever a request stores at least ``trigger_size`` events.

    Returns each stored request with its event count and the request that triggered its export.
    """
    lake = Lake(spark, lake_dir)
    registry = read_table(spark, data_dir, "domain_registry")
    lake.publish(*ingest.ingest(lake, _read_requests(spark, data_dir), registry))
    log = lake.read(stored.EVENTS_LOG).filter(isnotnull("request_id"))
    settings = ExportSettings(resolve_export_target(lake, CLIENT, client_target))
    export_on_triggers(lake, log, settings, resolve_run_time(now), trigger_size)
    exported = (
        log.filter(col("seq") == 0)
        .select("id", "request_id")
        .join(lake.read(stored.EXPORT_LEDGER), "id")
        .select(
            "request_id",
            parse_export_number(col("export_id")).alias("exported_by"),
            col("delivered_at").alias("processed_at"),
        )
    )
    requests = exports.request_sizes(log, trigger_size).drop("created_at")
    return requests.join(exported, "request_id", "left")


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request body into typed columns and list any unknown fields."""
    return envelopes.describe_envelopes(
        parse_requests(_read_requests(spark, data_dir))
    ).distinct()


def expand_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parsable request into an envelope and child events that inherit its context."""
    return _read_events(spark, data_dir).select(
        *("request_id", "seq", "batch_size", "event_type", "timestamp_text"),
        *("session_id", "visitor_id", "site_id", "url", "path"),
        *("referrer", "attribution", "browser", "page"),
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp, falling back to the batch timestamp, then the receive time."""
    source = col("time_source").alias("source")
    return _read_events(spark, data_dir).select("request_id", "seq", "event_ts", source)


def redact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact sensitive keys and truncate long strings in event data, at any nesting depth."""
    return envelopes.redact_event_data(
        deduplicate_requests(_read_requests(spark, data_dir))
    )


def resolve_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's client IP address behind proxies, replacing invalid addresses."""
    resolved = records.with_address(_read_requests(spark, data_dir))
    return resolved.select("request_id", "ip_address", "ip_version").distinct()


def attribute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's tenant by host, labelling lookups that return no tenant."""
    hosts = _read_requests(spark, data_dir).select("request_id", "host").distinct()
    registry = read_table(spark, data_dir, "domain_registry")
    attributed = attribution.attribute_to_tenant(
        hosts, registry, host_domain(col("host"))
    )
    return attributed.select("request_id", "domain", "outcome", "client_id")


def validate_requests(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Split requests into valid and invalid by the wire format rules, listing every violation."""
    lake = Lake(spark, lake_dir)
    lake.publish(
        *ingest.split_requests_by_validity(lake, _read_requests(spark, data_dir))
    )
    valid = lake.read(stored.CLEAN_REQUESTS).select(
        "request_id", lit("").alias("reasons")
    )
    results = valid.union(
        lake.read(stored.INVALID_REQUESTS).select("request_id", "reasons")
    )
    return results.select(
        "request_id", (col("reasons") == "").alias("valid"), "reasons"
    )


def validate_child_events(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Validate each child event independently and quarantine the invalid ones."""
    lake = Lake(spark, lake_dir)
    parsed = with_envelope(deduplicate_requests(_read_requests(spark, data_dir)))
    results = materialize(validation.validate_children(parsed))
    lake.publish(lake.upsert(stored.INVALID_CHILDREN, results.filter(~col("valid"))))
    return results.select("request_id", "seq", "valid", "reason", "event_type")


def storage_width_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that pass wire format validation but exceed a column width in the log."""
    return validation.column_width_violations(
        parse_requests(_read_requests(spark, data_dir))
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of accepted requests and of each rejection reason."""
    return validation.daily_validation_summary(
        parse_requests(_read_requests(spark, data_dir))
    )


def ingested_events(lake: Lake) -> DataFrame:
    """Return the log rows ingested from requests, with their redacted ``event_data``."""
    log = lake.read(stored.EVENTS_LOG).filter(isnotnull("request_id"))
    return log.select(
        *("request_id", "seq", "event_id", "batch_id", "event_type"),
        *("session_id", "visitor_id", "site_id", "event_ts", "url", "path"),
        *("user_agent", "ip_address", "client_id", "created_at"),
        extract_object_member(col("raw_event_data"), "eventData").alias("event_data"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collect_requests")


def _read_requests_and_tenancy(
    spark: SparkSession, data_dir: str, requests: str = "collect_requests"
) -> list[DataFrame]:
    tables = (requests, "domain_registry", "tenant_configs")
    return [read_table(spark, data_dir, table) for table in tables]


def _with_consent(
    lake: Lake, data_dir: str, requests: str, collect_silent_under: str
) -> DataFrame:
    inputs = _read_requests_and_tenancy(lake.spark, data_dir, requests)
    lake.publish(*ingest.ingest_with_consent(lake, *inputs, collect_silent_under))
    return lake.read(stored.CONSENT_DECISIONS).select(
        "request_id",
        "client_id",
        "events",
        "decision",
        "basis",
        col("hipaa").alias("audited"),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.explode_events(
        with_envelope(deduplicate_requests(_read_requests(spark, data_dir)))
    )
