"""Map each deterministic plan to a function computing its expected rows from an input directory."""

from functools import partial

from beaconlake.plans.common import equivalent_sql
from tests.models import collection, gateway, payloads
from tests.tables import run_sql

JSON_COLUMNS = ("event_data", "attribution", "browser", "page")

EXPECTED = {
    **{
        name: partial(run_sql, statement=statement)
        for name, statement in equivalent_sql().items()
    },
    "ingest_events": collection.ingest_events,
    "stream_ingest_events": collection.ingest_events,
    "ingest_valid_children": collection.ingest_valid_children,
    "ingest_authorized_private": collection.ingest_authorized_private,
    "ingest_with_export_trigger": collection.ingest_with_export_trigger,
    "parse_envelopes": collection.parse_envelopes,
    "expand_batches": collection.expand_batches,
    "parse_event_times": collection.parse_event_times,
    "redact_payloads": collection.redact_payloads,
    "resolve_client_addresses": collection.resolve_client_addresses,
    "validate_requests": collection.validate_requests,
    "validate_child_events": collection.validate_child_events,
    "storage_width_rejects": collection.storage_width_rejects,
    "validation_summary": collection.validation_summary,
    "rate_limit_admission": gateway.rate_limit_admission,
    "stream_rate_limit": gateway.stream_rate_limit,
    "gateway_decisions": gateway.gateway_decisions,
    "payload_containment_search": payloads.payload_containment_search,
    "payload_schema_profile": payloads.payload_schema_profile,
    "scrub_stored_payloads": payloads.scrub_stored_payloads,
    "export_run_json": payloads.export_run_json,
}
