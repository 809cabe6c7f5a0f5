"""Reference implementations that compute the expected results of the collection plans."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from tempfile import TemporaryDirectory

from beaconlake.plans.common import equivalent_sql
from tests.models import wire
from tests.models.wire import (
    CONTEXT_FIELDS,
    parse_envelope,
    extract_events,
    get_typed_field,
)
from tests.tables import read_rows, run_sql, write_tables

PAGE_CONTEXT = ("attribution", "browser", "page")


def parse_envelopes(folder: str) -> Iterator[dict]:
    known_keys = {
        *wire.WIRE_MAX_LENGTHS,
        *PAGE_CONTEXT,
        "referrer",
        "events",
        "eventData",
        "batchMetadata",
    }
    columns = [
        "event_type",
        "session_id",
        "visitor_id",
        "site_id",
        "timestamp_text",
        "url",
        "path",
    ]
    for request, envelope in _read_requests(folder):
        children = get_typed_field(envelope, "events", list)
        yield {
            "request_id": request["request_id"],
            "readable": envelope is not None,
            **{
                column: get_typed_field(envelope, name, str)
                for column, name in zip(columns, wire.WIRE_MAX_LENGTHS)
            },
            "child_count": None if children is None else len(children),
            "unknown_keys": (
                None
                if envelope is None
                else ",".join(sorted(set(envelope) - known_keys))
            ),
        }


def expand_batches(folder: str) -> Iterator[dict]:
    for key, _, envelope, event in _iter_events(folder):
        event_type = get_typed_field(event, "eventType", str)
        site_id = get_typed_field(envelope, "siteId", str)
        yield {
            **key,
            "batch_size": len(extract_events(envelope)),
            "event_type": (
                event_type.strip() if event_type and key["seq"] else event_type
            ),
            "timestamp_text": _get_timestamp_text(envelope, event),
            **{
                column: get_typed_field(envelope, name, str)
                for column, name in CONTEXT_FIELDS.items()
            },
            "site_id": "unknown" if site_id is None else site_id,
            "referrer": get_typed_field(envelope, "referrer", str),
            **{name: _to_json(envelope.get(name)) for name in PAGE_CONTEXT},
        }


def parse_event_times(folder: str) -> Iterator[dict]:
    for key, request, envelope, event in _iter_events(folder):
        parsed_ts = wire.parse_timestamp(_get_timestamp_text(envelope, event))
        source = "batch" if get_typed_field(event, "timestamp", str) is None else "own"
        yield {
            **key,
            "event_ts": parsed_ts or request["received_at"],
            "source": source if parsed_ts else "received",
        }


def redact_payloads(folder: str) -> Iterator[dict]:
    for key, _, _, event in _iter_events(folder):
        changes = []
        yield {
            **key,
            "event_data": _to_json(
                wire.redact(get_typed_field(event, "eventData"), changes)
            ),
            "redacted_keys": changes.count("redacted"),
            "truncated_strings": changes.count("truncated"),
        }


def resolve_client_addresses(folder: str) -> Iterator[dict]:
    for request, _ in _read_requests(folder):
        forwarded_for = request["x_forwarded_for"]
        candidate = (
            forwarded_for.partition(",")[0].strip()
            if forwarded_for
            else request["peer_ip"]
        )
        version = wire.ip_version(candidate)
        address = candidate if version else "127.0.0.1"
        yield {
            "request_id": request["request_id"],
            "ip_address": address,
            "ip_version": version,
        }


def validate_requests(folder: str) -> Iterator[dict]:
    for request, _ in _read_requests(folder):
        reasons = ",".join(wire.get_rejection_reasons(request))
        yield {
            "request_id": request["request_id"],
            "valid": not reasons,
            "reasons": reasons,
        }


def validate_child_events(folder: str) -> Iterator[dict]:
    for request, envelope in _read_requests(folder):
        for seq, child in enumerate(get_typed_field(envelope, "events", list) or [], 1):
            reason = wire.child_reason(child)
            yield {
                "request_id": request["request_id"],
                "seq": seq,
                "valid": not reason,
                "reason": reason,
                "event_type": None if reason else child["eventType"].strip(),
            }


def storage_width_rejects(folder: str) -> Iterator[dict]:
    for request, envelope in _read_requests(folder):
        for column, max_length in (
            {}
            if wire.get_rejection_reasons(request)
            else wire.find_column_overflows(envelope)
        ).items():
            yield {
                "request_id": request["request_id"],
                "column_name": column,
                "longest": max_length,
                "events_affected": len(extract_events(envelope)),
            }


def validation_summary(folder: str) -> Iterator[dict]:
    hosts_by_day_reason = defaultdict(list)
    daily_totals = Counter()
    for request, _ in _read_requests(folder):
        day = request["received_at"].date()
        daily_totals[day] += 1
        for reason in wire.get_rejection_reasons(request) or ["valid"]:
            hosts_by_day_reason[day, reason].append(request["host"])
    for (day, reason), hosts in hosts_by_day_reason.items():
        yield {
            "day": day,
            "reason": reason,
            "requests": len(hosts),
            "hosts": len(set(hosts) - {None}),
            "percent": 100 * len(hosts) / daily_totals[day],
        }


def ingest_events(folder: str) -> Iterator[dict]:
    """Yield the expected stored events, omitting generated IDs because their values are arbitrary."""
    clients = _index_by(
        "request_id", run_sql(folder, equivalent_sql()["attribute_requests"])
    )
    addresses = _index_by("request_id", resolve_client_addresses(folder))
    accepted_requests = {
        request["request_id"]: request
        for request, envelope in _read_requests(folder)
        if not wire.get_rejection_reasons(request)
        and not wire.find_column_overflows(envelope)
    }
    stages = expand_batches(folder), parse_event_times(folder), redact_payloads(folder)
    for expanded, timestamped, redacted in zip(*stages):
        if request := accepted_requests.get(expanded["request_id"]):
            yield {
                **_select_fields(
                    expanded, "request_id seq event_type session_id visitor_id site_id"
                ),
                "event_ts": timestamped["event_ts"],
                **_select_fields(expanded, "url path"),
                "user_agent": (
                    "unknown"
                    if request["user_agent"] is None
                    else request["user_agent"]
                ),
                "ip_address": addresses[request["request_id"]]["ip_address"],
                "client_id": clients[request["request_id"]]["client_id"],
                "created_at": request["received_at"],
                "event_data": redacted["event_data"],
            }


def ingest_valid_children(folder: str) -> list[dict]:
    requests = []
    for request, envelope in _read_requests(folder):
        if wire.get_rejection_reasons(request) == ["bad_child"]:
            valid_children = [
                child for child in envelope["events"] if not wire.child_reason(child)
            ]
            request["body"] = json.dumps({**envelope, "events": valid_children})
        requests.append(request)
    tables = {
        "collect_requests": requests,
        "domain_registry": read_rows(folder, "domain_registry"),
    }
    with TemporaryDirectory() as tmp_dir:
        return list(ingest_events(write_tables(Path(tmp_dir), **tables)))


def ingest_authorized_private(folder: str) -> Iterator[dict]:
    tenants = _index_by("client_id", read_rows(folder, "tenant_configs"))
    tenants_by_domain = {
        entry["domain"]: tenants.get(entry["client_id"])
        for entry in read_rows(folder, "domain_registry")
        if entry["http_status"] == 200
    }
    for event in ingest_events(folder):
        if tenant := tenants_by_domain.get(event["site_id"]):
            ip_config = tenant["ip_collection"] or {}
            address = event["ip_address"]
            ip_handling = "clear"
            if ip_config.get("enabled") is False:
                ip_handling, address = "dropped", None
            elif tenant["privacy_level"] == "gdpr" or ip_config.get("hash_required"):
                salted_address = (ip_config.get("salt") or "") + address
                ip_handling = "hashed"
                address = hashlib.sha256(salted_address.encode()).hexdigest()
            yield {
                **_select_fields(event, "request_id seq event_type site_id"),
                "client_id": tenant["client_id"],
                "ip_handling": ip_handling,
                "ip_address": address,
            }


def ingest_with_export_trigger(folder: str) -> Iterator[dict]:
    events = ingest_events(folder)
    event_counts = Counter(
        (row["created_at"], row["request_id"], row["client_id"]) for row in events
    )
    next_export = {"exported_by": None, "processed_at": None}
    for (received_at, request_id, client_id), event_count in sorted(
        event_counts.items(), reverse=True
    ):
        if event_count >= 5:
            next_export = {"exported_by": request_id, "processed_at": received_at}
        yield {
            "request_id": request_id,
            "client_id": client_id,
            "events_processed": event_count,
            "starts_export": event_count >= 5,
            **next_export,
        }


def _read_requests(folder: str) -> list[tuple[dict, dict | None]]:
    unique_requests = _index_by(
        "request_id", read_rows(folder, "collect_requests")
    ).values()
    return [(request, parse_envelope(request)) for request in unique_requests]


def _iter_events(folder: str) -> Iterator[tuple]:
    for request, envelope in _read_requests(folder):
        for seq, event in enumerate(extract_events(envelope)):
            yield {
                "request_id": request["request_id"],
                "seq": seq,
            }, request, envelope, event


def _get_timestamp_text(envelope: dict, event: object) -> str | None:
    event_timestamp = get_typed_field(event, "timestamp", str)
    return (
        get_typed_field(envelope, "timestamp", str)
        if event_timestamp is None
        else event_timestamp
    )


def _to_json(value: object) -> str | None:
    return None if value is None else json.dumps(value)


def _index_by(key: str, rows) -> dict:
    return {row[key]: row for row in rows}


def _select_fields(row: dict, field_names: str) -> dict:
    return {name: row[name] for name in field_names.split()}
