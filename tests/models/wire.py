"""Parsing, validation and redaction rules for a single collection request."""

from __future__ import annotations

import ipaddress
import json
import re
from datetime import datetime, timezone

# A key is sensitive if its lower-case form contains one of these words.
SENSITIVE_WORDS = (
    "pwd pass secret token key mail phone tel ssn social credit card cvv cvc billing"
)
WIRE_MAX_LENGTHS = {"eventType": 100, "sessionId": 200, "visitorId": 200, "siteId": 200}
WIRE_MAX_LENGTHS |= {"timestamp": 50, "url": 2000, "path": 1000}
COLUMN_WIDTHS = {
    "event_type": 50,
    "session_id": 100,
    "visitor_id": 100,
    "site_id": 100,
    "path": 500,
}
CONTEXT_FIELDS = {
    "session_id": "sessionId",
    "visitor_id": "visitorId",
    "site_id": "siteId",
}
CONTEXT_FIELDS |= {"url": "url", "path": "path"}


def parse_envelope(request: dict) -> dict | None:
    try:
        parsed = json.loads(request["body"] or "")
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_typed_field(event: object, name: str, expected_type: type = object):
    value = event.get(name) if isinstance(event, dict) else None
    return value if isinstance(value, expected_type) else None


def extract_events(envelope: dict | None) -> list:
    if envelope is None:
        return []
    children = get_typed_field(envelope, "events", list) or []
    return [envelope, *children] if envelope.get("eventType") == "batch" else [envelope]


def child_reason(child: object) -> str | None:
    if not isinstance(child, dict):
        return "not_object"
    errors = _get_validation_errors(
        child, ["eventType", "timestamp"], {"eventData": dict}
    )
    if not (get_typed_field(child, "eventType", str) or "").strip():
        errors.add("blank_type")
    precedence = [
        "missing_type",
        "wrong_type",
        "too_long",
        "blank_type",
        "data_too_large",
    ]
    return min(errors, key=precedence.index, default=None)


def get_rejection_reasons(request: dict) -> list[str]:
    envelope = parse_envelope(request)
    children = get_typed_field(envelope, "events", list) or []
    checks = {
        "too_large": too_large(request["content_length"]),
        "bad_content_type": not (request["content_type"] or "").startswith(
            "application/json"
        ),
        "bad_json": envelope is None,
        "bad_url": not re.match(
            r"https?://|\Z", get_typed_field(envelope, "url", str) or ""
        ),
        "too_many_events": len(children) > 100,
        "bad_child": any(map(child_reason, children)),
    }
    reasons = {reason for reason, failed in checks.items() if failed}
    if envelope is not None:
        reasons |= _get_validation_errors(
            envelope,
            WIRE_MAX_LENGTHS,
            {"eventData": dict, "batchMetadata": dict, "events": list},
        )
    return sorted(reasons)


def too_large(content_length: str | None) -> bool:
    return (
        bool(re.fullmatch("[0-9]+", content_length or ""))
        and int(content_length) > 2**20
    )


def find_column_overflows(envelope: dict) -> dict[str, int]:
    max_lengths = {
        column: len(envelope.get(name) or "") for column, name in CONTEXT_FIELDS.items()
    }
    events = [envelope, *(envelope.get("events") or [])]
    max_lengths["event_type"] = max(len(event["eventType"]) for event in events)
    return {
        column: max_lengths[column]
        for column, width in COLUMN_WIDTHS.items()
        if max_lengths[column] > width
    }


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"[\d-]{8,10}([T ]\d\d:?\d\d[\d:.]*(Z|[+-][\d:]{2,5})?)?", text or ""
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def ip_version(address: str | None) -> int | None:
    try:
        return None if "%" in (address or "") else ipaddress.ip_address(address).version
    except ValueError:
        return None


def is_sensitive(key: str) -> bool:
    return any(word in key.lower() for word in SENSITIVE_WORDS.split())


def redact(value: object, changes: list[str]) -> object:
    """Return a redacted copy of ``value``, recording each redaction or truncation in ``changes``."""

    def redact_field(key: str, item: object) -> object:
        if is_sensitive(key):
            changes.append("redacted")
            return "[REDACTED]"
        if isinstance(item, str) and item[100:]:
            changes.append("truncated")
            return f"{item:.100}..."
        return redact(item, changes)

    return (
        {k: redact_field(k, item) for k, item in value.items()}
        if isinstance(value, dict)
        else value
    )


def _get_validation_errors(
    event: dict, string_fields, container_types: dict[str, type]
) -> set[str]:
    field_types = dict.fromkeys(string_fields, str) | container_types
    checks = {
        "missing_type": event.get("eventType") is None,
        "wrong_type": any(
            get_typed_field(event, name, field_type) is not event.get(name)
            for name, field_type in field_types.items()
        ),
        "too_long": any(
            len(get_typed_field(event, name, str) or "") > WIRE_MAX_LENGTHS[name]
            for name in string_fields
        ),
        "data_too_large": len(json.dumps(get_typed_field(event, "eventData", dict)))
        > 10_000,
    }
    return {reason for reason, failed in checks.items() if failed}
