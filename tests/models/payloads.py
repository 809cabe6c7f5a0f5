"""Reference implementations of the plans that traverse entire JSON payloads."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from beaconlake.plans.analytics import DEFAULT_PATTERNS
from tests.models.wire import is_sensitive, get_typed_field
from tests.tables import read_rows


def json_type(value: object) -> str:
    types_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
    }
    return (
        "null"
        if value is None
        else types_by_first_char.get(json.dumps(value)[0], "number")
    )


def contains(value: object, pattern: object) -> bool:
    if json_type(value) != json_type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and contains(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    if isinstance(pattern, list):
        return all(
            any(contains(element, subpattern) for element in value)
            for subpattern in pattern
        )
    return value == pattern


def payload_containment_search(
    folder: str, patterns: dict = DEFAULT_PATTERNS
) -> Iterator[dict]:
    for row, payload in _read_payloads(folder):
        for name, pattern in patterns.items():
            if contains(payload, pattern):
                yield {
                    "pattern": name,
                    **{c: row[c] for c in ("id", "client_id", "event_type")},
                }


def payload_schema_profile(folder: str) -> Iterator[dict]:
    def iter_field_types(data: dict, path: tuple = ()) -> Iterator[tuple[str, str]]:
        for key, value in data.items():
            yield ".".join((*path, key)), json_type(value)
            if isinstance(value, dict):
                yield from iter_field_types(value, (*path, key))

    event_totals, field_counts = Counter(), Counter()
    for row, payload in _read_payloads(folder):
        if (data := get_typed_field(payload, "eventData", dict)) is not None:
            event_totals[row["event_type"]] += 1
            field_counts.update(
                {(row["event_type"], *field) for field in iter_field_types(data)}
            )
    type_counts = Counter(key[:2] for key in field_counts if key[2] != "null")
    for (event_type, key_path, type_name), event_count in field_counts.items():
        yield {
            "event_type": event_type,
            "key_path": key_path,
            "json_type": type_name,
            "events": event_count,
            "percent": 100 * event_count / event_totals[event_type],
            "mixed_types": type_counts[event_type, key_path] > 1,
        }


def scrub_stored_payloads(folder: str) -> Iterator[dict]:
    def redact_in_place(value: object) -> Iterator[str]:
        for element in value if isinstance(value, list) else ():
            yield from redact_in_place(element)
        for key in value if isinstance(value, dict) else ():
            if is_sensitive(key) and value[key] != "[REDACTED]":
                value[key] = "[REDACTED]"
                yield key
            yield from redact_in_place(value[key])

    for row, payload in _read_payloads(folder):
        events = [payload, *(get_typed_field(payload, "events", list) or [])]
        if leaked_keys := list(
            redact_in_place([get_typed_field(event, "eventData") for event in events])
        ):
            yield {
                "id": row["id"],
                "client_id": row["client_id"],
                "leaks": len(leaked_keys),
                "leaked_keys": ",".join(sorted(set(leaked_keys))),
                "raw_event_data": json.dumps(payload),
            }


def export_run_json(folder: str) -> Iterator[dict]:
    pending_rows = [
        row for row in read_rows(folder, "events_log") if row["processed_at"] is None
    ]
    pending_rows.sort(
        key=lambda row: (row["created_at"] is None, row["created_at"], row["id"])
    )
    batch = pending_rows[:10_000]
    timestamps = [row["created_at"] for row in batch if row["created_at"]] or [None]
    batch_metadata = {
        "event_count": len(batch),
        "range_start": timestamps[0],
        "range_end": timestamps[-1],
    }
    for target in ("client", "backup"):
        yield from (
            {"target": target, **export_record(row), **batch_metadata} for row in batch
        )


def export_record(row: dict) -> dict:
    def select_fields(field_names: str) -> dict:
        return {name: row.get(name) for name in field_names.split()}

    return {
        **select_fields("id event_id event_type session_id visitor_id site_id"),
        "timestamp": row["event_ts"].isoformat(),
        **select_fields("url path user_agent ip_address"),
        "created_at": row["created_at"] and row["created_at"].isoformat(),
        **select_fields("raw_event_data client_id"),
    }


def _read_payloads(folder: str) -> list[tuple[dict, object]]:
    return [
        (row, json.loads(row["raw_event_data"]))
        for row in read_rows(folder, "events_log")
    ]
