"""Build event log records."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    shiftleft,
    shiftrightunsigned,
    to_json,
    when,
)

from beaconlake.functions.addresses import (
    extract_client_ip,
    ip_version,
    valid_ip_or_fallback,
)
from beaconlake.functions.json_values import as_string
from beaconlake.functions.text import name_based_uuid
from beaconlake.functions.times import timestamp_literal
from beaconlake.operators.envelopes import (
    CONTEXT_MEMBERS,
    UNKNOWN,
    batch_size,
    event_json,
    exact_texts,
    explode_events,
    member_json,
    with_envelope,
)

# A log id is the request id followed by this many bits for the event's sequence number.
_SEQ_BITS = 7
# Above the serial ids of any bulk-loaded log, but still exact for readers that use doubles.
_FIRST_ID = 1 << 48

_OPTIONAL_COLUMNS = (
    "session_id",
    "visitor_id",
    "site_id",
    "url",
    "path",
    "user_agent",
    "ip_address",
    "processed_at",
    "client_id",
    "batch_id",
    "request_id",
    "seq",
)


def with_address(requests: DataFrame) -> DataFrame:
    """Add the sender's ``ip_address`` and ``ip_version`` (null for the fallback address)."""
    return requests.withColumns(_address_columns())


def event_records(valid_requests: DataFrame) -> DataFrame:
    """Build log records from valid requests that already have ``client_id`` and ``ip_address``.

    The body is redacted before it is exploded, so a child event's data is identical in its own row
    and in its batch wrapper. All ids derive from ``request_id``, so reruns are deterministic.
    """
    requests = with_envelope(valid_requests, redact=True).withColumns(
        _request_columns()
    )
    return explode_events(requests).select(*_log_columns())


def with_log_defaults(df: DataFrame, now: datetime) -> DataFrame:
    """Add missing log columns with default values for a bulk load. Existing columns are unchanged.

    Only ``id``, ``event_type`` and ``raw_event_data`` have no default.
    """
    defaults = {
        "event_id": name_based_uuid(lit("row"), col("id")),
        "event_ts": timestamp_literal(now),
        "created_at": timestamp_literal(now),
        "export_status": lit("pending"),
        **dict.fromkeys(_OPTIONAL_COLUMNS, lit(None)),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing)


@cache
def _address_columns() -> dict[str, Column]:
    client_ip = extract_client_ip(col("x_forwarded_for"), col("peer_ip"))
    return {
        "ip_address": valid_ip_or_fallback(client_ip),
        "ip_version": ip_version(client_ip),
    }


@cache
def _request_columns() -> dict[str, Column]:
    """Return request-level columns. ``context`` is a JSON fragment that child events inherit."""
    context_json = _members_json({name: member_json(name) for name in CONTEXT_MEMBERS})
    return {
        "batch_id": name_based_uuid(col("request_id")),
        "context": when(batch_size() > 1, context_json),
    }


@cache
def _log_columns() -> list[Column]:
    envelope_json = coalesce(exact_texts(0)["text"], to_json("document"))
    payload = when(col("seq") == 0, envelope_json).otherwise(_child_payload())
    return [
        _log_id().alias("id"),
        name_based_uuid(col("request_id"), col("seq")).alias("event_id"),
        "event_type",
        "session_id",
        "visitor_id",
        "site_id",
        "event_ts",
        "url",
        "path",
        coalesce("user_agent", lit(UNKNOWN)).alias("user_agent"),
        "ip_address",
        payload.alias("raw_event_data"),
        col("received_at").alias("created_at"),
        lit(None).cast("timestamp").alias("processed_at"),
        "client_id",
        "batch_id",
        lit("pending").alias("export_status"),
        "request_id",
        "seq",
    ]


def _log_id() -> Column:
    """Build a log id, unique for request ids below 2^57. Higher bits rotate to avoid overflow."""
    high_bits = shiftrightunsigned("request_id", 64 - _SEQ_BITS)
    rotated = shiftleft("request_id", _SEQ_BITS).bitwiseOR(high_bits)
    return rotated.bitwiseXOR(col("seq") + _FIRST_ID)


def _child_payload() -> Column:
    """Build a standalone JSON envelope from a child event's fields and the shared ``context``."""
    was_trimmed = col("event_type") != as_string(col("event.eventType"))
    trimmed_type = to_json(col("event_type").cast("variant"))
    child_fields = {
        "eventType": when(was_trimmed, trimmed_type).otherwise(event_json("eventType")),
        "timestamp": coalesce(event_json("timestamp"), member_json("timestamp")),
        "eventData": event_json("eventData"),
    }
    return concat(lit("{"), "context", lit(","), _members_json(child_fields), lit("}"))


def _members_json(fields: dict[str, Column]) -> Column:
    """Build the body of a JSON object, without braces, from already serialized field values."""
    members = (
        concat(lit(f'"{name}":'), coalesce(value_json, lit("null")))
        for name, value_json in fields.items()
    )
    return concat_ws(",", *members)
