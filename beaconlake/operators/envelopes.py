"""Parse request bodies into envelopes and explode batches into events.

Column expressions are cached because rebuilding them would add a second to every micro-batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    posexplode,
    sort_array,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from beaconlake.functions.evaluation import with_pushdown_barrier
from beaconlake.functions.json_trees import with_exact_json
from beaconlake.functions.json_values import (
    as_json,
    as_string,
    keep_fractions,
    variant_struct_type,
    outline,
)
from beaconlake.functions.text import strip
from beaconlake.functions.times import parse_iso
from beaconlake.operators.sizing import repartition_if_small

# Wire format fields: those common to all events, and those specific to the envelope.
EVENT_MEMBERS = ("eventType", "timestamp", "eventData")
CONTEXT_MEMBERS = (
    "sessionId",
    "visitorId",
    "siteId",
    "url",
    "path",
    "referrer",
    "attribution",
    "browser",
    "page",
)
ENVELOPE_MEMBERS = (*EVENT_MEMBERS, *CONTEXT_MEMBERS, "events", "batchMetadata")

PARSED_COLUMNS = ("envelope", "children", "document", "exact")

BATCH_TYPE = "batch"
UNKNOWN = "unknown"


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests. Apply this where the rows are narrowest."""
    return df.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Apply :func:`with_envelope` to requests read from files, repartitioning small inputs."""
    return with_envelope(repartition_if_small(requests))


def with_envelope(requests: DataFrame, *, redact: bool = False) -> DataFrame:
    """Parse ``body``, optionally redacting its event data first, and add four columns.

    ``envelope`` holds the known fields as variants, or null unless the body is exactly one JSON
    object. ``children`` holds the elements of ``events`` if it is an array; non-object elements
    become null. ``document`` is the whole body as a variant.

    In the rare case that a body is too deeply nested or cannot be stored losslessly as a variant,
    these columns hold only its outline, which is sufficient for validation, and ``exact`` holds
    the lossless JSON strings used for size checks and storage.
    """
    requests = with_exact_json(requests, "body", redact=redact)
    for columns in _parsing_steps():
        requests = requests.withColumns(columns)
    return requests.drop("_sealed")


@cache
def member(name: str) -> Column:
    """Return an envelope field as a variant."""
    return col("envelope").getField(name)


@cache
def text_member(name: str) -> Column:
    """Return an envelope field if it is a JSON string, otherwise null."""
    return as_string(member(name))


def exact_texts(seq: Column | int) -> Column:
    """Return the lossless JSON strings for the envelope (``seq`` 0) or a child event.

    The result is null if the variants are already lossless.
    """
    return get("exact", seq)


@cache
def member_json(name: str) -> Column:
    """Return an envelope field as lossless JSON text, or null if it is missing or null."""
    return coalesce(exact_texts(0)["members"][name], as_json(member(name)))


@cache
def event_json(name: str) -> Column:
    """Return a field of an exploded event as JSON text, like :func:`member_json`."""
    return coalesce(
        exact_texts(col("seq"))["members"][name], as_json(col("event")[name])
    )


@cache
def batch_size() -> Column:
    """Count the events in an envelope: the envelope itself, plus its children if it is a batch."""
    return when(_is_batch(), array_size("children") + 1).otherwise(1)


def describe_envelopes(parsed_df: DataFrame) -> DataFrame:
    """Return each request's typed envelope fields and any keys not defined by the wire format."""
    is_readable = col("envelope").isNotNull()
    keys = coalesce(map_keys(exact_texts(0)["members"]), json_object_keys("body"))
    unknown_keys = array_except(keys, lit(list(ENVELOPE_MEMBERS)))
    return parsed_df.select(
        "request_id",
        is_readable.alias("readable"),
        text_member("eventType").alias("event_type"),
        text_member("sessionId").alias("session_id"),
        text_member("visitorId").alias("visitor_id"),
        text_member("siteId").alias("site_id"),
        text_member("timestamp").alias("timestamp_text"),
        text_member("url").alias("url"),
        text_member("path").alias("path"),
        array_size("children").alias("child_count"),
        when(is_readable, array_join(sort_array(unknown_keys), ",")).alias(
            "unknown_keys"
        ),
    )


def explode_events(parsed_df: DataFrame) -> DataFrame:
    """Explode parseable requests into one row per event: the envelope (``seq`` 0), then children.

    Type, timestamp and data come from the event itself; ``event`` holds them as variants. All
    context is inherited from the envelope. A missing timestamp falls back to the envelope's, and
    an unparseable one falls back to ``received_at``.
    """
    readable_df = parsed_df.filter(isnotnull("envelope")).withColumns(
        _context_columns()
    )
    events = readable_df.select("*", _posexplode_events())
    for columns in _event_steps():
        events = events.withColumns(columns)
    return events.drop("_batch_time", "_stated_at")


def redact_event_data(requests: DataFrame) -> DataFrame:
    """Return each event's redacted data, with counts of redacted keys and truncated strings."""
    change_counts = get("changes", "seq")
    return explode_events(with_envelope(requests, redact=True)).select(
        "request_id",
        "seq",
        event_json("eventData").alias("event_data"),
        zeroifnull(change_counts["redacted"]).alias("redacted_keys"),
        zeroifnull(change_counts["truncated"]).alias("truncated_strings"),
    )


@cache
def _is_batch() -> Column:
    return text_member("eventType").eqNullSafe(BATCH_TYPE) & col("children").isNotNull()


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    # Spark's parser ignores content after the first JSON value. Wrap the body in an array that
    # ends with the body's hash, so that trailing content causes a checksum mismatch.
    checksum = xxhash64("body")
    json_text = when(isnull("exact"), keep_fractions(col("body")))
    json_text = json_text.otherwise(outline(exact_texts(0)["text"]))
    wrapped_json = concat(lit("["), json_text, lit(","), checksum, lit("]"))
    checksum_matches = try_variant_get("_sealed", "$[1]", "bigint") == checksum
    fields = try_variant_get(
        "_sealed", "$[0]", variant_struct_type(ENVELOPE_MEMBERS).simpleString()
    )
    return [
        {"_sealed": with_pushdown_barrier(try_parse_json(wrapped_json))},
        {"envelope": with_pushdown_barrier(when(checksum_matches, fields))},
        {
            "children": member("events").try_cast(
                ArrayType(variant_struct_type(EVENT_MEMBERS))
            ),
            "document": try_variant_get("_sealed", "$[0]", "variant"),
        },
    ]


@cache
def _context_columns() -> dict[str, Column]:
    return {
        "batch_size": batch_size(),
        "_batch_time": text_member("timestamp"),
        "session_id": text_member("sessionId"),
        "visitor_id": text_member("visitorId"),
        "site_id": coalesce(text_member("siteId"), lit(UNKNOWN)),
        "url": text_member("url"),
        "path": text_member("path"),
        "referrer": text_member("referrer"),
        "attribution": member_json("attribution"),
        "browser": member_json("browser"),
        "page": member_json("page"),
    }


@cache
def _posexplode_events() -> Column:
    envelope_event = array(
        struct(*(member(name).alias(name) for name in EVENT_MEMBERS))
    )
    events = when(_is_batch(), concat(envelope_event, "children")).otherwise(
        envelope_event
    )
    return posexplode(events).alias("seq", "event")


@cache
def _event_steps() -> list[dict[str, Column]]:
    event_type = as_string(col("event.eventType"))
    event_timestamp = as_string(col("event.timestamp"))
    time_source = (
        when(isnull("_stated_at"), "received")
        .when(event_timestamp.isNotNull(), "own")
        .otherwise("batch")
    )
    return [
        {
            "event_type": when(col("seq") > 0, strip(event_type)).otherwise(event_type),
            "timestamp_text": coalesce(event_timestamp, "_batch_time"),
        },
        {"_stated_at": parse_iso(col("timestamp_text"))},
        {"event_ts": coalesce("_stated_at", "received_at"), "time_source": time_source},
    ]
