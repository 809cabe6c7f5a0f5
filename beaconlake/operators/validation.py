"""Validation rules for collection requests. All operate on the output of ``with_envelope``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    struct,
    to_date,
    to_json,
    transform,
    when,
)

from beaconlake.functions.evaluation import with_pushdown_barrier
from beaconlake.functions.json_values import (
    as_list,
    as_string,
    escaped_size,
    is_object,
    is_present,
    is_string,
    variant_struct_type,
)
from beaconlake.functions.numbers import percent
from beaconlake.functions.text import null_if_empty, starts_with_any, strip
from beaconlake.functions.web import (
    URL_SCHEMES,
    declared_too_large,
    is_json_content_type,
)
from beaconlake.operators.envelopes import (
    EVENT_MEMBERS,
    PARSED_COLUMNS,
    batch_size,
    exact_texts,
    member,
    deduplicate_requests,
    text_member,
)

# Wire format limits. Lengths are measured in code points.
MAX_FIELD_LENGTHS = {
    "eventType": 100,
    "sessionId": 200,
    "visitorId": 200,
    "siteId": 200,
    "timestamp": 50,
    "url": 2000,
    "path": 1000,
}
MAX_CHILDREN = 100
MAX_EVENT_DATA_BYTES = 10_000

# Log columns narrower than the wire format allows, mapped to (JSON field, column width).
STORAGE_WIDTHS = {
    "event_type": ("eventType", 50),
    "session_id": ("sessionId", 100),
    "visitor_id": ("visitorId", 100),
    "site_id": ("siteId", 100),
    "path": ("path", 500),
}

# Maximum factor by which JSON escaping can increase a body's size in bytes.
_MAX_ESCAPE_GROWTH = 6


def child_reason(child: Column, index: Column) -> Column:
    """Return the first rejection reason for the child event at ``index``, or null if valid."""
    string_fields = {name: child.getField(name) for name in ("eventType", "timestamp")}
    event_data = child.getField("eventData")
    return (
        when(child.isNull(), "not_object")
        .when(~is_present(string_fields["eventType"]), "missing_type")
        .when(_has_wrong_type(string_fields.values(), [event_data]), "wrong_type")
        .when(_too_long(string_fields), "too_long")
        .when(strip(string_fields["eventType"].cast("string")) == "", "blank_type")
        .when(_data_too_large(event_data, index + 1), "data_too_large")
    )


@cache
def wire_rules() -> Mapping[str, Column]:
    """Map each wire format rejection reason to the condition that triggers it."""
    string_fields = {name: member(name) for name in MAX_FIELD_LENGTHS}
    object_fields = [member("eventData"), member("batchMetadata")]
    events_not_a_list = is_present(member("events")) & isnull("children")
    return {
        "too_large": declared_too_large(col("content_length")),
        "bad_content_type": ~is_json_content_type(col("content_type")),
        "bad_json": isnull("envelope"),
        "missing_type": isnotnull("envelope") & ~is_present(member("eventType")),
        "wrong_type": _has_wrong_type(string_fields.values(), object_fields)
        | events_not_a_list,
        "too_long": _too_long(string_fields),
        "bad_url": ~starts_with_any(null_if_empty(text_member("url")), URL_SCHEMES),
        "too_many_events": array_size("children") > MAX_CHILDREN,
        "data_too_large": _data_too_large(member("eventData"), 0),
        "bad_child": exists(transform("children", child_reason), isnotnull),
    }


@cache
def storage_rules() -> Mapping[str, Column]:
    """Return the wire rules plus a check that every value fits its log column width."""
    too_wide = _any(
        _max_member_length(name) > width for name, width in STORAGE_WIDTHS.values()
    )
    return {**wire_rules(), "too_wide": too_wide}


def rejection_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the rejection reasons as a sorted, comma-separated string, empty if there are none."""
    return concat_ws(",", *(when(rules[reason], reason) for reason in sorted(rules)))


def rejected_requests(parsed: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the requests that violate any of ``rules``, with their ``reasons``."""
    validated = parsed.withColumn("reasons", rejection_reasons(rules))
    validated = validated.withColumn("reasons", with_pushdown_barrier(col("reasons")))
    return validated.filter(col("reasons") != "").drop(*PARSED_COLUMNS)


def validate_children(parsed: DataFrame) -> DataFrame:
    """Return one validation result per ``events`` entry, including its JSON if rejected."""
    is_valid = isnull("reason")
    return (
        parsed.select(
            "*", posexplode(as_list(member("events"))).alias("index", "entry")
        )
        .withColumn("child", col("entry").try_cast(variant_struct_type(EVENT_MEMBERS)))
        .withColumn("reason", child_reason(col("child"), col("index")))
        .select(
            "request_id",
            "received_at",
            "host",
            text_member("siteId").alias("site_id"),
            text_member("visitorId").alias("visitor_id"),
            (col("index") + 1).alias("seq"),
            is_valid.alias("valid"),
            "reason",
            when(is_valid, strip(as_string(col("child.eventType")))).alias(
                "event_type"
            ),
            when(~is_valid, _entry_json(col("entry"), col("index"))).alias("entry"),
        )
    )


def drop_invalid_children(parsed: DataFrame) -> DataFrame:
    """Return requests that fail only ``bad_child``, with invalid children removed from ``body``."""

    def serialize_if_valid(entry: Column, index: Column) -> Column:
        is_valid = child_reason(get("children", index), index).isNull()
        return when(is_valid, _entry_json(entry, index))

    valid_json = array_join(
        transform(as_list(member("events")), serialize_if_valid), ","
    )
    # The last duplicate JSON key takes precedence, so the appended array overrides the original.
    body_prefix = regexp_replace("body", r"\}\s*+\z", "")
    repaired_body = concat(body_prefix, lit(',"events":['), valid_json, lit("]}"))
    repairable = parsed.filter(rejection_reasons(wire_rules()) == "bad_child")
    return repairable.withColumn("body", repaired_body).drop(*PARSED_COLUMNS)


def column_width_violations(parsed: DataFrame) -> DataFrame:
    """Return one row per otherwise valid request and log column whose width it exceeds."""
    width_checks = [
        when(
            _max_member_length(name) > width,
            struct(
                lit(column).alias("column_name"),
                _max_member_length(name).alias("longest"),
            ),
        )
        for column, (name, width) in STORAGE_WIDTHS.items()
    ]
    violations = when(
        rejection_reasons(storage_rules()) == "too_wide", array(*width_checks)
    )
    return (
        parsed.select(
            "request_id", inline(violations), batch_size().alias("events_affected")
        )
        .filter(isnotnull("column_name"))
        .distinct()
    )


def daily_validation_summary(parsed: DataFrame) -> DataFrame:
    """Count requests and hosts per day and reason, reporting accepted requests as ``valid``."""
    reasons = coalesce(null_if_empty(col("reasons")), lit("valid"))
    validation_results = parsed.select(
        "request_id",
        "host",
        to_date("received_at").alias("day"),
        rejection_reasons(wire_rules()).alias("reasons"),
    )
    daily_total = F.sum("first_reasons").over(Window.partitionBy("day"))
    return (
        deduplicate_requests(validation_results)
        .select("day", "host", posexplode(split(reasons, ",")).alias("index", "reason"))
        .groupBy("day", "reason")
        .agg(
            count("*").alias("requests"),
            count_distinct("host").alias("hosts"),
            count_if(col("index") == 0).alias("first_reasons"),
        )
        .withColumn("percent", percent(col("requests"), daily_total))
        .drop("first_reasons")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _has_wrong_type(
    string_fields: Iterable[Column], object_fields: Iterable[Column]
) -> Column:
    has_non_string = _any(
        is_present(value) & ~is_string(value) for value in string_fields
    )
    return has_non_string | _any(
        is_present(value) & ~is_object(value) for value in object_fields
    )


def _too_long(fields: dict[str, Column]) -> Column:
    return _any(
        (_length(value) > MAX_FIELD_LENGTHS[name]) & is_string(value)
        for name, value in fields.items()
    )


def _length(value: Column) -> Column:
    """Return the length of a string, or the serialized JSON length of any other value."""
    return length(value.cast("string"))


def _data_too_large(event_data: Column, seq: Column | int) -> Column:
    may_exceed_limit = octet_length("body") > MAX_EVENT_DATA_BYTES // _MAX_ESCAPE_GROWTH
    size = coalesce(exact_texts(seq)["data_bytes"], escaped_size(to_json(event_data)))
    return when(may_exceed_limit & is_object(event_data), size > MAX_EVENT_DATA_BYTES)


def _entry_json(entry: Column, index: Column) -> Column:
    return coalesce(exact_texts(index + 1)["text"], to_json(entry))


@cache
def _max_member_length(name: str) -> Column:
    """Return the length of field ``name``; for ``eventType``, the maximum across all events."""
    top_level_length = _length(member(name))
    if name != "eventType":
        return top_level_length
    child_lengths = transform("children", lambda child: _length(child.getField(name)))
    return greatest(top_level_length, array_max(child_lengths))
