"""Search and schema profiling for the JSON payloads of stored events."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache, reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from beaconlake.functions.evaluation import with_pushdown_barrier
from beaconlake.functions.json_trees import member_types
from beaconlake.functions.json_values import (
    contains,
    exceeds_variant_limits,
    is_object,
    is_within_depth,
    variant_struct_type,
    outline,
)
from beaconlake.functions.numbers import percent
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.sources.files import materialize

# Inferring the schema of a much more deeply nested value overflows the JVM stack.
_MAX_SHAPE_DEPTH = 100


@cache
def parsed_payload() -> Column:
    """Parse the payload as a variant, falling back to its outline if it exceeds parser limits."""
    return try_parse_json(outline(col("raw_event_data")))


def event_data(*fields: str) -> Column:
    """Extract ``eventData`` as a struct of variant ``fields``, or one variant if none are given."""
    target_type = variant_struct_type(fields).simpleString() if fields else "variant"
    return try_variant_get(parsed_payload(), "$.eventData", target_type)


def search(log: DataFrame, patterns: Mapping[str, Any]) -> DataFrame:
    """Return one row per event and pattern contained in its payload.

    ``patterns`` maps each pattern name to a parsed JSON document.
    """
    prefilter = reduce(or_, map(_substring_prefilter, patterns.values()), lit(False))
    matches = [
        when(contains(col("payload"), pattern), name)
        for name, pattern in patterns.items()
    ]
    pattern_name = explode(array(*matches).cast("array<string>")).alias("pattern")
    return (
        log.filter(prefilter)
        .withColumn("payload", parsed_payload())
        .select(pattern_name, "id", "client_id", "event_type")
        .filter(isnotnull("pattern"))
    )


def schema_profile(log: DataFrame) -> DataFrame:
    """Profile the frequency of key paths and JSON types in ``eventData`` per event type.

    Events are first grouped by inferred schema, so only one example per schema is traversed.
    Payloads whose variant schema cannot be inferred are grouped by their raw text instead.
    """
    payload = col("raw_event_data")
    can_infer_schema = is_within_depth(
        payload, _MAX_SHAPE_DEPTH
    ) & ~exceeds_variant_limits(payload)
    inferred_schema = when(can_infer_schema, schema_of_variant("data"))
    schema_counts = materialize(
        log.withColumn("data", with_pushdown_barrier(event_data()))
        .filter(is_object(col("data")))
        .groupBy("event_type", coalesce(inferred_schema, payload).alias("shape"))
        .agg(count("*").alias("events"), any_value(payload).alias("example"))
        .drop("shape")
    )
    totals = schema_counts.groupBy("event_type").agg(F.sum("events").alias("total"))
    path_window = Window.partitionBy("event_type", "key_path")
    return (
        schema_counts.select(
            "event_type", "events", inline(member_types(col("example")))
        )
        .groupBy("event_type", "key_path", "json_type")
        .agg(F.sum("events").alias("events"))
        .join(broadcast_if_small(totals), "event_type")
        .withColumn("percent", percent(col("events"), col("total")))
        .withColumn(
            "mixed_types", count_if(col("json_type") != "null").over(path_window) > 1
        )
        .drop("total")
    )


def _substring_prefilter(pattern: Any) -> Column:
    """Build a cheap substring filter that avoids parsing most payloads.

    Payloads containing a backslash always pass, since escape sequences can encode any string.
    """
    payload = col("raw_event_data")
    conditions = [
        payload.contains(f'"{string}"') for string in _iter_pattern_strings(pattern)
    ]
    return reduce(and_, conditions, lit(True)) | payload.contains("\\")


def _iter_pattern_strings(pattern: Any) -> Iterator[str]:
    """Yield a pattern's string values and keys, innermost first, as those are most selective."""
    if isinstance(pattern, str):
        yield pattern
    elif isinstance(pattern, dict):
        yield from _iter_pattern_strings([*pattern.values(), *pattern])
    elif isinstance(pattern, list):
        for entry in pattern:
            yield from _iter_pattern_strings(entry)
