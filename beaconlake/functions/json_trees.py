"""JSON traversal at any depth: lossless extraction, redaction, scrubbing and key listing.

Spark expressions cannot recurse, so these functions traverse documents in Python using Arrow UDFs.
A regex prefilter selects the documents that need a UDF; the rest stay in the JVM.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, instr, lit, substr, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from beaconlake.functions.evaluation import with_pushdown_barrier
from beaconlake.functions.json_text import dump, escape_surrogates, escaped_size, load
from beaconlake.functions.json_values import exceeds_variant_limits
from beaconlake.functions.numbers import null_as_false

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A key is sensitive if its lowercase form contains one of these words.
SENSITIVE_WORDS = (
    "pwd",
    "pass",
    "secret",
    "token",
    "key",
    "mail",
    "phone",
    "tel",
    "ssn",
    "social",
    "credit",
    "card",
    "cvv",
    "cvc",
    "billing",
)
REDACTED = "[REDACTED]"
MAX_STRING_LENGTH = 100
ELLIPSIS = "..."

_SENSITIVE = re.compile("|".join(SENSITIVE_WORDS))
_INITIALS = "".join(sorted({word[0] for word in SENSITIVE_WORDS}))
_WITH_SENSITIVE_WORD = rf'[^"]*?(?i:(?=[{_INITIALS}])(?:{_SENSITIVE.pattern}))'
_SENSITIVE_KEY = rf'"(?=[^"]*+"\s*+:){_WITH_SENSITIVE_WORD}'
_UNREDACTED_KEY = (
    rf'"(?=[^"]*+"\s*+:\s*+(?!"{re.escape(REDACTED)}")){_WITH_SENSITIVE_WORD}'
)
_LONG_STRING = rf'"[^"]{{{MAX_STRING_LENGTH + 1}}}'
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

_EXACT_JSON_SCHEMA = (
    "array<struct<text:string, members:map<string,string>, data_bytes:bigint>>"
)
_REDACTION_COUNTS_SCHEMA = "array<struct<redacted:int, truncated:int>>"


def with_exact_json(df: DataFrame, envelope: str, *, redact: bool = False) -> DataFrame:
    """Add an ``exact`` column, null unless variant parsing could alter the JSON in ``envelope``.

    When set, it has one struct for the envelope and one for each entry in ``events``, holding the
    JSON ``text``, the JSON of each of its ``members`` and the escaped size of its ``eventData``
    (``data_bytes``). The array is empty if such an envelope is not valid JSON.

    With ``redact``, event data is redacted first: sensitive values are replaced entirely and long
    strings are truncated, in nested objects but not in arrays. This also adds a nullable
    ``changes`` column with per-event counts of ``redacted`` and ``truncated`` values.
    """
    needs_python, udf_result = _build_python_fallback(envelope, redact)
    added_columns = ["exact", "changes"] if redact else ["exact"]
    # The barrier keeps the predicate from being pushed below a shuffle that distributes the work.
    flagged_df = df.withColumn("_walk", with_pushdown_barrier(needs_python))
    jvm_df = flagged_df.where(~col("_walk")).withColumns(
        dict.fromkeys(added_columns, lit(None))
    )
    python_df = (
        flagged_df.where("_walk")
        .withColumn("_walk", with_pushdown_barrier(udf_result))
        .withColumn(envelope, coalesce("_walk.redacted", envelope))
        .withColumns({name: col("_walk")[name] for name in added_columns})
    )
    return jvm_df.drop("_walk").union(python_df.drop("_walk"))


def may_leak(payload: Column) -> Column:
    """Flag every payload in which :func:`scrubbing` would find a leak, with some false positives."""
    return _may_match(_extract_event_data_text(payload), _UNREDACTED_KEY)


def scrubbing(payload: Column) -> Column:
    """Scrub a stored payload, returning ``struct<text, leaks, leaked_keys>`` or null if it is clean.

    Unlike redaction, this also searches arrays and does not truncate strings.
    """
    return _apply_json_udf(
        _scrub_payload, "text string, leaks int, leaked_keys string", payload
    )


def member_types(envelope: Column) -> Column:
    """Return the distinct ``struct<key_path, json_type>`` of ``eventData`` and its nested objects."""
    return _apply_json_udf(
        _collect_member_types,
        "array<struct<key_path:string, json_type:string>>",
        envelope,
    )


@cache
def _build_python_fallback(envelope: str, redact: bool) -> tuple[Column, Column]:
    """Return a predicate for envelopes that need Python and the UDF column that processes them."""
    text = col(envelope)
    needs_python = exceeds_variant_limits(text)
    if redact:
        needs_python |= _may_match(
            _extract_event_data_text(text), _LONG_STRING, _SENSITIVE_KEY
        )
    process = partial(_process_envelope, redact=redact)
    schema = f"redacted string, exact {_EXACT_JSON_SCHEMA}, changes {_REDACTION_COUNTS_SCHEMA}"
    return null_as_false(needs_python), _apply_arrow_udf(
        process, schema, text, exceeds_variant_limits(text)
    )


def _extract_event_data_text(envelope: Column) -> Column:
    """Return the envelope text from the first ``eventData`` key on, or all of it if it has escapes."""
    start = when(envelope.contains("\\"), 1).otherwise(instr(envelope, '"eventData"'))
    return substr(envelope, start)


def _may_match(text: Column, *patterns: str) -> Column:
    """Return whether ``text`` matches any of ``patterns`` or could evade them.

    Escape sequences can encode any key, and the Kelvin sign lowercases to an ASCII letter.
    """
    is_candidate = text.contains("\\") | text.contains("\N{KELVIN SIGN}")
    for pattern in patterns:
        is_candidate |= text.rlike(pattern)
    return is_candidate


def _apply_json_udf(
    func: Callable[[Any], Any], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to each parsed JSON document, preserving nulls."""
    return _apply_arrow_udf(
        lambda document: document and func(load(document)), return_type, text
    )


def _apply_arrow_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(values.to_pylist() for values in batch))), arrow_type
        )

    return arrow_udf(process_batch, return_type)(*columns)


def _process_envelope(
    text: str, exactly: bool, redact: bool
) -> tuple[str | None, list | None, list]:
    try:
        envelope = load(text)
    except ValueError:
        return None, [], []
    change_counts = (
        list(map(_redact_in_place, _get_event_data(envelope))) if redact else []
    )
    exact_json = list(map(_serialize_event, _get_events(envelope))) if exactly else None
    return (
        dump(envelope) if any(map(any, change_counts)) else None,
        exact_json,
        change_counts,
    )


def _serialize_event(event: Any) -> tuple[str, list[tuple], int]:
    members = event if isinstance(event, dict) else {}
    serialized = {
        escape_surrogates(key): None if item is None else dump(item)
        for key, item in members.items()
    }
    return dump(event), list(serialized.items()), escaped_size(members.get("eventData"))


def _get_events(envelope: Any) -> list[Any]:
    """Return the envelope followed by the entries in its ``events`` array."""
    children = envelope.get("events") if isinstance(envelope, dict) else None
    return [envelope, *children] if isinstance(children, list) else [envelope]


def _get_event_data(envelope: Any) -> list[Any]:
    """Return the ``eventData`` of the envelope and of each child event."""
    return [
        event.get("eventData") if isinstance(event, dict) else None
        for event in _get_events(envelope)
    ]


def _members(value: Any, through_lists: bool) -> Iterator[tuple[dict, str, bool]]:
    """Yield ``(object, key, is_sensitive)`` per member, without descending into sensitive members."""
    stack = [value]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            for key, item in node.items():
                is_sensitive = _SENSITIVE.search(key.lower()) is not None
                if not is_sensitive:
                    stack.append(item)
                yield node, key, is_sensitive
        elif through_lists and isinstance(node, list):
            stack.extend(node)


def _redact_in_place(event_data: Any) -> tuple[int, int]:
    redacted_count = truncated_count = 0
    for node, key, is_sensitive in _members(event_data, through_lists=False):
        if is_sensitive:
            node[key] = REDACTED
            redacted_count += 1
        elif isinstance(node[key], str) and len(node[key]) > MAX_STRING_LENGTH:
            node[key] = node[key][:MAX_STRING_LENGTH] + ELLIPSIS
            truncated_count += 1
    return redacted_count, truncated_count


def _scrub_payload(payload: Any) -> tuple[str, int, str] | None:
    leaked_keys = []
    for node, key, is_sensitive in _members(
        _get_event_data(payload), through_lists=True
    ):
        if is_sensitive and node[key] != REDACTED:
            node[key] = REDACTED
            leaked_keys.append(key)
    if not leaked_keys:
        return None
    return (
        dump(payload),
        len(leaked_keys),
        escape_surrogates(",".join(sorted(set(leaked_keys)))),
    )


def _collect_member_types(envelope: dict) -> list[tuple[str, str]]:
    path_types = set()
    stack = [("", envelope["eventData"])]
    while stack:
        prefix, node = stack.pop()
        for key, item in node.items():
            path_types.add(
                (escape_surrogates(prefix + key), _JSON_TYPES.get(type(item), "number"))
            )
            if isinstance(item, dict):
                stack.append((f"{prefix}{key}.", item))
    return sorted(path_types)
