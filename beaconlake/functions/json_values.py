"""Strictly typed accessors for JSON values stored as variants.

Spark's casts coerce ``"12"`` to 12 and ``true`` to ``"true"``. Browsers often send members with the
wrong type, so these accessors return null unless the value has the expected JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    exists,
    get,
    is_variant_null,
    least,
    length,
    lit,
    octet_length,
    parse_json,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from beaconlake.functions.numbers import null_as_false

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# Spark traverses variants recursively, so about 900 nesting levels can overflow an executor's
# stack. Its parser also rejects numbers of 1,000 digits and keys of 50,000 characters.
VARIANT_DEPTH = 300
VARIANT_DIGITS = 320
VARIANT_KEY_LENGTH = 20_000

# Patterns for numbers that a variant may round or reformat, and for UTF-16 surrogate escapes.
_UNUSUAL_NUMBER = r"[:,\[]\s*+-?+(?:[0-9.]{21}|[0-9.]++[eE]|[0-9]{8,}+\.0|0\.0000)"
_SURROGATE = r"\\u[dD][89a-fA-F]"
_OVERSIZED_STRING = rf'(?:[^"\\]|\\.){{{VARIANT_KEY_LENGTH},}}+'


def variant_struct_type(names: Iterable[str]) -> StructType:
    """Build a schema that reads the members ``names`` of a JSON object as variants."""
    return StructType([StructField(name, VariantType()) for name in names])


def is_present(value: Column) -> Column:
    """Return whether a member exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_string(value: Column) -> Column:
    """Return whether ``value`` is a JSON string, the only JSON type that casts to binary.

    ``schema_of_variant`` is slower, and overflows the stack on very deeply nested values.
    """
    return value.try_cast("binary").isNotNull()


def is_object(value: Column) -> Column:
    """Return whether ``value`` is a JSON object."""
    return value.try_cast(variant_struct_type([])).isNotNull()


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return _number_or_boolean_text(value).try_cast("double")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(
        _number_or_boolean_text(value).isin("true", "false"), value.try_cast("boolean")
    )


def as_list(value: Column) -> Column:
    """Return the entries of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def as_json(value: Column) -> Column:
    """Serialize a value of any type to compact JSON; return null if it is missing or JSON null."""
    return when(is_present(value), to_json(value))


def is_within_depth(text: Column, max_depth: int) -> Column:
    """Return whether the brackets in JSON text, valid or not, nest at most ``max_depth`` deep."""
    without_open_brackets = replace(replace(text, lit("{")), lit("["))
    has_few_brackets = (
        octet_length(text) - octet_length(without_open_brackets) <= max_depth
    )
    brackets = split(regexp_replace(text, rf'{STRING_TOKEN}?|[^"\[\]{{}}]++', ""), "")

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = when(depth > max_depth, 0).when(bracket.isin("{", "["), 1).otherwise(-1)
        return depth + delta

    return has_few_brackets | (aggregate(brackets, lit(0), update_depth) <= max_depth)


def exceeds_variant_limits(text: Column) -> Column:
    """Flag all JSON text that cannot round-trip through a variant, with some false positives."""
    return (
        _has_oversized_string(text)
        | (text.contains("\\u") & text.rlike(_SURROGATE))
        | text.rlike(_UNUSUAL_NUMBER)
        | ~is_within_depth(text, VARIANT_DEPTH)
    )


def outline(valid_json: Column) -> Column:
    """Truncate JSON text to fit in a variant, for inspecting types and shallow values.

    Only content that exceeds the variant limits changes: objects and arrays deeper than
    ``VARIANT_DEPTH`` are emptied, oversized keys become empty strings, and numbers lose the digits
    that a double cannot represent.
    """
    long_key = rf'("){_OVERSIZED_STRING}(")(?=\s*+:)'
    long_number = f"([0-9]{{{VARIANT_DIGITS}}})[0-9]++"
    pattern = f"{long_key}|({STRING_TOKEN})|{long_number}"
    truncated_json = regexp_replace(_truncate_nesting(valid_json), pattern, "$1$2$3$4")
    could_be_long = octet_length(valid_json) > 3 * VARIANT_DIGITS
    too_long = could_be_long & (
        valid_json.rlike(long_number) | _has_oversized_string(valid_json)
    )
    could_be_deep = octet_length(valid_json) > 2 * VARIANT_DEPTH
    within_limits = ~could_be_deep | (
        is_within_depth(valid_json, VARIANT_DEPTH) & ~too_long
    )
    return when(within_limits, valid_json).otherwise(truncated_json)


def extract_object_member(compact_json: Column, name: str) -> Column:
    """Extract the exact JSON text of a top-level member whose value is an object or null."""

    def is_member_bracket(depth: Column, token: Column, positions: Column) -> Column:
        is_member_start = token.endswith(f',"{name}":{{') | (token == f'"{name}":{{')
        return (depth == 1) & (is_member_start | (size(positions) == 1))

    raw_json = _apply_to_bracket_positions(
        compact_json,
        is_member_bracket,
        lambda pos: _substring_between(compact_json, get(pos, 0), get(pos, 1)),
    )
    parsed = try_variant_get(
        parse_json(keep_fractions(compact_json)), f"$.{name}", "variant"
    )
    # ``as_json`` would parse three times: subexpression elimination does not apply within a branch.
    reserialized_json = get(array_remove(array(to_json(parsed)), "null"), 0)
    return when(exceeds_variant_limits(compact_json), raw_json).otherwise(
        reserialized_json
    )


def keep_fractions(text: Column) -> Column:
    """Rewrite ``20.0`` as ``20.0e0`` in JSON text so a variant does not normalize it to ``20``."""
    zero_fraction = r"\.0++(?=\s*+(?:[,}\]]|\z))"
    prefix = rf'(?:{STRING_TOKEN}|[^".]++|(?!{zero_fraction})\.)*+'
    rewritten = regexp_replace(text, rf"\G({prefix}{zero_fraction})", "$1e0")
    return when(text.rlike(zero_fraction), rewritten).otherwise(text)


def escaped_size(compact_json: Column) -> Column:
    """Return the byte size of compact JSON when ASCII-escaped, with a space after each separator.

    Each non-ASCII character counts as one six-byte escape, or two above U+FFFF.
    """
    separator_count = length(
        regexp_replace(compact_json, rf'{STRING_TOKEN}|[^",:]++', "")
    )
    escaped_count = length(regexp_replace(compact_json, "[ -~]++", ""))
    surrogate_pair_count = regexp_count(compact_json, lit(r"[\x{10000}-\x{10FFFF}]"))
    return (
        length(compact_json)
        + separator_count
        + 5 * escaped_count
        + 6 * surrogate_pair_count
    )


def contains(value: Column, pattern: Any) -> Column:
    """Return whether ``value`` contains ``pattern``, a parsed JSON document.

    An object contains a pattern object if it has all of its keys, with values that contain the
    pattern's. An array contains a pattern array if each pattern entry is contained in some entry.
    Scalars must be equal in type and value.
    """
    if isinstance(pattern, dict):
        members = value.try_cast(variant_struct_type(pattern))
        conditions = [
            contains(members.getField(key), expected)
            for key, expected in pattern.items()
        ]
        return reduce(and_, conditions) if conditions else members.isNotNull()
    if isinstance(pattern, list):
        entries = as_list(value)
        conditions = list(map(partial(_any_entry_contains, entries), pattern))
        return reduce(and_, conditions) if conditions else entries.isNotNull()
    if pattern is None:
        return is_variant_null(value)
    if isinstance(pattern, bool):
        return as_boolean(value).eqNullSafe(pattern)
    if isinstance(pattern, str):
        return as_string(value).eqNullSafe(pattern)
    return _equals_number(value, pattern)


def _has_oversized_string(text: Column) -> Column:
    return (octet_length(text) > VARIANT_KEY_LENGTH) & text.rlike(
        rf'"(?<!\\"){_OVERSIZED_STRING}'
    )


def _truncate_nesting(text: Column) -> Column:
    """Empty the objects and arrays in ``text`` that are nested deeper than ``VARIANT_DEPTH``."""

    def join_retained_segments(positions: Column) -> Column:
        boundaries = concat(array(lit(1)), positions, array(length(text)))

        def extract_segment(start: Column, index: Column) -> Column:
            return when(
                index % 2 == 0,
                _substring_between(text, start, get(boundaries, index + 1)),
            )

        return array_join(transform(boundaries, extract_segment), "")

    return _apply_to_bracket_positions(
        text, lambda depth, *_: depth == VARIANT_DEPTH, join_retained_segments
    )


def _apply_to_bracket_positions(
    text: Column, predicate: Callable[..., Column], finish: Callable[[Column], Column]
) -> Column:
    """Apply ``finish`` to the positions of the brackets in valid JSON that satisfy ``predicate``.

    ``predicate`` receives the number of levels enclosing the bracket, the text after the previous
    bracket up to and including this one, and the positions matched so far.
    """

    def make_state(depth: Column, offset: Column, positions: Column) -> Column:
        return struct(
            depth.alias("depth"), offset.alias("read"), positions.alias("found")
        )

    def update_state(acc: Column, token: Column) -> Column:
        is_opening = right(token, lit(1)).isin("{", "[")
        offset = acc["read"] + length(token)
        depth = acc["depth"] + when(is_opening, 1).otherwise(-1)
        positions = acc["found"]
        is_match = predicate(least(depth, acc["depth"]), token, positions)
        return make_state(
            depth,
            offset,
            when(is_match, array_append(positions, offset)).otherwise(positions),
        )

    token_pattern = lit(rf'(?:{STRING_TOKEN}|[^"\[\]{{}}]++)*+[\[\]{{}}]?')
    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    tokens = regexp_extract_all(text, token_pattern, 0)
    return aggregate(
        tokens, initial_state, update_state, lambda acc: finish(acc["found"])
    )


def _substring_between(text: Column, first_pos: Column, last_pos: Column) -> Column:
    return substring(text, first_pos, last_pos - first_pos + 1)


def _number_or_boolean_text(value: Column) -> Column:
    """Return the JSON text of a number or boolean, or null for any other type."""
    is_number_or_boolean = value.try_cast("boolean").isNotNull() & ~is_string(value)
    return when(is_number_or_boolean, value.try_cast("string"))


def _any_entry_contains(entries: Column, pattern: Any) -> Column:
    return null_as_false(exists(entries, lambda entry: contains(entry, pattern)))


def _equals_number(value: Column, number: float) -> Column:
    """Compare as doubles and as whole-number decimals, since doubles lose precision on long IDs."""
    integer_part = lit(str(number)).try_cast("decimal(38,0)")
    equals_as_double = as_number(value).eqNullSafe(float(number))
    return equals_as_double & value.try_cast("decimal(38,0)").eqNullSafe(integer_part)
