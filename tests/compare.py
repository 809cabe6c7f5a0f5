"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of one column."""
    return sorted(
        (row[name] for row in collect_records(df.select(name))), key=_null_safe_sort_key
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    json_columns: Sequence[str] = (),
) -> None:
    """Assert that rows are equal, ignoring row order, float rounding and JSON formatting."""
    if isinstance(actual, DataFrame):
        actual = collect_records(actual)
    actual, expected = (
        _normalize_rows(rows, json_columns) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _normalize_rows(rows: Iterable[dict], json_columns: Sequence[str]) -> list[dict]:
    def normalize_value(name, value):
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def sort_key_ignoring_floats(row):
        return [
            _null_safe_sort_key(None if isinstance(value, float) else value)
            for value in row.values()
        ]

    normalized_rows = (
        {name: normalize_value(name, value) for name, value in row.items()}
        for row in rows
    )
    return sorted(normalized_rows, key=sort_key_ignoring_floats)


def _null_safe_sort_key(value) -> tuple:
    return (value is not None, value)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
