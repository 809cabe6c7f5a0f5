"""Helpers for avoiding repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a predicate pushdown barrier so downstream filters do not recompute it.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference in the filter, which multiplies the cost of JSON parsing. It does not push a filter
    below the generator that produces the filtered column.
    """
    return explode(array(value))
