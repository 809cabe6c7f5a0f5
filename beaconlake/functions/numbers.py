"""Ratios and aggregates that handle nulls, zero denominators and small samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count, lit, stddev_samp, try_divide, when


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def sample_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation: 0 for a single value and null for no values."""
    return when(count(value) == 1, 0.0).otherwise(stddev_samp(value))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))
