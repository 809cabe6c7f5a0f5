"""Completeness checks and efficiency metrics for batched requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    try_variant_get,
    when,
    zeroifnull,
)

from beaconlake.functions.numbers import percent
from beaconlake.operators.envelopes import BATCH_TYPE
from beaconlake.operators.payloads import parsed_payload

MIN_EFFICIENT_BATCH = 5


def check_batch_integrity(log: DataFrame) -> DataFrame:
    """Compare the row count of each ``batch_id`` with the count expected from its first wrapper."""
    is_wrapper = col("event_type") == BATCH_TYPE
    # Only the array length is needed, and casting to boolean avoids copying the elements.
    child_events = try_variant_get(parsed_payload(), "$.events", "array<boolean>")
    expected_count = when(is_wrapper, zeroifnull(array_size(child_events)) + 1)
    status = (
        when(isnull("announced") & (col("distinct_events") > 1), "no_wrapper")
        .when(col("distinct_events") < col("expected_rows"), "missing_rows")
        .when(col("stored_rows") > col("expected_rows"), "extra_rows")
        .otherwise("complete")
    )
    return (
        log.filter(isnotnull("batch_id"))
        .select(
            "batch_id",
            "event_id",
            when(is_wrapper, col("id")).alias("wrapper_id"),
            expected_count.alias("announced"),
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("event_id").alias("distinct_events"),
            min_by("announced", "wrapper_id").alias("announced"),
        )
        .withColumn("expected_rows", coalesce("announced", lit(1)).cast("bigint"))
        .withColumn("status", status)
        .drop("announced")
    )


def batch_efficiency(log: DataFrame) -> DataFrame:
    """Compute each client's batch sizes and the percentage of transactions saved by batching."""
    batch_size = col("size")
    event_count = F.sum("size")
    request_count = count("*")
    return (
        log.filter(isnotnull("batch_id"))
        .groupBy("client_id", "batch_id")
        .agg(count_distinct("event_id").alias("size"))
        .groupBy("client_id")
        .agg(
            request_count.alias("requests"),
            count_if(batch_size == 1).alias("single_requests"),
            event_count.alias("events"),
            (event_count / request_count).alias("avg_batch_size"),
            F.max(batch_size).alias("max_batch_size"),
            percent(event_count - request_count, event_count).alias("saved_percent"),
            (event_count < MIN_EFFICIENT_BATCH * request_count).alias("inefficient"),
        )
    )
