"""Operational alerts computed from the event log and service logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lower,
    to_date,
    when,
    window,
)

from beaconlake.functions.numbers import null_as_false, percent
from beaconlake.functions.times import hours_between, timestamp_literal
from beaconlake.operators.attribution import lacks_tenant
from beaconlake.operators.batches import MIN_EFFICIENT_BATCH
from beaconlake.operators.service_logs import (
    CHILD_COUNT_PATTERN,
    INSERT_DONE,
    INSERT_FAILED,
    POOL_EXHAUSTED,
    extract_number,
    message_contains,
)

# An alert fires when its metric exceeds the threshold.
MAX_INSERT_FAILURE_PERCENT = 1
MAX_ATTRIBUTION_FAILURE_PERCENT = 0.1
MAX_EXPORT_LAG_HOURS = 1


def daily_alerts(log: DataFrame, service_logs: DataFrame, now: datetime) -> DataFrame:
    """Return each alert's value and firing status for every day with events or log messages."""
    unattributed_pct = percent(count_if(lacks_tenant(col("client_id"))), count("*"))
    lag_hours = hours_between(
        col("created_at"), coalesce("processed_at", timestamp_literal(now))
    )
    event_metrics = (
        log.filter(isnotnull("created_at"))
        .groupBy(to_date("created_at").alias("day"))
        .agg(
            unattributed_pct.alias("attribution_failures"),
            F.max(lag_hours).alias("export_lag"),
        )
    )
    failure_pct = percent(
        count_if(message_contains(INSERT_FAILED)), count_if(_is_insert_attempt())
    )
    service_metrics = service_logs.groupBy(to_date("logged_at").alias("day")).agg(
        failure_pct.alias("insert_failures"),
        count_if(lower("message").contains(POOL_EXHAUSTED)).alias("pool_exhaustion"),
        avg(extract_number(CHILD_COUNT_PATTERN)).alias("small_batches"),
    )
    value = col("value")
    rules = {
        "insert_failures": value > MAX_INSERT_FAILURE_PERCENT,
        "attribution_failures": value > MAX_ATTRIBUTION_FAILURE_PERCENT,
        "pool_exhaustion": value > 0,
        "export_lag": value > MAX_EXPORT_LAG_HOURS,
        "small_batches": value < MIN_EFFICIENT_BATCH,
    }
    is_firing = coalesce(
        *(when(col("alert") == name, rule) for name, rule in rules.items())
    )
    return (
        event_metrics.join(service_metrics, "day", "full")
        .fillna({"pool_exhaustion": 0})
        .unpivot("day", list(rules), "alert", "value")
        .withColumn("firing", null_as_false(is_firing))
    )


def sliding_insert_failures(service_logs: DataFrame) -> DataFrame:
    """Compute each collector's insert failure rate in one-hour windows sliding every 15 minutes.

    Supports streaming DataFrames.
    """
    failure_pct = percent(col("failures"), col("attempts"))
    return (
        service_logs.filter(_is_insert_attempt())
        .select(
            "collector", "logged_at", message_contains(INSERT_FAILED).alias("failed")
        )
        .groupBy("collector", window("logged_at", "1 hour", "15 minutes"))
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
        .select(
            "collector",
            col("window.start").alias("period_start"),
            "attempts",
            "failures",
            failure_pct.alias("failure_percent"),
            (failure_pct > MAX_INSERT_FAILURE_PERCENT).alias("firing"),
        )
    )


def _is_insert_attempt() -> Column:
    return message_contains(INSERT_FAILED) | message_contains(INSERT_DONE)
