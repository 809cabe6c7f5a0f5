"""Operational metrics for the event log: volume, per-client activity and ingest latency.

Counts include batch wrappers and duplicate event ids. Time windows are based on ingest time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    min_by,
    row_number,
    sqrt,
    struct,
    timestamp_diff,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from beaconlake.functions.numbers import percent
from beaconlake.functions.times import floor_time, timestamp_literal, seconds_between
from beaconlake.operators.attribution import lacks_tenant
from beaconlake.operators.periods import stored_after, stored_since

HOUR = timedelta(hours=1)
DAY = timedelta(hours=24)


def event_count(log: DataFrame) -> DataFrame:
    """Count all stored events."""
    return log.agg(count("*").alias("total_events"))


def event_growth(log: DataFrame, now: datetime) -> DataFrame:
    """Count all stored events and those ingested in the last 24 hours."""
    is_recent = col("created_at") > timestamp_literal(now - DAY)
    return log.agg(
        count("*").alias("total_events"), count_if(is_recent).alias("last_24h")
    )


def latest_events(log: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently ingested events, ranked newest first."""
    newest_first = [desc("created_at"), desc("id")]
    position = row_number().over(Window.orderBy(*newest_first)).alias("position")
    return (
        log.filter(isnotnull("created_at"))
        .orderBy(*newest_first)
        .limit(limit)
        .select("id", position, "event_type", "site_id", "created_at", "session_id")
    )


def hourly_counts(log: DataFrame) -> DataFrame:
    """Count events per client and ingest hour. Supports streaming DataFrames."""
    return (
        log.filter(isnotnull("created_at"))
        .groupBy("client_id", floor_time(col("created_at"), 3600).alias("hour"))
        .agg(count("*").alias("events"))
    )


def last_hour_by_client(log: DataFrame, now: datetime) -> DataFrame:
    """Return each client's event count and first and last ingest times for the past hour."""
    return (
        stored_after(log, now - HOUR)
        .groupBy("client_id")
        .agg(
            count("*").alias("events"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
    )


def last_day_by_type(log: DataFrame, now: datetime) -> DataFrame:
    """Count events from the last 24 hours per client and event type."""
    return (
        stored_since(log, now - DAY)
        .groupBy("client_id", "event_type")
        .agg(count("*").alias("events"))
    )


def attribution_rate(log: DataFrame, now: datetime) -> DataFrame:
    """Return the past hour's percentages of events with any client id and with a real tenant."""
    total_count = count("*")
    attributed_count = count_if(~lacks_tenant(col("client_id")))
    return stored_after(log, now - HOUR).agg(
        total_count.alias("total_events"),
        percent(count("client_id"), total_count).alias("literal_percent"),
        percent(attributed_count, total_count).alias("effective_percent"),
    )


def daily_throughput(log: DataFrame) -> DataFrame:
    """Compute the daily mean, standard deviation and peak of events per minute.

    Each day spans its first to its last active minute. Empty minutes in between count as zero.
    They do not affect the sums, so no rows are generated for them.
    """
    per_minute = (
        log.filter(isnotnull("created_at"))
        .groupBy(floor_time(col("created_at"), 60).alias("minute"))
        .agg(count("*").alias("events"))
    )
    events_decimal = col("events").cast("decimal(18,0)")
    minutes = col("minutes")
    per_day = per_minute.groupBy(to_date("minute").alias("day")).agg(
        F.sum("events").alias("events"),
        (timestamp_diff("minute", F.min("minute"), F.max("minute")) + 1).alias(
            "minutes"
        ),
        F.sum(events_decimal * events_decimal).alias("squares"),
        F.max("events").alias("peak_events"),
        min_by("minute", struct(-col("events"), "minute")).alias("peak_minute"),
    )
    scaled_variance = (minutes * col("squares") - events_decimal * events_decimal).cast(
        "double"
    )
    variance = zeroifnull(try_divide(scaled_variance, minutes * (minutes - 1)))
    return per_day.select(
        "day",
        "events",
        "minutes",
        (col("events") / minutes).alias("events_per_minute"),
        (col("events") / minutes / 60).alias("events_per_second"),
        sqrt(variance).alias("stdev_per_minute"),
        "peak_events",
        "peak_minute",
    )


def ingest_delay_distribution(log: DataFrame) -> DataFrame:
    """Bucket each client's events by the delay between browser event time and ingest time."""
    delay = seconds_between(col("event_ts"), col("created_at"))
    band = (
        when(delay.isNull(), "unknown")
        .when(delay < 0, "future")
        .when(delay < 60, "minute")
        .when(delay < 3600, "hour")
        .when(delay < 86400, "day")
        .otherwise("older")
    )
    band_pct = percent(
        col("events"), F.sum("events").over(Window.partitionBy("client_id"))
    )
    return (
        log.groupBy("client_id", band.alias("band"))
        .agg(count("*").alias("events"), F.max(delay).alias("max_delay_seconds"))
        .select(
            "client_id",
            "band",
            "events",
            band_pct.alias("percent"),
            "max_delay_seconds",
        )
    )
