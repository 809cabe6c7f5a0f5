"""Statistics computed from monitoring run snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lower,
    try_divide,
    when,
)

from beaconlake.functions.numbers import sample_stddev
from beaconlake.functions.text import extract_first_group
from beaconlake.functions.times import seconds_between
from beaconlake.operators.ordering import with_window_columns

MINUTES_PER_SNAPSHOT = 0.5

# Maps a container name substring to its service; the first match takes precedence.
SERVICE_KEYWORDS = {"fastapi": "api", "postgres": "database"}


def growth_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute event count deltas between a run's consecutive snapshots, skipping null counts."""
    valid_snapshots = snapshots.filter(isnotnull("total_events"))
    lagged = with_window_columns(
        valid_snapshots.select("snapshot_id", "monitor_id", "taken_at", "total_events"),
        ["monitor_id"],
        ["taken_at", "snapshot_id"],
        preceding={
            "earlier_count": col("total_events"),
            "earlier_time": col("taken_at"),
        },
    )
    delta = col("total_events") - col("earlier_count")
    elapsed = seconds_between(col("earlier_time"), col("taken_at"))
    return lagged.select(
        "snapshot_id",
        "monitor_id",
        "total_events",
        delta.alias("delta"),
        elapsed.alias("elapsed_seconds"),
        try_divide(delta, elapsed).alias("events_per_second"),
    )


def run_analysis(snapshots: DataFrame) -> DataFrame:
    """Summarize API latency and the rate and variability of log growth for each run."""
    latency = col("api_health.response_time_ms")
    latency_stats = snapshots.groupBy("monitor_id").agg(
        count("*").alias("snapshots"),
        avg(latency).alias("avg_ms"),
        F.min(latency).alias("min_ms"),
        F.max(latency).alias("max_ms"),
        sample_stddev(latency).alias("stdev_ms"),
    )
    events_per_minute = F.sum("delta") / (count("*") * MINUTES_PER_SNAPSHOT)
    growth_stats = (
        growth_deltas(snapshots)
        .groupBy("monitor_id")
        .agg(
            F.sum("delta").alias("event_growth"),
            events_per_minute.alias("events_per_minute"),
            (events_per_minute / 60).alias("events_per_second"),
            sample_stddev(col("delta")).alias("rate_stdev"),
        )
    )
    return latency_stats.join(growth_stats, "monitor_id", "left")


def cpu_by_service(snapshots: DataFrame) -> DataFrame:
    """Compute the mean, max and standard deviation of parsable CPU readings per run and service."""
    container_name = lower("name")
    cpu = col("cpu")
    service = coalesce(
        *(
            when(container_name.contains(keyword), label)
            for keyword, label in SERVICE_KEYWORDS.items()
        )
    )
    parsed_cpu = extract_first_group(col("cpu_percent"), r"^(\d+(?:\.\d+)?)%*\z").cast(
        "double"
    )
    return (
        snapshots.select("monitor_id", inline("containers"))
        .select("monitor_id", service.alias("service"), parsed_cpu.alias("cpu"))
        .dropna(subset=["service", "cpu"])
        .groupBy("monitor_id", "service")
        .agg(
            count("*").alias("readings"),
            avg(cpu).alias("avg_cpu"),
            F.max(cpu).alias("max_cpu"),
            sample_stddev(cpu).alias("stdev_cpu"),
        )
    )
