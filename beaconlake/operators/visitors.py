"""Visitor audit trails, identity resolution and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    stack,
    struct,
    to_date,
    trunc,
    xxhash64,
)

from beaconlake.functions.numbers import null_as_false
from beaconlake.operators.components import connected_components
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.ordering import oldest_first, with_position
from beaconlake.sources.files import materialize

# Values that browsers send when they have no id.
PLACEHOLDER_IDS = ("", "undefined")

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8 %.
SKETCH_PRECISION = 14


def is_usable_id(value: Column) -> Column:
    """Return whether a visitor or session id is neither null nor a placeholder."""
    return null_as_false(~value.isin(*PLACEHOLDER_IDS))


def audit_trail(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return events across all clients for visitors with audit tickets, numbered by ingest order."""
    audited_visitors = (
        tickets.filter(col("kind") == "audit").select("visitor_id").distinct()
    )
    detail_columns = (
        "client_id",
        "site_id",
        "event_type",
        "created_at",
        "processed_at",
    )
    events = log.join(broadcast_if_small(audited_visitors), "visitor_id", "left_semi")
    audit_events = materialize(events.select("id", "visitor_id", *detail_columns))
    numbered = with_position(audit_events, ["visitor_id"], oldest_first())
    return numbered.select("id", "visitor_id", "position", *detail_columns)


def linked_groups(log: DataFrame) -> DataFrame:
    """Group each client's visitor ids into connected components linked by shared sessions."""
    session_key = ["client_id", "session_id"]
    session_visitors = materialize(
        log.filter(isnotnull("client_id") & is_usable_id(col("visitor_id")))
        .select(*session_key, "visitor_id")
        .distinct()
    )
    # Link each visitor to its session's minimum visitor id to avoid generating all pairs.
    shared_sessions = (
        session_visitors.filter(is_usable_id(col("session_id")))
        .groupBy(*session_key)
        .agg(F.min("visitor_id").alias("smallest"), count("*").alias("visitors"))
        .filter(col("visitors") > 1)
    )
    edges = (
        session_visitors.join(broadcast_if_small(shared_sessions), session_key)
        .filter(col("visitor_id") != col("smallest"))
        .select(_node("visitor_id").alias("node"), _node("smallest").alias("parent"))
    )
    members = connected_components(edges).select(
        "node.*", col("parent.visitor_id").alias("group_id")
    )
    sizes = members.groupBy("client_id", "group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        session_visitors.select("client_id", "visitor_id")
        .distinct()
        .join(members, ["client_id", "visitor_id"], "left")
        .withColumn("group_id", coalesce("group_id", "visitor_id"))
        .join(broadcast_if_small(sizes), ["client_id", "group_id"], "left")
        .fillna({"group_size": 1})
        .select("client_id", "visitor_id", "group_id", "group_size")
    )


def ticket_scope(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count events for each ticket's visitor and linked visitor ids, within the ticket's client."""
    visitor_key = ["client_id", "visitor_id"]
    group_key = ["client_id", "group_id"]
    visitor_counts = materialize(
        log.dropna(subset=visitor_key)
        .groupBy(*visitor_key)
        .agg(count("*").alias("own_events"))
        .join(linked_groups(log).drop("group_size"), visitor_key, "left")
        .withColumn("group_id", coalesce("group_id", "visitor_id"))
    )
    group_counts = visitor_counts.groupBy(*group_key).agg(
        count("*").alias("visitors"), F.sum("own_events").alias("events")
    )
    visitor_metrics = visitor_counts.join(
        broadcast_if_small(group_counts), group_key
    ).select(
        *visitor_key,
        "own_events",
        (col("visitors") - 1).alias("linked_visitors"),
        (col("events") - col("own_events")).alias("linked_events"),
    )
    metric_columns = visitor_metrics.columns[len(visitor_key) :]
    return (
        tickets.join(broadcast_if_small(visitor_metrics), visitor_key, "left")
        .select("ticket_id", "kind", *visitor_key, *metric_columns)
        .fillna(0, metric_columns)
    )


def daily_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors per ``client_id`` and ingest ``day``."""
    # Hash the id first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("visitor_id"), SKETCH_PRECISION)
    return (
        log.dropna(subset=["visitor_id", "created_at"])
        .groupBy("client_id", to_date("created_at").alias("day"))
        .agg(sketch.alias("sketch"))
    )


def visitor_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct visitors per client using only the daily sketches."""
    periods = stack(lit(2), lit("day"), "day", lit("month"), trunc("day", "month"))
    return (
        sketches.select("client_id", "sketch", periods.alias("grain", "period_start"))
        .groupBy("client_id", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def _node(visitor_column: str) -> Column:
    return struct("client_id", col(visitor_column).alias("visitor_id"))
