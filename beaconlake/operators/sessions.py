"""Browser session analytics. Sessions are keyed by client and session id, with no idle timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from beaconlake.functions.numbers import percent
from beaconlake.functions.times import seconds_between
from beaconlake.operators.envelopes import BATCH_TYPE
from beaconlake.operators.ordering import with_window_columns

SESSION_KEY = ("client_id", "session_id")
FUNNEL_STAGES = ("pageview", "add_to_cart", "purchase")


def event_order() -> Column:
    """Return the event sort key: browser timestamp, with id as the tiebreaker."""
    return struct("event_ts", "id")


def session_events(log: DataFrame) -> DataFrame:
    """Return events that have a session id, excluding batch wrappers."""
    return log.filter(isnotnull("session_id") & (col("event_type") != BATCH_TYPE))


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Aggregate counts, duration, and entry and exit pages for each session."""
    started_at = F.min("event_ts")
    ended_at = F.max("event_ts")
    return (
        session_events(log)
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("events"),
            count_if(col("event_type") == "pageview").alias("pageviews"),
            count_distinct("visitor_id").alias("visitors"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("duration_seconds"),
            min_by("path", event_order()).alias("entry_path"),
            max_by("path", event_order()).alias("exit_path"),
        )
    )


def timeline(log: DataFrame) -> DataFrame:
    """Number each session's events by event time, adding the previous event type and time gap."""
    ordered = with_window_columns(
        session_events(log).select("id", *SESSION_KEY, "event_type", "event_ts"),
        SESSION_KEY,
        ["event_ts", "id"],
        running={"position": lit(1)},
        preceding={"previous_type": col("event_type"), "previous_ts": col("event_ts")},
    )
    gap = seconds_between(col("previous_ts"), col("event_ts")).alias("gap_seconds")
    return ordered.select(
        "id", *SESSION_KEY, "position", "event_type", "previous_type", gap
    )


def funnel(log: DataFrame) -> DataFrame:
    """Count each client's sessions that reach page view, add to cart and purchase, in order."""
    is_view, is_cart, is_purchase = (
        col("event_type") == stage for stage in FUNNEL_STAGES
    )
    funnel_events = session_events(log).filter(col("event_type").isin(*FUNNEL_STAGES))
    ordered = with_window_columns(
        funnel_events.select(*SESSION_KEY, "event_type", "event_ts", "id"),
        SESSION_KEY,
        ["event_ts", ~is_view, "id"],
        running={"views_so_far": is_view.cast("int")},
    )
    sessions = (
        ordered.filter(col("views_so_far") > 0)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(when(is_cart, col("event_ts"))).alias("first_cart"),
            F.max(when(is_purchase, col("event_ts"))).alias("last_purchase"),
        )
    )
    conversions = count_if(col("last_purchase") >= col("first_cart"))
    return sessions.groupBy("client_id").agg(
        count("*").alias("viewed"),
        count("first_cart").alias("carted"),
        conversions.alias("purchased"),
        percent(conversions, count("*")).alias("conversion_percent"),
    )
