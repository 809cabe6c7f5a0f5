"""Visitor engagement metrics: campaigns, scroll depth, forms and other interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    transform,
    when,
)

from beaconlake.functions.json_values import as_list, as_number, as_string
from beaconlake.functions.numbers import percent
from beaconlake.functions.web import query_parameter
from beaconlake.operators.joins import join_null_safe, broadcast_if_small
from beaconlake.operators.payloads import event_data

UTM_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")
SCROLL_MILESTONES = (25, 50, 75, 100)

# The eventData field that identifies each event type's target. Copy events use the page path.
TARGET_MEMBERS = {
    "click": "element",
    "file_download": "file",
    "video_play": "video_id",
    "feature_used": "feature",
}
COPY_TYPE = "text_copy"


def campaign_traffic(log: DataFrame) -> DataFrame:
    """Count page views, sessions and visitors per client and UTM source, medium and campaign."""
    utm_cols = [
        query_parameter(col("url"), name).alias(name) for name in UTM_PARAMETERS
    ]
    return (
        log.filter(col("event_type") == "pageview")
        .groupBy("client_id", *utm_cols)
        .agg(
            count("*").alias("pageviews"),
            count_distinct("session_id").alias("sessions"),
            count_distinct("visitor_id").alias("visitors"),
        )
    )


def scroll_milestones(log: DataFrame) -> DataFrame:
    """Count the sessions per page whose maximum scroll depth reached each milestone."""
    page_keys = ("client_id", "site_id", "path")
    depth = col("depth")
    milestone_counts = [
        count_if(depth >= pct).alias(f"reached_{pct}") for pct in SCROLL_MILESTONES
    ]
    return (
        log.filter((col("event_type") == "scroll") & isnotnull("session_id"))
        .withColumn("data", event_data("depth"))
        .withColumn("depth", as_number(col("data.depth")))
        .groupBy(*page_keys, "session_id")
        .agg(F.max(when(depth.between(0, 100), depth)).alias("depth"))
        .filter(depth.isNotNull())
        .groupBy(*page_keys)
        .agg(
            count("*").alias("sessions"),
            *milestone_counts,
            avg(depth).alias("avg_depth"),
        )
    )


def form_fields(log: DataFrame) -> DataFrame:
    """Count focuses, submits, focused sessions and abandoned sessions per form field."""
    form_keys = ("client_id", "form_id")
    is_submit = col("event_type") == "form_submit"
    submitted_fields = array_distinct(transform(as_list(col("data.fields")), as_string))
    fields = when(is_submit, submitted_fields).otherwise(
        array(as_string(col("data.field")))
    )
    # A submit with no valid field names still completes the form, so keep its row until after
    # the window aggregation.
    per_session = (
        log.filter(col("event_type").isin("form_focus", "form_submit"))
        .withColumn("data", event_data("form_id", "field", "fields"))
        .withColumn("form_id", as_string(col("data.form_id")))
        .withColumn("field", explode_outer(fields))
        .groupBy(*form_keys, "session_id", "field")
        .agg(
            count_if(~is_submit).alias("focuses"), count_if(is_submit).alias("submits")
        )
        .withColumn(
            "completed",
            F.max("submits").over(Window.partitionBy(*form_keys, "session_id")) > 0,
        )
    )
    was_focused = isnotnull("session_id") & (col("focuses") > 0)
    return (
        per_session.filter(isnotnull("field"))
        .groupBy(*form_keys, "field")
        .agg(
            F.sum("focuses").alias("focuses"),
            F.sum("submits").alias("submits"),
            count_if(was_focused).alias("focus_sessions"),
            count_if(was_focused & ~col("completed")).alias("abandoned_sessions"),
        )
    )


def interactions(log: DataFrame) -> DataFrame:
    """Count events and visitors per client, interaction type and target."""
    group_keys = ("client_id", "event_type")
    event_type = col("event_type")
    interaction_events = log.filter(event_type.isin(*TARGET_MEMBERS, COPY_TYPE))
    target = when(event_type == COPY_TYPE, col("path"))
    for type_name, field in TARGET_MEMBERS.items():
        target = target.when(
            event_type == type_name, as_string(col("data").getField(field))
        )
    counts = (
        interaction_events.withColumn("data", event_data(*TARGET_MEMBERS.values()))
        .groupBy(*group_keys, target.alias("target"))
        .agg(count("*").alias("events"), count_distinct("visitor_id").alias("visitors"))
    )
    totals = interaction_events.groupBy(*group_keys).agg(count("*").alias("total"))
    return (
        join_null_safe(counts, broadcast_if_small(totals), group_keys, "inner")
        .withColumn("percent", percent(col("events"), col("total")))
        .drop("total")
    )
