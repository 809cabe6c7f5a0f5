"""Select and format events for export, and report on export status."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from beaconlake.functions.numbers import null_as_false
from beaconlake.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    timestamp_literal,
    format_iso_timestamp,
    micros_between,
)
from beaconlake.operators.joins import join_null_safe, broadcast_if_small
from beaconlake.operators.ordering import (
    oldest_first,
    value_at_rank,
    with_position,
    with_window_columns,
)
from beaconlake.operators.periods import stored_after, stored_since
from beaconlake.operators.tenants import check_settings

EVENTS_PER_EXPORT = 10_000
# A request that stores at least this many events triggers an export.
TRIGGER_SIZE = 5


def export_state() -> Column:
    """Derive ``exported`` or ``pending``, as the log's ``export_status`` column is unreliable."""
    return when(isnull("processed_at"), "pending").otherwise("exported")


def pending_events(log: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return unexported events, optionally only those ingested at or after ``since``."""
    pending_df = log.filter(isnull("processed_at"))
    return pending_df if since is None else stored_since(pending_df, since)


def oldest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` oldest events.

    A plain top-k would shuffle ``limit`` full rows from every input split to one task. Counting
    events per second first gives a cutoff that can be pushed down to skip most of the backlog.
    """
    sort_order = asc_nulls_last("second")
    cutoff_row = (
        events.groupBy(unix_seconds("created_at").alias("second"))
        .count()
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("candidates", F.sum("count").over(Window.orderBy(sort_order)))
        .filter(col("candidates") >= limit)
        .orderBy(sort_order)
        .first()
    )
    if cutoff_row and cutoff_row["second"] is not None:
        cutoff = timestamp_seconds(lit(cutoff_row["second"] + 1))
        events = events.filter(col("created_at") < cutoff)
    if cutoff_row and cutoff_row["candidates"] > 2 * limit:
        # Too many events tie on the last second, or have null timestamps, to sort in one task.
        ranked_df = with_position(events, [], oldest_first())
        events = ranked_df.filter(col("position") <= limit).drop("position")
    return events.orderBy(*oldest_first()).limit(limit)


def queue_positions(log: DataFrame) -> DataFrame:
    """Rank each client's pending events, oldest first."""
    detail_cols = ("event_id", "event_type", "site_id", "created_at")
    pending_df = pending_events(log).select("id", "client_id", *detail_cols)
    ranked_df = with_position(pending_df, ["client_id"], oldest_first())
    return ranked_df.select("id", "client_id", "position", *detail_cols)


def with_export_numbers(events: DataFrame, export_size: int) -> DataFrame:
    """Add ``export_no``, which splits the events, oldest first, into exports of ``export_size``."""
    export_no = call_function("div", col("position") - 1, lit(export_size)) + 1
    ranked_df = with_position(events, [], oldest_first())
    return ranked_df.withColumn("export_no", export_no).drop("position")


def request_sizes(events: DataFrame, trigger_size: int) -> DataFrame:
    """Count the events in each ingested request and flag requests that trigger an export."""
    return events.groupBy("request_id", "client_id", "created_at").agg(
        count("*").cast("int").alias("events_processed"),
        (count("*") >= trigger_size).alias("starts_export"),
    )


def next_triggers(requests: DataFrame) -> DataFrame:
    """Map each request to the id and time of the first export-triggering request at or after it.

    Requests with no such trigger are dropped.
    """
    trigger = struct(
        col("request_id").alias("export_no"), col("created_at").alias("export_time")
    )
    current_trigger = when(col("starts_export"), trigger)
    newest_first = [-unix_micros("created_at"), bitwise_not("request_id")]
    return (
        with_window_columns(
            requests, [], newest_first, preceding={"later": current_trigger}
        )
        .select("request_id", coalesce(current_trigger, "later").alias("trigger"))
        .filter(isnotnull("trigger"))
        .select("request_id", "trigger.*")
    )


def export_records(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Project events to the tenant-facing export schema, followed by ``extra_cols``."""
    return events.select(
        "id",
        "event_id",
        "event_type",
        "session_id",
        "visitor_id",
        "site_id",
        format_iso_timestamp(col("event_ts")).alias("timestamp"),
        "url",
        "path",
        "user_agent",
        "ip_address",
        format_iso_timestamp(col("created_at")).alias("created_at"),
        "raw_event_data",
        "client_id",
        *extra_cols,
    )


def export_status_summary(log: DataFrame) -> DataFrame:
    """Return the total, exported and pending event counts and the latest export time."""
    return log.agg(
        count("*").alias("total_events"),
        count("processed_at").alias("exported_events"),
        count_if(isnull("processed_at")).alias("pending_events"),
        F.max("processed_at").alias("latest_export"),
    )


def health(log: DataFrame, now: datetime) -> DataFrame:
    """Return the count and mean age of events from the last 24 hours, by export status."""
    age_hours = hours_between(col("created_at"), timestamp_literal(now))
    return (
        stored_after(log, now - timedelta(hours=24))
        .groupBy(export_state().alias("status"))
        .agg(count("*").alias("events"), avg(age_hours).alias("avg_age_hours"))
    )


def lag_by_client(log: DataFrame, tenants: DataFrame, now: datetime) -> DataFrame:
    """Compute each client's exact median and maximum export lag and its overdue event count."""
    created_at = col("created_at")
    is_pending = isnull("processed_at")
    events_with_lag = log.filter(created_at.isNotNull()).withColumn(
        "lag", micros_between(created_at, col("processed_at"))
    )
    daily_tenants = tenants.filter(col("export_schedule") == "daily").select(
        "client_id", lit(24).alias("schedule_hours")
    )
    is_late = (
        micros_between(created_at, timestamp_literal(now))
        > col("schedule_hours") * MICROS_PER_HOUR
    )
    client_metrics = (
        events_with_lag.join(broadcast_if_small(daily_tenants), "client_id", "left")
        .fillna({"schedule_hours": 1})
        .groupBy("client_id", "schedule_hours")
        .agg(
            count("lag").alias("exported"),
            (F.max("lag") / MICROS_PER_HOUR).alias("max_lag_hours"),
            count_if(is_pending).alias("pending"),
            count_if(is_pending & is_late).alias("overdue"),
            F.min(when(is_pending, created_at)).alias("oldest_pending"),
        )
    )
    lags = events_with_lag.filter(~is_pending).select("client_id", "lag", "id")
    medians = value_at_rank(
        lags, ["client_id"], ["lag", "id"], lit(1), lambda n: (n + 1) / 2
    )
    return join_null_safe(client_metrics, medians, ["client_id"], "left").select(
        "client_id",
        "schedule_hours",
        "exported",
        (col("quantile") / MICROS_PER_HOUR).alias("median_lag_hours"),
        "max_lag_hours",
        "pending",
        "overdue",
        "oldest_pending",
    )


def with_export_schedule(
    log: DataFrame, tenants: DataFrame, now: datetime
) -> DataFrame:
    """Add ``schedule_hours``, ``last_export`` and ``reason_to_skip`` (null if due) to tenants."""
    export_history = log.groupBy("client_id").agg(
        F.max("processed_at").alias("last_export"),
        F.max(isnull("processed_at")).alias("waits"),
    )
    schedule_hours = when(col("export_schedule") == "daily", 24).otherwise(1)
    not_due = (
        micros_between(col("last_export"), timestamp_literal(now))
        < schedule_hours * MICROS_PER_HOUR
    )
    skip_reason = (
        when(~(col("bucket_ok") & col("format_ok")), "bad_config")
        .when(not_due, "not_due")
        .when(~null_as_false(col("waits")), "nothing_pending")
    )
    joined_df = check_settings(tenants).join(export_history, "client_id", "left")
    return joined_df.withColumns(
        {"schedule_hours": schedule_hours, "reason_to_skip": skip_reason}
    )


def uploaded_to(target: str) -> Column:
    """Return whether a receipt confirms a successful upload to ``target``."""
    return col("success") & (col("upload_type") == target)


def run_history(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize receipts per export and target, including the ingest time range covered."""
    ingest_times = log.select(col("id").alias("log_id"), "created_at")
    return (
        receipts.distinct()
        .join(ingest_times, "log_id", "left")
        .groupBy("export_id", col("upload_type").alias("target"))
        .agg(
            F.max("uploaded_at").alias("export_time"),
            count("*").alias("event_count"),
            count_if(~col("success")).alias("failed_events"),
            F.min("created_at").alias("range_start"),
            F.max("created_at").alias("range_end"),
        )
    )


def reconcile_receipts(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile successful uploads with the log's export state for each event with receipts."""
    upload_counts = (
        receipts.groupBy("log_id", "export_id")
        .agg(
            *(
                bool_or(uploaded_to(target)).alias(target)
                for target in ("client", "backup")
            )
        )
        .groupBy("log_id")
        .agg(
            count_if("client").alias("client_copies"),
            count_if("backup").alias("backup_copies"),
        )
    )
    export_flags = log.select(
        col("id").alias("log_id"),
        "client_id",
        isnotnull("processed_at").alias("marked"),
    )
    is_marked_exported = col("marked")
    delivery_count = col("client_copies")
    finding = (
        when(is_marked_exported.isNull(), "not_in_log")
        .when(is_marked_exported & (delivery_count == 0), "lost")
        .when(delivery_count == 0, "retry")
        .when(~is_marked_exported, "unmarked")
        .when(delivery_count > 1, "delivered_twice")
        .when(col("backup_copies") == 0, "no_backup")
        .otherwise("ok")
    )
    return upload_counts.join(export_flags, "log_id", "left").select(
        "log_id",
        "client_id",
        "client_copies",
        "backup_copies",
        finding.alias("finding"),
    )
