"""Usage metering from the stream of backup receipts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.operators.billing import price_for_events
from beaconlake.operators.exports import uploaded_to
from beaconlake.operators.joins import broadcast_if_small, id_range_filter
from beaconlake.sources.lake import (
    Change,
    Lake,
    collect_distinct_dates,
    get_month_starts,
)
from beaconlake.sources.stored import METER, METERED_EVENTS
from beaconlake.streaming.sink import build_lake_writer


def meter_stream(
    receipts: DataFrame, lake: Lake, log: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Charge for each backed-up event once, on the day of its first successful backup.

    If a late-arriving receipt has an earlier date, the charge moves to that day.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        metered_change = lake.append(
            METERED_EVENTS, _new_charges(batch_df, lake.read(METERED_EVENTS), log())
        )
        adjustments = stack(lit(2), "day", lit(1), "previous_day", lit(-1))
        deltas = (
            lake.staged(metered_change)
            .select("client_id", adjustments.alias("day", "metered_events"))
            .filter(isnotnull("day"))
        )
        months = get_month_starts(collect_distinct_dates(deltas, "day"))
        daily_totals = (
            deltas.unionByName(lake.read(METER, months).select(*deltas.columns))
            .groupBy("client_id", "day")
            .agg(F.sum("metered_events").alias("metered_events"))
            .filter(col("metered_events") > 0)
            .withColumn("amount", price_for_events(col("metered_events")))
        )
        return [metered_change, lake.replace(METER, daily_totals, months)]

    return build_lake_writer(
        receipts.filter(uploaded_to("backup")), lake, METER.name, build_changes
    )


def _new_charges(
    backups: DataFrame, metered_events: DataFrame, log: DataFrame
) -> DataFrame:
    """Return charges for unmetered events and for those metered on a later ``previous_day``."""
    first_backups = backups.groupBy("log_id").agg(
        F.min(to_date("uploaded_at")).alias("day")
    )
    # The range filter enables data skipping on both large tables; the semi-join avoids a shuffle.
    in_id_range = id_range_filter(backups, "log_id")
    log_ids = broadcast_if_small(first_backups.select("log_id"))

    def filter_to_batch(df: DataFrame) -> DataFrame:
        return df.filter(in_id_range).join(log_ids, "log_id", "left_semi")

    event_clients = filter_to_batch(log.select(col("id").alias("log_id"), "client_id"))
    earliest_charge = F.min(struct("day", "client_id")).alias("was")
    existing_charges = (
        filter_to_batch(metered_events).groupBy("log_id").agg(earliest_charge)
    )
    client_id = when(isnull("was"), col("client_id")).otherwise(col("was.client_id"))
    return (
        first_backups.join(existing_charges, "log_id", "left")
        .filter(isnull("was") | (col("day") < col("was.day")))
        .join(event_clients, "log_id", "left")
        .select(
            "log_id",
            client_id.alias("client_id"),
            "day",
            col("was.day").alias("previous_day"),
        )
    )
