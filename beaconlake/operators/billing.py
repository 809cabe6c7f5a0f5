"""Usage metering and billing."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, trunc, when

from beaconlake.functions.times import start_of_day
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.periods import stored_since

PRICE_PER_THOUSAND_EVENTS = Decimal("0.01")


def price_for_events(event_count: Column) -> Column:
    """Return the price of ``event_count`` events as an exact decimal."""
    return (event_count * lit(PRICE_PER_THOUSAND_EVENTS / 1000)).cast("decimal(20,5)")


def usage_today(log: DataFrame, now: datetime) -> DataFrame:
    """Summarize events ingested since midnight per client: total, exported and last export time."""
    return (
        stored_since(log, start_of_day(now))
        .groupBy("client_id")
        .agg(
            count("*").alias("total_events"),
            count("processed_at").alias("exported_events"),
            F.max("processed_at").alias("last_export"),
        )
    )


def monthly_usage(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return one billing record per client and ingest month, charging only configured tenants."""
    billable_clients = tenants.select("client_id", lit(True).alias("billable"))
    return (
        log.groupBy("client_id", trunc(to_date("created_at"), "month").alias("month"))
        .agg(
            count("*").alias("events"),
            count("processed_at").alias("exported_events"),
            count_distinct("site_id").alias("sites"),
        )
        .join(broadcast_if_small(billable_clients), "client_id", "left")
        .fillna({"billable": False})
        .withColumn(
            "amount",
            price_for_events(when(col("billable"), col("events")).otherwise(0)),
        )
    )
