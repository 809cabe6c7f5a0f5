"""Ingest time filters for the event log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beaconlake.functions.times import as_utc, timestamp_literal


def stored_since(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events stored at or after ``cutoff``, pruning earlier ``ingest_date`` partitions."""
    if "ingest_date" in log.columns:
        log = log.filter(col("ingest_date") >= as_utc(cutoff).date())
    return log.filter(col("created_at") >= timestamp_literal(cutoff))


def stored_after(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events stored strictly after ``cutoff``."""
    return stored_since(log, cutoff + timedelta(microseconds=1))
