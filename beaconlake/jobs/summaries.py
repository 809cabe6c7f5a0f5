"""Jobs that maintain small derived tables: registry, billing, visitor sketches, alerts, models."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_union_agg, lit

from beaconlake.functions.times import timestamp_literal
from beaconlake.operators import attribution, billing, purchase_model, visitors
from beaconlake.sources import files, stored
from beaconlake.sources.lake import Lake


def merge_registry(lake: Lake, initial: DataFrame, changes: DataFrame) -> None:
    """Upsert ``changes`` into the stored registry, seeding it from ``initial`` on the first run."""
    entries = lake.read(stored.REGISTRY) if lake.has(stored.REGISTRY) else initial
    lake.publish(
        lake.replace(stored.REGISTRY, attribution.latest_entries(entries, changes))
    )


def read_current_registry(lake: Lake) -> DataFrame:
    """Read the stored registry, excluding soft-deleted domains."""
    active_entries = lake.read(stored.REGISTRY).filter(~col("removed"))
    return active_entries.select("domain", "http_status", "client_id", "change_id")


def update_monthly_billing(lake: Lake, log: DataFrame, tenants: DataFrame) -> None:
    """Overwrite billing records for the months in ``log``, which must contain complete months."""
    lake.publish(
        lake.replace_partitions(stored.BILLING, billing.monthly_usage(log, tenants))
    )


def update_visitor_sketches(lake: Lake, log: DataFrame) -> None:
    """Add the visitors in ``log`` to the daily HyperLogLog sketches.

    New sketches are merged with the stored ones, so the job is idempotent and visitors are still
    counted after retention has deleted their events.
    """
    sketches = visitors.daily_sketches(log)
    merged_sketches = (
        sketches.unionByName(
            lake.read(stored.VISITOR_SKETCHES).select(*sketches.columns)
        )
        .groupBy("client_id", "day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    lake.publish(lake.replace(stored.VISITOR_SKETCHES, merged_sketches))


def record_alerts(lake: Lake, alerts: DataFrame) -> None:
    """Store the firing alerts, overwriting existing rows for every day covered by ``alerts``."""
    retained_alerts = lake.read(stored.FIRING_ALERTS).join(alerts, "day", "left_anti")
    firing_alerts = alerts.filter("firing").drop("firing")
    lake.publish(
        lake.replace(stored.FIRING_ALERTS, firing_alerts.unionByName(retained_alerts))
    )


def train_and_score_purchases(
    lake: Lake, log: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on sessions that started before ``train_before``, save the model and score the rest."""
    sessions = files.materialize(purchase_model.session_landing_features(log))
    is_training = col("created_at") < timestamp_literal(train_before)
    model_path = files.new_temp_path(f"{lake.root}/models/session_purchase-")
    purchase_model.train(sessions.filter(is_training)).save(model_path)
    scored = purchase_model.score(
        PipelineModel.load(model_path), sessions.filter(~is_training)
    )
    metrics = purchase_model.evaluate(scored).withColumn("model", lit(model_path))
    lake.publish(lake.append(stored.MODEL_QUALITY, metrics, regroup=False))
    return scored
