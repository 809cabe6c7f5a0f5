"""Plans for tenant configuration and the domain registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.jobs import summaries
from beaconlake.operators import tenants
from beaconlake.plans.common import read_log
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake


def validate_tenant_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tenant's ID, bucket and export format before downstream jobs use them."""
    validation_df = tenants.check_settings(
        read_table(spark, data_dir, "tenant_configs")
    )
    return validation_df.select(
        "client_id", "id_ok", "bucket_ok", "format", "format_ok", "valid"
    )


def enrich_tenant_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored event with its tenant's privacy and consent settings."""
    events = read_log(spark, data_dir).select("id", "client_id")
    return tenants.with_privacy_settings(
        events, read_table(spark, data_dir, "tenant_configs")
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored registry. Idempotent and order-independent."""
    lake = Lake(spark, lake_dir)
    registry = read_table(spark, data_dir, "domain_registry")
    summaries.merge_registry(
        lake, registry, read_table(spark, data_dir, "registry_changes")
    )
    return summaries.read_current_registry(lake)
