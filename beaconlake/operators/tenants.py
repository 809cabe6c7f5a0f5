"""Validate tenant settings and join them to events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from beaconlake.functions.text import is_full_match, null_if_empty
from beaconlake.operators.joins import broadcast_if_small

# Allowed values for tenant settings.
CLIENT_ID_PATTERN = "[a-zA-Z0-9_-]{3,100}"
EXPORT_FORMATS = ("json", "csv", "parquet")
DEFAULT_EXPORT_FORMAT = "json"


def check_settings(tenants: DataFrame) -> DataFrame:
    """Add the effective export ``format`` and validation flags for each tenant's settings."""
    export_format = coalesce(lower("export_format"), lit(DEFAULT_EXPORT_FORMAT))
    return tenants.withColumns(
        {
            "id_ok": is_full_match(col("client_id"), CLIENT_ID_PATTERN),
            "bucket_ok": null_if_empty(col("client_bucket")).isNotNull(),
            "format": export_format,
            "format_ok": export_format.isin(*EXPORT_FORMATS),
        }
    ).withColumn("valid", col("id_ok") & col("bucket_ok") & col("format_ok"))


def with_privacy_settings(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Left join the tenant privacy and consent settings on ``client_id``, excluding the salt."""
    settings = tenants.select(
        "client_id",
        lit(True).alias("config_found"),
        "privacy_level",
        col("ip_collection.enabled").alias("ip_enabled"),
        col("ip_collection.hash_required").alias("hash_required"),
        col("consent.required").alias("consent_required"),
        col("consent.default_behavior").alias("consent_default"),
    )
    return (
        df.join(broadcast_if_small(settings), "client_id", "left")
        .fillna({"config_found": False})
        .select(*df.columns, *settings.columns[1:])
    )
