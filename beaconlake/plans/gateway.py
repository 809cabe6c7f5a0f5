"""Gateway plans: rate limiting, origin checks and traffic analysis by IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beaconlake.operators import gateway, rate_limit
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import GATEWAY_AUDIT


def gateway_decisions(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Replay the gateway checks on each request and upsert rejections into the audit table."""
    lake = Lake(spark, lake_dir)
    decisions = gateway.with_gateway_decision(
        *_read_access_and_registry(spark, data_dir)
    )
    rejected = decisions.filter(~col("decision").isin(*gateway.PASSING_DECISIONS))
    lake.publish(lake.upsert(GATEWAY_AUDIT, rejected))
    origin_allowed = col("allowed").alias("origin_allowed")
    return decisions.select("access_id", "decision", "origin_domain", origin_allowed)


def rate_limit_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the per-IP rate limiter to show which requests are throttled and when to retry."""
    decisions = rate_limit.apply_rate_limits(
        rate_limit.with_limits(read_table(spark, data_dir, "access_log"))
    )
    return decisions.select(
        "access_id", "address", "rate_limit", "admitted", "retry_after"
    )


def rate_offered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing one-minute request count per IP at each request, to size rate limits."""
    return rate_limit.offered_load(read_table(spark, data_dir, "access_log"))


def origin_allowlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-origin traffic per origin domain and whether the registry allows it."""
    return gateway.origin_traffic(*_read_access_and_registry(spark, data_dir))


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find IP addresses that send at least ``min_share`` of all requests, with estimated counts."""
    return gateway.heavy_hitter_addresses(
        read_table(spark, data_dir, "access_log"), min_share
    )


def abusive_address_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP address for abuse based on timing, rejections, routes and denied origins."""
    return gateway.abuse_scores(*_read_access_and_registry(spark, data_dir))


def _read_access_and_registry(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in ("access_log", "domain_registry")
    ]
