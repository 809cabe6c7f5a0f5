"""Parse and summarize collector service logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    to_date,
    zeroifnull,
)

from beaconlake.functions.numbers import percent
from beaconlake.functions.text import extract_first_group
from beaconlake.operators.attribution import authorized_domains
from beaconlake.operators.joins import broadcast_if_small

# Substrings and patterns that match collector log messages.
BATCH_STARTED = "Processing batch"
INSERT_DONE = "Bulk inserted"
INSERT_FAILED = "Database error"
POOL_EXHAUSTED = "pool exhausted"
CHILD_COUNT_PATTERN = r"Processing batch with (\d{1,9}) individual events"
INSERT_COUNT_PATTERN = r"Bulk inserted (\d{1,9}) events"
REFUSED_DOMAIN_PATTERN = r"Domain ([^ :]+) not authorized"
FAILED_LOOKUP_PATTERN = r"Failed to get client config for domain ([^ :]+):"


def message_contains(text: str) -> Column:
    """Return whether ``message`` contains ``text``."""
    return col("message").contains(text)


def extract_number(pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` from ``message`` as an integer, or null."""
    return extract_first_group(col("message"), pattern).cast("int")


def batch_sizes(logs: DataFrame) -> DataFrame:
    """Return the count and percentage of batches for each logged batch size."""
    counts = (
        logs.filter(message_contains(BATCH_STARTED))
        .groupBy(extract_number(CHILD_COUNT_PATTERN).alias("child_events"))
        .agg(count("*").alias("batches"))
        .filter(isnotnull("child_events"))
    )
    return counts.select(
        "child_events",
        (col("child_events") + 1).alias("batch_size"),
        "batches",
        percent(col("batches"), counts.agg(F.sum("batches")).scalar()).alias("percent"),
    )


def daily_summary(logs: DataFrame) -> DataFrame:
    """Count batches, inserts, errors and connection pool messages per collector and day."""
    message = col("message")
    return logs.groupBy("collector", to_date("logged_at").alias("day")).agg(
        count("*").alias("records"),
        count_if(message.startswith("ERROR:")).alias("errors"),
        count_if(message.startswith("WARNING:")).alias("warnings"),
        count_if(message_contains(BATCH_STARTED)).alias("batches"),
        count_if(message_contains(INSERT_DONE)).alias("inserts"),
        count_if(message_contains(INSERT_FAILED)).alias("insert_failures"),
        count_if(lower(message).contains("pool")).alias("pool_mentions"),
        zeroifnull(F.sum(extract_number(INSERT_COUNT_PATTERN))).alias(
            "events_inserted"
        ),
    )


def authorization_failures(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Count rejections and lookup errors per domain, and add its registry status and client."""
    rejected_domain = extract_first_group(col("message"), REFUSED_DOMAIN_PATTERN)
    failed_domain = extract_first_group(col("message"), FAILED_LOOKUP_PATTERN)
    domain_owners = authorized_domains(registry).select(
        "domain", lit(True).alias("authorized"), "client_id"
    )
    return (
        logs.select(
            "logged_at", rejected_domain.alias("refused"), failed_domain.alias("failed")
        )
        .withColumn("domain", coalesce("refused", "failed"))
        .filter(isnotnull("domain"))
        .groupBy("domain")
        .agg(
            count("refused").alias("refusals"),
            count_if(isnull("refused")).alias("lookup_errors"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .join(broadcast_if_small(domain_owners), "domain", "left")
        .fillna({"authorized": False})
    )
