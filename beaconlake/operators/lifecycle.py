"""Updates and deletes for stored events.

Each function returns every row of the log, updates the rows that match its rule, and adds a boolean
column flagging those rows. Deletes only set their flag. This allows several changes to run in a
single pass and be counted before anything is written.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from beaconlake.functions.evaluation import with_pushdown_barrier
from beaconlake.functions.json_trees import may_leak, scrubbing
from beaconlake.functions.numbers import null_as_false
from beaconlake.functions.text import is_full_match, salted_hash
from beaconlake.functions.times import timestamp_literal
from beaconlake.operators.attribution import authorized_domains, lacks_tenant
from beaconlake.operators.exports import export_state, uploaded_to
from beaconlake.operators.joins import fits_broadcast, broadcast_if_small

# Retention periods before exported events are deleted and pending events are archived.
KEEP_EXPORTED_DAYS = 7
ARCHIVE_PENDING_DAYS = 30

SUBJECT_KEY = ["client_id", "visitor_id"]


def confirmed_deliveries(receipts: DataFrame) -> DataFrame:
    """Return ``id`` and ``delivered_at`` for each successful upload to the client."""
    confirmed = receipts.filter(uploaded_to("client"))
    return confirmed.select("log_id", "uploaded_at").toDF("id", "delivered_at")


def mark_delivered(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Set pending events' ``processed_at`` to their earliest ``delivered_at``. Flag: ``marked``."""
    first_deliveries = deliveries.groupBy("id").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    joined = log.join(first_deliveries, "id", "left")
    condition = isnull("processed_at") & isnotnull("delivered_at")
    marked = _update_and_flag(
        joined, "marked", condition, "processed_at", col("delivered_at")
    )
    return marked.drop("delivered_at")


def correct_export_status(log: DataFrame) -> DataFrame:
    """Reconcile ``export_status`` with ``processed_at``. Flag: ``status_corrected``."""
    condition = ~col("export_status").eqNullSafe(export_state())
    return _update_and_flag(
        log, "status_corrected", condition, "export_status", export_state()
    )


def mark_older_as_exported(
    log: DataFrame, clients: DataFrame, now: datetime, age: timedelta
) -> DataFrame:
    """Mark pending events of ``clients`` older than ``age`` as exported. Flag: ``marked``."""
    client_ids = clients.select("client_id", lit(True).alias("_listed")).distinct()
    joined = log.join(broadcast_if_small(client_ids), "client_id", "left")
    condition = col("_listed") & _is_pending_before(now - age)
    return _update_and_flag(
        joined, "marked", condition, "processed_at", timestamp_literal(now)
    ).drop("_listed")


def flag_expired(
    log: DataFrame, now: datetime, days: int = KEEP_EXPORTED_DAYS
) -> DataFrame:
    """Flag events exported more than ``days`` ago as ``expired``."""
    cutoff = timestamp_literal(now - timedelta(days=days))
    return log.withColumn("expired", null_as_false(col("processed_at") < cutoff))


def archive_stale_pending(
    log: DataFrame, now: datetime, days: int = ARCHIVE_PENDING_DAYS
) -> DataFrame:
    """Mark events pending for over ``days`` as processed, skipping export. Flag: ``archived``."""
    condition = _is_pending_before(now - timedelta(days=days))
    return _update_and_flag(
        log, "archived", condition, "processed_at", timestamp_literal(now)
    )


def flag_erased(log: DataFrame, tickets: DataFrame) -> DataFrame:
    """Flag events whose client and visitor match an erase ticket as ``erased``."""
    subjects = (
        _erase_tickets(tickets)
        .select(*SUBJECT_KEY, lit(True).alias("erased"))
        .distinct()
    )
    return log.join(broadcast_if_small(subjects), SUBJECT_KEY, "left").fillna(
        {"erased": False}
    )


def erasure_receipts(flagged: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count each erase ticket's ``matching_rows`` in the output of :func:`flag_erased`."""
    counts = (
        flagged.filter("erased")
        .groupBy(*SUBJECT_KEY)
        .agg(count("*").alias("matching_rows"))
    )
    return (
        _erase_tickets(tickets)
        .join(counts, SUBJECT_KEY, "left")
        .fillna({"matching_rows": 0})
    )


def hash_gdpr_addresses(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Salt and hash GDPR tenants' IP addresses unless already hashed. Flag: ``hashed``."""
    salts = tenants.filter(col("privacy_level") == "gdpr").select(
        "client_id", coalesce("ip_collection.salt", lit("")).alias("_salt")
    )
    address = col("ip_address")
    condition = isnotnull("_salt") & ~is_full_match(address, "[0-9a-f]{64}")
    joined = log.join(broadcast_if_small(salts), "client_id", "left")
    digest = salted_hash(address, col("_salt"))
    return _update_and_flag(joined, "hashed", condition, "ip_address", digest).drop(
        "_salt"
    )


def reattribute(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Reassign events without a valid tenant to their site's owner. Flag: ``reattributed``.

    Also adds ``old_client_id``.
    """
    log = log.withColumn("old_client_id", col("client_id"))
    owners = authorized_domains(registry).toDF("site_id", "_owner")
    joined = log.join(broadcast_if_small(owners), "site_id", "left")
    condition = lacks_tenant(col("client_id")) & isnotnull("_owner")
    return _update_and_flag(
        joined, "reattributed", condition, "client_id", col("_owner")
    ).drop("_owner")


def find_leaks(log: DataFrame) -> DataFrame:
    """Return events with sensitive payload values, adding a ``leaks`` count and ``leaked_keys``."""
    payload = col("raw_event_data")
    return (
        log.filter(may_leak(payload))
        .withColumn("finding", with_pushdown_barrier(scrubbing(payload)))
        .filter(isnotnull("finding"))
        .select(*log.columns, "finding.leaks", "finding.leaked_keys")
    )


def scrub(log: DataFrame) -> DataFrame:
    """Redact sensitive values in all payloads. Does not add a flag column."""
    payload = col("raw_event_data")
    scrubbed = scrubbing(when(may_leak(payload), payload))["text"]
    return log.withColumn("raw_event_data", coalesce(scrubbed, payload))


def apply_patches(
    log: DataFrame,
    patches: DataFrame,
    partition_col: str,
    column_mapping: dict[str, str],
) -> DataFrame:
    """Merge ``patches``, keyed by ``partition_col`` and ``id``, into the log.

    Each ``patch`` struct has a ``kept`` flag and, for each key of ``column_mapping``, a new value
    for the mapped column or null to leave it unchanged. Rows stay clustered by ``partition_col``
    for writing: a small patch set is broadcast, and a large one is unioned with the log and range
    partitioned, which takes one shuffle where a join and a repartition would take two.
    """
    keys = [partition_col, "id"]
    patches = patches.select(*keys, "patch")
    if fits_broadcast(patches):
        merged = log.join(broadcast(patches.drop(partition_col)), "id", "left")
    else:
        merged = (
            log.unionByName(patches, allowMissingColumns=True)
            .withColumn("is_row", isnull("patch"))
            .repartitionByRange(*keys)
            .withColumn("patch", F.max("patch").over(Window.partitionBy(*keys)))
            .filter("is_row")
        )
    for field, column in column_mapping.items():
        merged = merged.withColumn(column, coalesce(col("patch")[field], column))
    return merged.filter("patch IS NULL OR patch.kept").select(*log.columns)


def _erase_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.filter(col("kind") == "erase")


def _is_pending_before(cutoff: datetime) -> Column:
    return isnull("processed_at") & (col("created_at") < timestamp_literal(cutoff))


def _update_and_flag(
    log: DataFrame, flag_col: str, condition: Column, column: str, value: Column
) -> DataFrame:
    flagged = log.withColumn(flag_col, null_as_false(condition))
    return flagged.withColumn(column, when(col(flag_col), value).otherwise(col(column)))
