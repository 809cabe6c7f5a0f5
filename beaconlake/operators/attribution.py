"""Tenant attribution by domain registry lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    instr,
    isnull,
    lead,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from beaconlake.functions.text import starts_with_any
from beaconlake.functions.times import ceil_time, floor_time
from beaconlake.functions.web import host_domain
from beaconlake.operators.joins import broadcast_if_small

AUTHORIZED_STATUS = 200
REFRESH_SECONDS = 300

# When a lookup finds no tenant, the client id falls back to one of these prefixes plus the domain.
FALLBACK_PREFIXES = ("unknown_", "unauthorized_", "error_")


def lacks_tenant(client_id: Column) -> Column:
    """Return whether ``client_id`` is null or a fallback id."""
    return client_id.isNull() | starts_with_any(client_id, FALLBACK_PREFIXES)


def authorized_domains(registry: DataFrame) -> DataFrame:
    """Return the ``domain`` and ``client_id`` of each authorized registry entry."""
    return registry.filter(col("http_status") == AUTHORIZED_STATUS).select(
        "domain", "client_id"
    )


def attribute_to_tenant(
    df: DataFrame, registry: DataFrame, domain: Column
) -> DataFrame:
    """Add ``domain``, its lookup ``outcome`` and the resolved or fallback ``client_id``."""
    entries = broadcast_if_small(
        registry.select("domain", _registry_entry().alias("_entry"))
    )
    return _with_attribution_outcome(
        df.withColumn("domain", domain).join(entries, "domain", "left")
    )


def attribute_as_of(
    requests: DataFrame,
    registry: DataFrame,
    changes: DataFrame,
    refresh_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Attribute requests by host, using a point-in-time join on the last refresh before arrival.

    Adds ``refreshed_at`` as well as the columns added by :func:`attribute_to_tenant`.
    """
    versions = broadcast_if_small(
        _registry_versions(registry, changes, refresh_seconds)
    )
    refreshed_at = col("refreshed_at")
    join_condition = (
        (col("domain") == col("_domain"))
        & (isnull("_from") | (col("_from") <= refreshed_at))
        & (isnull("_until") | (refreshed_at < col("_until")))
    )
    return _with_attribution_outcome(
        requests.withColumn("domain", host_domain(col("host")))
        .withColumn("refreshed_at", floor_time(col("received_at"), refresh_seconds))
        .join(versions, join_condition, "left")
        .drop("_domain", "_from", "_until")
    )


def latest_entries(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the registry entries, keeping the latest record for each domain.

    A record without a timestamp is treated as the oldest. Deletes are kept as tombstones so that
    a late-arriving older change cannot restore a removed domain.
    """
    state = struct("changed_at", "change_id", "removed", "http_status", "client_id")
    return (
        entries.unionByName(changes, allowMissingColumns=True)
        .groupBy("domain")
        .agg(F.max(state).alias("state"))
        .select("domain", "state.*")
        .fillna({"removed": False})
    )


def unattributed(log: DataFrame) -> DataFrame:
    """Return events without a tenant, with the cause and domain parsed from the fallback id."""
    client_id = col("client_id")
    return log.filter(lacks_tenant(client_id)).select(
        "id",
        "event_type",
        "site_id",
        "created_at",
        coalesce(substring_index(client_id, "_", 1), lit("missing")).alias("cause"),
        substr(client_id, instr(client_id, "_") + 1).alias("domain"),
    )


def _registry_entry() -> Column:
    return struct("http_status", "client_id")


def _with_attribution_outcome(joined_df: DataFrame) -> DataFrame:
    status = col("_entry.http_status")
    client_id = col("_entry.client_id")
    outcome = (
        when(isnull("_entry") | (status != AUTHORIZED_STATUS), "unauthorized")
        .when(status.isNull(), "error")
        .when(client_id.isNull(), "unknown")
        .otherwise("attributed")
    )
    fallback_id = concat_ws("_", "outcome", "domain")
    return (
        joined_df.withColumn("outcome", outcome)
        .withColumn(
            "client_id",
            when(col("outcome") == "attributed", client_id).otherwise(fallback_id),
        )
        .drop("_entry")
    )


def _registry_versions(
    registry: DataFrame, changes: DataFrame, refresh_seconds: int
) -> DataFrame:
    """Build the registry's SCD Type 2 history, with at most one version per domain and refresh."""
    domain_window = Window.partitionBy("domain").orderBy("_from")
    state = struct(
        "changed_at",
        "change_id",
        when(~col("removed"), _registry_entry()).alias("entry"),
    )
    return (
        registry.withColumn("removed", lit(False))
        .unionByName(changes, allowMissingColumns=True)
        .groupBy("domain", ceil_time(col("changed_at"), refresh_seconds).alias("_from"))
        .agg(F.max(state).getField("entry").alias("_entry"))
        .withColumn("_until", lead("_from").over(domain_window))
        .withColumnRenamed("domain", "_domain")
    )
