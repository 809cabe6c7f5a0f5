"""Ingest collection requests into the event tables.

The functions return changes for the caller to publish, so batch and streaming jobs can share them.
Each first writes the rejected requests, which avoids shuffling the accepted bodies, and then treats
all other requests as accepted, which avoids a second validation pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, sha2, when

from beaconlake.functions.text import extract_first_group, folder_name
from beaconlake.functions.web import host_domain
from beaconlake.operators import privacy, validation
from beaconlake.operators.attribution import attribute_to_tenant
from beaconlake.operators.envelopes import (
    batch_size,
    deduplicate_requests,
    parse_requests,
    text_member,
)
from beaconlake.operators.joins import fits_broadcast, broadcast_if_small
from beaconlake.operators.records import event_records, with_address
from beaconlake.sources import stored
from beaconlake.sources.files import materialize, scratch_scope
from beaconlake.sources.lake import (
    Change,
    Lake,
    Table,
    collect_distinct_dates,
    get_month_starts,
)

# A request in any of these tables has already been processed.
_INGEST_TABLES = (stored.EVENTS_LOG, stored.QUARANTINE, stored.DELETED_REQUESTS)
_PRIVATE_INGEST_TABLES = (
    stored.TENANT_EVENTS,
    stored.BLOCKED_REQUESTS,
    stored.DELETED_REQUESTS,
)

# Up to this many days, small files cost less than a second shuffle.
_MAX_DAYS_PER_TASK = 4
_ARRIVAL_ORDER = ["received_at", "request_id"]
# Accurate enough to partition requests by site, and much cheaper than parsing the JSON.
_SITE_ID_PATTERN = r'"siteId"\s*:\s*"([^"]{0,200})'


def ingest(lake: Lake, requests: DataFrame, registry: DataFrame) -> list[Change]:
    """Route each new request in full to the log or the quarantine. Resolve tenants by host."""
    days = collect_distinct_dates(requests, "received_at")
    new_requests = filter_new_requests(lake, requests, *_INGEST_TABLES, days=days)
    invalid = validation.rejected_requests(
        parse_requests(new_requests), validation.storage_rules()
    )
    quarantined = lake.append(
        stored.QUARANTINE, deduplicate_requests(invalid), regroup=False
    )
    accepted = _exclude_requests(new_requests, lake.staged(quarantined))
    if len(days) > _MAX_DAYS_PER_TASK:
        # Range partitioning by time co-locates each day of a backfill without skew on busy days.
        # Repartition while each request is still one compact row.
        accepted = accepted.repartitionByRange(*_ARRIVAL_ORDER)
    # Duplicate requests have the same timestamp, so deduplication needs no second shuffle.
    accepted = accepted.dropDuplicates(_ARRIVAL_ORDER)
    attributed = attribute_to_tenant(
        with_address(accepted), registry, host_domain(col("host"))
    )
    return [
        quarantined,
        lake.append(stored.EVENTS_LOG, event_records(attributed), regroup=False),
    ]


def ingest_leniently(
    lake: Lake, requests: DataFrame, registry: DataFrame
) -> list[Change]:
    """Like :func:`ingest`, but quarantine invalid child events and store the rest of the batch."""
    new_requests = filter_new_requests(lake, requests, *_INGEST_TABLES)
    invalid_children = validation.validate_children(
        parse_requests(new_requests)
    ).filter(~col("valid"))
    invalid_children = materialize(invalid_children.distinct())
    affected = new_requests.join(
        broadcast_if_small(invalid_children.select("request_id")),
        "request_id",
        "left_semi",
    )
    repaired = materialize(validation.drop_invalid_children(parse_requests(affected)))
    cleaned = _exclude_requests(new_requests, repaired).unionByName(repaired)
    return [
        lake.upsert(stored.INVALID_CHILDREN, invalid_children),
        *ingest(lake, cleaned, registry),
    ]


def ingest_private(
    lake: Lake, requests: DataFrame, registry: DataFrame, tenants: DataFrame
) -> list[Change]:
    """Store only the events of configured tenants, resolved by site, and apply their IP policy."""
    new_requests = filter_new_requests(lake, requests, *_PRIVATE_INGEST_TABLES)
    blocked = _record_blocked_requests(lake, new_requests, registry, tenants)
    accepted = _exclude_requests(new_requests, lake.staged(blocked))
    return [blocked, _append_to_tenant_log(lake, accepted, registry, tenants)]


def ingest_with_consent(
    lake: Lake,
    requests: DataFrame,
    registry: DataFrame,
    tenants: DataFrame,
    implied_consent_mode: str = privacy.IMPLIED_CONSENT_MODE,
) -> list[Change]:
    """Like :func:`ingest_private`, but withhold requests without consent and audit HIPAA tenants.

    A decision keeps the visitor id only if the visitor stated a choice, which later runs honour.
    Intermediate results contain plaintext IP addresses, so they are deleted before this returns.
    """
    with scratch_scope(lake.spark):
        new_requests = filter_new_requests(
            lake, requests, stored.CONSENT_DECISIONS, *_PRIVATE_INGEST_TABLES
        )
        blocked = _record_blocked_requests(lake, new_requests, registry, tenants)
        accepted = _exclude_requests(new_requests, lake.staged(blocked))
        timeline = materialize(
            _build_consent_timeline(lake, accepted, registry, tenants)
        )
        all_decisions = privacy.consent_decisions(
            timeline, tenants, implied_consent_mode
        )
        decisions = materialize(all_decisions.filter(isnotnull("body_hash")))
        redacted = decisions.withColumn(
            "visitor_id", when(isnotnull("stated"), col("visitor_id"))
        )
        consented = _exclude_requests(
            accepted, decisions.filter(col("decision") == "withheld")
        )
        return [
            blocked,
            lake.append(stored.CONSENT_DECISIONS, redacted),
            lake.append(
                stored.HIPAA_AUDIT, privacy.hipaa_audit_records(decisions, tenants)
            ),
            _append_to_tenant_log(lake, consented, registry, tenants),
        ]


def split_requests_by_validity(lake: Lake, requests: DataFrame) -> list[Change]:
    """Split new requests into the clean and invalid tables using the wire format rules."""
    new_requests = filter_new_requests(
        lake, requests, stored.CLEAN_REQUESTS, stored.INVALID_REQUESTS
    )
    rejected = validation.rejected_requests(
        parse_requests(new_requests), validation.wire_rules()
    )
    invalid = lake.append(
        stored.INVALID_REQUESTS, deduplicate_requests(rejected), regroup=False
    )
    clean = deduplicate_requests(_exclude_requests(new_requests, lake.staged(invalid)))
    return [invalid, lake.append(stored.CLEAN_REQUESTS, clean)]


def filter_new_requests(
    lake: Lake, requests: DataFrame, *tables: Table, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the requests whose id is not in any of ``tables``.

    Duplicate requests have the same ``received_at``, so only the partitions for the requests'
    ``days`` are read.
    """
    if not any(map(lake.has, tables)):
        return requests
    days = days or collect_distinct_dates(requests, "received_at")
    partitions = {"ingest_date": days, "month": get_month_starts(days)}

    def read_pruned(table: Table) -> DataFrame:
        if table.partition_by in partitions or not days:
            return lake.read(table, partitions.get(table.partition_by, ()))
        # The private log is partitioned by client but time-sorted, so a range filter skips other days.
        end = max(days) + timedelta(days=1)
        return lake.read(table).filter(col("created_at").between(min(days), end))

    existing_dfs = map(read_pruned, tables)
    existing_ids = reduce(
        DataFrame.union, (df.select("request_id") for df in existing_dfs)
    )
    if not fits_broadcast(existing_ids):
        # Few ids are duplicates, and finding those first avoids shuffling the request bodies.
        incoming_ids = broadcast_if_small(requests.select("request_id").distinct())
        existing_ids = existing_ids.join(
            incoming_ids, "request_id", "left_semi"
        ).distinct()
    return _exclude_requests(requests, existing_ids)


def _exclude_requests(requests: DataFrame, excluded: DataFrame) -> DataFrame:
    return requests.join(
        broadcast_if_small(excluded.select("request_id")), "request_id", "left_anti"
    )


def _build_consent_timeline(
    lake: Lake, accepted: DataFrame, registry: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Union each request's consent decision inputs with the choices recorded by earlier runs."""
    consent_inputs = with_address(parse_requests(accepted)).select(
        "request_id",
        "received_at",
        "ip_address",
        text_member("siteId").alias("site_id"),
        text_member("visitorId").alias("visitor_id"),
        privacy.stated_consent().alias("stated"),
        batch_size().alias("events"),
        sha2("body", 256).alias("body_hash"),
    )
    earlier_choices = (
        lake.read(stored.CONSENT_DECISIONS)
        .filter(isnotnull("stated"))
        .select("request_id", "received_at", "client_id", "visitor_id", "stated")
    )
    attributed = privacy.with_site_tenant(
        deduplicate_requests(consent_inputs), registry, tenants
    )
    return attributed.unionByName(earlier_choices, allowMissingColumns=True)


def _record_blocked_requests(
    lake: Lake, requests: DataFrame, registry: DataFrame, tenants: DataFrame
) -> Change:
    """Record invalid requests and those from unauthorized sites, omitting body and IP address."""
    parsed = parse_requests(requests).withColumn("site_id", text_member("siteId"))
    is_unauthorized = isnotnull("envelope") & isnull("client_id")
    rules = {**validation.storage_rules(), "unauthorized_site": is_unauthorized}
    rejected = validation.rejected_requests(
        privacy.with_site_tenant(parsed, registry, tenants), rules
    )
    return lake.append(
        stored.BLOCKED_REQUESTS, deduplicate_requests(rejected), regroup=False
    )


def _append_to_tenant_log(
    lake: Lake, accepted: DataFrame, registry: DataFrame, tenants: DataFrame
) -> Change:
    # A site has one client, so partitioning the compact requests by site co-locates their events.
    with_site = accepted.withColumn(
        "site", extract_first_group(col("body"), _SITE_ID_PATTERN)
    )
    deduplicated = with_site.repartitionByRange("site", "request_id").dropDuplicates(
        ["site", "request_id"]
    )
    requests = with_address(deduplicated).withColumn("client_id", lit(None))
    events = privacy.with_site_tenant(event_records(requests), registry, tenants)
    protected = privacy.apply_ip_policy(events, tenants)
    tenant_events = protected.withColumn("client", folder_name(col("client_id")))
    return lake.append(stored.TENANT_EVENTS, tenant_events, regroup=False)
