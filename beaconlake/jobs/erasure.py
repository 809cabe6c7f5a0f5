"""Erase copies of a visitor's data outside the log, and maintain accurate erasure receipts.

The library physically deletes only files written by the same run. Older files are logically deleted
from their tables and stay in storage until they are purged externally. A receipt therefore gets
``withdrawn_at`` immediately, but ``erased_at`` only once all such folders have been purged.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from beaconlake.functions.text import extract_first_group
from beaconlake.functions.times import timestamp_literal
from beaconlake.functions.web import host_domain
from beaconlake.operators import lifecycle
from beaconlake.operators.attribution import attribute_to_tenant
from beaconlake.operators.envelopes import parse_requests, text_member
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.sources import stored
from beaconlake.sources.files import materialize
from beaconlake.sources.lake import Change, Lake, Table

RAW_REQUEST_TABLES = (
    stored.QUARANTINE,
    stored.CLEAN_REQUESTS,
    stored.INVALID_REQUESTS,
    stored.SUBMISSIONS,
)
EVENT_COPY_TABLES = (stored.HELD_EVENTS, stored.RESTORED_EVENTS)

_AWAITING_PURGE = "awaiting_purge"
# Published with an erasure: until its folders are recorded, every unused folder is pending purge.
EMPTY_PURGE_STATE = {_AWAITING_PURGE: None}


def create_erasure_receipts(
    lake: Lake, log: DataFrame, tickets: DataFrame, now: datetime
) -> Change:
    """Create an unconfirmed receipt per erasure ticket, with its matching row count in ``log``."""
    receipts = lifecycle.erasure_receipts(lifecycle.flag_erased(log, tickets), tickets)
    timestamps = {"withdrawn_at": timestamp_literal(now), "erased_at": lit(None)}
    return lake.append(stored.ERASURE_RECEIPTS, receipts.withColumns(timestamps))


def erase_other_copies(
    lake: Lake, tickets: DataFrame, registry: Callable[[], DataFrame] | None
) -> list[Change]:
    """Remove the visitors' raw requests, rejected child events, and held or restored events.

    A raw request is attributed to the tenants that own its host and its site. ``registry`` loads
    the domain registry, and is required only if the lake stores raw requests.
    """
    changes = []
    for table in filter(lake.has, EVENT_COPY_TABLES):
        erased = lifecycle.flag_erased(lake.read(table), tickets).filter("erased")
        changes.append(_delete_erased_rows(lake, table, erased, "id"))
    for table in filter(
        lake.partitions, (*RAW_REQUEST_TABLES, stored.INVALID_CHILDREN)
    ):
        if registry is None:
            raise ValueError(f"erasing from {table.name} needs the domain registry")
        records = (
            _with_visitor_and_site_ids(lake.read(table))
            if table in RAW_REQUEST_TABLES
            else lake.read(table)
        )
        domain = explode(array(host_domain(col("host")), "site_id"))
        attributed = attribute_to_tenant(records, registry(), domain)
        changes.append(
            _delete_erased_rows(
                lake, table, lifecycle.flag_erased(attributed, tickets).filter("erased")
            )
        )
    return changes


def record_pending_purge(lake: Lake, now: datetime) -> list[str]:
    """Record the folders that may still contain erased rows, then call :func:`confirm_erasures`."""
    lake.publish(notes={_AWAITING_PURGE: lake.unused_folders()})
    return confirm_erasures(lake, now)


def confirm_erasures(lake: Lake, now: datetime) -> list[str]:
    """Set ``erased_at`` on open receipts if the purge is complete. Return any unpurged folders."""
    unused = lake.unused_folders()
    pending_purge = {
        _lake_relative_path(folder)
        for folder in lake.notes.get(_AWAITING_PURGE, unused)
    }
    remaining = [
        folder for folder in unused if _lake_relative_path(folder) in pending_purge
    ]
    if not remaining and lake.has(stored.ERASURE_RECEIPTS):
        receipts = lake.read(stored.ERASURE_RECEIPTS)
        confirmed = receipts.withColumn(
            "erased_at", coalesce("erased_at", timestamp_literal(now))
        )
        change = lake.replace(stored.ERASURE_RECEIPTS, confirmed, regroup=False)
        lake.publish(change, notes=EMPTY_PURGE_STATE)
    return remaining


def _lake_relative_path(folder: str) -> str:
    """Return the path suffix that is independent of how the lake root was specified."""
    return folder.rpartition("/write=")[2]


def _with_visitor_and_site_ids(requests: DataFrame) -> DataFrame:
    """Add ``visitor_id`` and ``site_id``, falling back to a regex if the body is not valid JSON."""

    def extract_field(name: str) -> Column:
        regex_match = extract_first_group(col("body"), rf'"{name}"\s*:\s*"([^"]*)"')
        return when(isnull("envelope"), regex_match).otherwise(text_member(name))

    id_columns = {
        "visitor_id": extract_field("visitorId"),
        "site_id": extract_field("siteId"),
    }
    return parse_requests(requests).withColumns(id_columns)


def _delete_erased_rows(
    lake: Lake, table: Table, erased: DataFrame, key: str = "request_id"
) -> Change:
    erased = materialize(erased.select(key, table.partition_by))
    partitions = [
        value for (value,) in erased.select(table.partition_by).distinct().collect()
    ]
    retained = lake.read(table, partitions).join(
        broadcast_if_small(erased.select(key)), key, "left_anti"
    )
    return lake.replace(table, retained, partitions)
