"""Event log loading and maintenance: export marking, retention, erasure, hashing and repairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from beaconlake.functions.times import timestamp_literal
from beaconlake.jobs import erasure
from beaconlake.operators import lifecycle
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.records import with_log_defaults
from beaconlake.sources.files import materialize
from beaconlake.sources.lake import Change, Lake
from beaconlake.sources.stored import (
    DELETED_EVENTS,
    DELETED_REQUESTS,
    EXPORT_LEDGER,
    EVENTS_LOG,
    MAINTENANCE_RUNS,
    resolve_event_log_table,
    read_event_log,
)

RegistryLoader = Callable[[], DataFrame]

# Maps each update flag from ``operators.lifecycle`` to the column that was modified.
_CHANGED_COLUMN = {
    "marked": "processed_at",
    "archived": "processed_at",
    "status_corrected": "export_status",
    "hashed": "ip_address",
    "reattributed": "client_id",
}
_TOMBSTONE_COLUMNS = (
    "client_id",
    "site_id",
    "created_at",
    "processed_at",
    "request_id",
    "seq",
)


def read_current_log(lake: Lake) -> DataFrame:
    """Read the event log with the deliveries recorded in the export ledger applied."""
    return lifecycle.mark_delivered(
        read_event_log(lake), lake.read(EXPORT_LEDGER)
    ).drop("marked")


def bulk_load(lake: Lake, events: DataFrame, now: datetime) -> None:
    """Atomically append the events with a new ``id``, filling missing columns with defaults.

    Erased and expired ids count as already seen, so a reload does not reinsert those rows.
    """
    if lake.has(EVENTS_LOG):
        # Shuffle only the ids. Keep rows with a null id so that the write rejects them.
        seen_ids = (
            lake.read(EVENTS_LOG)
            .select("id")
            .union(lake.read(DELETED_EVENTS).select("id"))
        )
        new_ids = events.select("id").join(seen_ids, "id", "left_anti").toDF("new_id")
        events = events.join(
            broadcast_if_small(new_ids),
            col("id").eqNullSafe(col("new_id")),
            "left_semi",
        )
    lake.publish(lake.append(EVENTS_LOG, with_log_defaults(events, now)))


def merge_receipts(lake: Lake, receipts: DataFrame, now: datetime) -> DataFrame:
    """Mark events delivered to the client and correct ``export_status``. Return the marked ids."""
    marked = lifecycle.mark_delivered(
        read_event_log(lake), lifecycle.confirmed_deliveries(receipts)
    )
    flagged = lifecycle.correct_export_status(marked)
    changed = rewrite_log(
        lake, "merge_receipts", now, flagged, updates=["marked", "status_corrected"]
    )
    return changed.filter("marked").select("id", "marked")


def merge_ledger(lake: Lake, now: datetime) -> None:
    """Merge the export ledger's deliveries into the event log and prune them from the ledger."""
    flagged = lifecycle.mark_delivered(read_event_log(lake), lake.read(EXPORT_LEDGER))
    rewrite_log(
        lake, "merge_ledger", now, flagged, updates=["marked"], also=_prune_ledger(lake)
    )


def mark_stale_events(
    lake: Lake, clients: DataFrame, now: datetime, age: timedelta
) -> DataFrame:
    """Mark pending events of ``clients`` older than ``age`` as exported. Return their ids."""
    flagged = lifecycle.mark_older_as_exported(
        read_current_log(lake), clients, now, age
    )
    return rewrite_log(lake, "mark_older", now, flagged, updates=["marked"]).select(
        "id", "marked"
    )


def apply_retention(
    lake: Lake, now: datetime, keep_exported_days: int, archive_pending_days: int
) -> DataFrame:
    """Delete expired exported events and archive stale pending ones. Return the archived ids."""
    flagged = lifecycle.flag_expired(read_current_log(lake), now, keep_exported_days)
    flagged = lifecycle.archive_stale_pending(flagged, now, archive_pending_days)
    changed = rewrite_log(
        lake, "retention", now, flagged, updates=["archived"], deletes=["expired"]
    )
    return changed.filter("archived").select("id", "archived")


def erase_subjects(
    lake: Lake,
    tickets: DataFrame,
    now: datetime,
    registry: RegistryLoader | None = None,
) -> None:
    """Delete all data in the lake for visitors with erasure tickets; see ``jobs.erasure``."""
    flagged = lifecycle.flag_erased(read_event_log(lake), tickets)
    extra_changes = _build_erasure_changes(lake, tickets, now, registry)
    rewrite_log(lake, "erasure", now, flagged, deletes=["erased"], also=extra_changes)
    erasure.record_pending_purge(lake, now)


def hash_addresses(lake: Lake, tenants: DataFrame, now: datetime) -> DataFrame:
    """Replace GDPR tenants' plaintext IP addresses with salted hashes. Return the changed ids."""
    flagged = lifecycle.hash_gdpr_addresses(read_event_log(lake), tenants)
    return rewrite_log(lake, "hash_addresses", now, flagged, updates=["hashed"]).select(
        "id", "hashed"
    )


def reattribute(lake: Lake, registry: DataFrame, now: datetime) -> DataFrame:
    """Assign unattributed events to their site's owner. Return their ids and old client ids."""
    flagged = lifecycle.reattribute(read_event_log(lake), registry)
    old_client_col = "old_client_id"
    changed = rewrite_log(
        lake,
        "reattribute",
        now,
        flagged,
        updates=["reattributed"],
        details=[old_client_col],
    )
    return changed.select("id", old_client_col)


def scrub_payloads(lake: Lake, now: datetime) -> DataFrame:
    """Redact sensitive values in stored payloads. Return the findings for each ``id``."""
    leaks = lifecycle.find_leaks(read_event_log(lake)).withColumn("scrubbed", lit(True))
    flags = ["scrubbed"]
    leak_cols = ["leaks", "leaked_keys"]
    changed = rewrite_log(
        lake,
        "scrub_payloads",
        now,
        leaks,
        updates=flags,
        details=leak_cols,
        redo=lifecycle.scrub,
    )
    return changed.select("id", *leak_cols)


def run_nightly_maintenance(
    lake: Lake,
    receipts: DataFrame,
    tickets: DataFrame,
    tenants: DataFrame,
    now: datetime,
    registry: RegistryLoader | None = None,
) -> None:
    """Apply deliveries, erasure, retention and IP address hashing in a single log rewrite.

    Deliveries come from ``receipts`` and the export ledger. Merged ledger entries are pruned.
    """
    extra_changes = [
        *_build_erasure_changes(lake, tickets, now, registry),
        *_prune_ledger(lake),
    ]
    ledger = lake.read(EXPORT_LEDGER).select("id", "delivered_at")
    deliveries = lifecycle.confirmed_deliveries(receipts).union(ledger)
    flagged = lifecycle.flag_erased(
        lifecycle.mark_delivered(read_event_log(lake), deliveries), tickets
    )
    flagged = lifecycle.archive_stale_pending(lifecycle.flag_expired(flagged, now), now)
    flagged = lifecycle.hash_gdpr_addresses(flagged, tenants)
    # Do not count changes to rows that an earlier step already deleted.
    flagged = flagged.withColumns(
        {
            "expired": col("expired") & ~col("erased"),
            "archived": col("archived") & ~col("erased"),
            "hashed": col("hashed") & ~col("erased") & ~col("expired"),
        }
    )
    updates = ["marked", "archived", "hashed"]
    deletes = ["erased", "expired"]
    rewrite_log(
        lake,
        "nightly",
        now,
        flagged,
        updates=updates,
        deletes=deletes,
        also=extra_changes,
    )
    erasure.record_pending_purge(lake, now)


def rewrite_log(
    lake: Lake,
    job: str,
    now: datetime,
    flagged: DataFrame,
    *,
    updates: Sequence[str] = (),
    deletes: Sequence[str] = (),
    details: Sequence[str] = (),
    redo: Callable[[DataFrame], DataFrame] | None = None,
    also: Sequence[Change] = (),
) -> DataFrame:
    """Write the changes in ``flagged`` and record row counts for each flag and for ``kept``.

    The first pass materializes changed values as narrow patches, so the joins that compute the
    flags never shuffle payloads. The second pass rewrites only the affected partitions, either by
    applying the patches or, for changes too large to materialize, by calling ``redo``. The log, the
    counts and the extra changes in ``also`` are published together.
    Returns the patches: the ``id``, the flags and the ``details`` of each changed row.
    """
    table = resolve_event_log_table(lake)
    flags = [*updates, *deletes]
    partition_col = table.partition_by
    is_kept = ~reduce(or_, map(col, deletes), lit(False))
    column_by_flag = {} if redo else {flag: _CHANGED_COLUMN[flag] for flag in updates}
    output_cols = {
        "id",
        partition_col,
        *flags,
        *details,
        *(_TOMBSTONE_COLUMNS if deletes else ()),
    }
    new_values = (
        when(col(flag), col(column)).alias(flag)
        for flag, column in column_by_flag.items()
    )
    patch = struct(is_kept.alias("kept"), *new_values).alias("patch")
    changed = flagged.filter(reduce(or_, map(col, flags)))
    patches = materialize(changed.select(*sorted(output_cols), patch))

    count_exprs = [count_if(flag).alias(flag) for flag in flags]
    stats = (
        patches.groupBy(partition_col)
        .agg(*count_exprs, count_if(~is_kept).alias("deleted"))
        .collect()
    )
    counts = {
        outcome: sum(row[outcome] for row in stats) for outcome in [*flags, "deleted"]
    }
    n_deleted = counts.pop("deleted")
    partition_sizes = dict(lake.read(table).groupBy(partition_col).count().collect())
    counts["kept"] = sum(partition_sizes.values()) - n_deleted
    changes = [*also, _record_run(lake, job, now, counts)]
    if n_deleted:
        # Write tombstones so that a reload or a redelivered request cannot reinsert the events.
        changes.append(lake.append(DELETED_EVENTS, patches.filter(~is_kept)))
        changes.append(
            lake.append(DELETED_REQUESTS, patches.filter(~is_kept).filter("seq = 0"))
        )
    if affected_partitions := [row[partition_col] for row in stats]:
        events = lake.read(table, affected_partitions)
        rewritten = (
            redo(events)
            if redo
            else lifecycle.apply_patches(events, patches, partition_col, column_by_flag)
        )
        changes.append(
            lake.replace(table, rewritten, affected_partitions, regroup=False)
        )
        # Reconcile the row counts of both passes before the old files are deleted.
        if (
            lake.staged(changes[-1]).count()
            != sum(map(partition_sizes.get, affected_partitions)) - n_deleted
        ):
            raise RuntimeError(
                f"{job} wrote other rows than it counted; nothing was published"
            )
    lake.publish(
        *changes, notes=erasure.EMPTY_PURGE_STATE if "erased" in deletes else None
    )
    return patches


def _build_erasure_changes(
    lake: Lake, tickets: DataFrame, now: datetime, registry: RegistryLoader | None
) -> list[Change]:
    receipts = erasure.create_erasure_receipts(lake, read_event_log(lake), tickets, now)
    return [receipts, *erasure.erase_other_copies(lake, tickets, registry)]


def _prune_ledger(lake: Lake) -> list[Change]:
    if not lake.partitions(EXPORT_LEDGER):
        return []
    unmatched_entries = lake.read(EXPORT_LEDGER).join(
        read_event_log(lake), "id", "left_anti"
    )
    return [lake.replace(EXPORT_LEDGER, unmatched_entries)]


def _record_run(lake: Lake, job: str, now: datetime, counts: dict[str, int]) -> Change:
    outcomes = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    run_metrics = lake.spark.range(0, 1, numPartitions=1).select(
        lit(job).alias("job"),
        timestamp_literal(now).alias("run_at"),
        explode(outcomes).alias("outcome", "events"),
    )
    return lake.append(MAINTENANCE_RUNS, run_metrics, regroup=False)
