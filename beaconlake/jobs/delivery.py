"""Exactly-once delivery of events to export files.

Deliveries are recorded as open in the lake, written, and then committed: their files are read back,
and the manifest and the ledger of exported ids are published from the actual file contents. If a
run is interrupted, the next one commits any visible files and leaves the other events pending.
Run one export at a time against a lake.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, when

from beaconlake.functions.times import as_utc, floor_time, timestamp_literal
from beaconlake.operators import exports
from beaconlake.sources import files
from beaconlake.sources.export_files import read_records, write_records
from beaconlake.sources.formats import write_options
from beaconlake.sources.lake import Change, Lake
from beaconlake.sources.stored import EXPORT_LEDGER, EXPORT_MANIFEST

CLIENT, BACKUP = "client", "backup"
OPEN_DRAIN = "open_drain"
CONCURRENT_WRITES = 16

_OPEN_DELIVERIES = "open_deliveries"
_PENDING_BACKUP_PREFIX = "owed_backup/"
_WRITE_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Delivery:
    """The destinations, format and layout for one write of export records.

    ``roots`` maps the targets to their directories. Records may carry their own ``export_id`` and
    ``export_time``; the manifest has a row for each export id, target and value of ``manifest_by``,
    which may include ``client_id`` and ``hour``. ``client_id`` is set for single-tenant deliveries.
    """

    export_id: str
    export_time: str
    file_format: str
    site_id: str
    roots: Mapping[str, str]
    folders_by: Sequence[str] = ()
    manifest_by: Sequence[str] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    client_id: str | None = None

    def shaped_like(self, records: DataFrame) -> Delivery:
        """Return a copy of this delivery with the schema of ``records``."""
        return replace(self, columns=dict(records.dtypes))

    def read(
        self, spark: SparkSession, target: str = CLIENT, *alike: Delivery
    ) -> DataFrame:
        """Read the records in one target's files, with their export id, export time and target.

        ``alike`` lists other deliveries of the same export and format to read in the same scan.
        """
        roots = [
            delivery.roots[target]
            for delivery in (self, *alike)
            if target in delivery.roots
        ]
        records = read_records(
            spark, roots, self.file_format, self.columns, self.folders_by
        )
        defaults = {
            "export_id": lit(self.export_id),
            "export_time": timestamp_literal(datetime.fromisoformat(self.export_time)),
            "target": lit(target),
        }
        return records.withColumns(
            {n: v for n, v in defaults.items() if n not in self.columns}
        )

    def without_files(self, target: str, error: str | None = None) -> dict:
        """Build the manifest row for a target that failed with ``error`` or had no events."""
        return {
            "export_id": self.export_id,
            "target": target,
            "client_id": self.client_id,
            "export_time": self.export_time,
            "format": self.file_format,
            "site_id": self.site_id,
            "event_count": 0,
            "location": self.roots[target],
            "size_bytes": 0,
            "success": error is None,
            "error": error,
        }


def new_export_id(now: datetime) -> str:
    """Generate a timestamped id that is unique even among exports in the same second."""
    return f"export_{as_utc(now):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


def recover_open_deliveries(lake: Lake) -> None:
    """Commit any deliveries left open by an interrupted run."""
    lake.refresh()
    if OPEN_DRAIN in lake.notes:
        raise RuntimeError(
            "a drain of the backlog has stopped halfway; run it again first"
        )
    if _OPEN_DELIVERIES in lake.notes:
        settle(lake, [Delivery(**entry) for entry in lake.notes[_OPEN_DELIVERIES]])


def get_undelivered_events(
    lake: Lake, log: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Recover open deliveries, then return events not marked as exported in the log or ledger."""
    recover_open_deliveries(lake)
    return exports.pending_events(log, since).join(
        lake.read(EXPORT_LEDGER), "id", "left_anti"
    )


def deliver(lake: Lake, delivery: Delivery, records: DataFrame) -> Delivery:
    """Write ``records`` to the delivery's targets and mark them as exported.

    A failed client write is recorded and raised, and marks no events. A failed backup is recorded.
    """
    delivery = delivery.shaped_like(records)
    lake.publish(notes={_OPEN_DELIVERIES: [asdict(delivery)]})
    try:
        write(delivery, CLIENT, records)
    except _WRITE_ERRORS as error:
        failure = _rows(
            lake.spark, [delivery.without_files(CLIENT, _summarize_error(error))]
        )
        lake.publish(
            _append_to_manifest(lake, [failure]), notes={_OPEN_DELIVERIES: None}
        )
        raise
    [committed] = settle(lake, [delivery])
    return committed


def deliver_concurrently(
    lake: Lake,
    deliveries: Sequence[Delivery],
    load_records: Callable[[Delivery], DataFrame],
) -> None:
    """Write deliveries concurrently and commit them together.

    Each target is a separate job, so a failure is recorded without blocking the others. Events
    stay pending unless their client's target was written.
    """
    lake.publish(notes={_OPEN_DELIVERIES: list(map(asdict, deliveries))})

    def write_targets(delivery: Delivery) -> dict[str, str | None]:
        records = load_records(delivery)
        return {
            target: _capture_error(write, delivery, target, records)
            for target in delivery.roots
        }

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        _publish(lake, deliveries, list(pool.map(write_targets, deliveries)))


def write(delivery: Delivery, target: str, records: DataFrame) -> None:
    """Append ``records`` to one target's directory."""
    write_records(
        records, delivery.roots[target], delivery.file_format, delivery.folders_by
    )


def settle(lake: Lake, deliveries: Sequence[Delivery], *also: Change) -> list[Delivery]:
    """Back up the clients' files, then atomically publish the manifest, ledger and ``also``.

    Returns the deliveries with only their successful targets.
    """

    def back_up(delivery: Delivery) -> dict[str, str | None]:
        if error := _capture_error(files.exists, lake.spark, delivery.roots[CLIENT]):
            return dict.fromkeys(delivery.roots, error)
        needs_backup = BACKUP in delivery.roots
        return (
            {BACKUP: _capture_error(_backfill_backup, lake.spark, delivery)}
            if needs_backup
            else {}
        )

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        return _publish(lake, deliveries, list(pool.map(back_up, deliveries)), also)


def retry_failed_backups(lake: Lake) -> None:
    """Retry failed backups by copying from the client's files, and append their manifest rows."""
    for note_key in [
        key for key in lake.notes if key.startswith(_PENDING_BACKUP_PREFIX)
    ]:
        delivery = Delivery(**lake.notes[note_key])
        _backfill_backup(lake.spark, delivery)
        backup = replace(delivery, roots={BACKUP: delivery.roots[BACKUP]})
        manifest = _append_to_manifest(
            lake, [_aggregate_file_stats(_scan_delivered_records(lake.spark, [backup]))]
        )
        _leave_manifest(lake, manifest, backup)
        lake.publish(manifest, notes={note_key: None})


def manifest_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up several manifest rows into one."""
    return [
        F.sum("event_count").alias("event_count"),
        F.min("range_start").alias("range_start"),
        F.max("range_end").alias("range_end"),
    ]


def _publish(
    lake: Lake,
    deliveries: Sequence[Delivery],
    errors: Sequence[Mapping[str, str | None]],
    also: Iterable[Change] = (),
) -> list[Delivery]:
    results = []
    zero_count_rows = []
    notes = {_OPEN_DELIVERIES: None}
    for delivery, error in zip(deliveries, errors):
        roots = {
            target: root
            for target, root in delivery.roots.items()
            if not error.get(target)
        }
        results.append(replace(delivery, roots=roots))
        zero_count_rows += [
            delivery.without_files(*outcome) for outcome in error.items() if outcome[1]
        ]
        if CLIENT in roots and error.get(BACKUP):
            notes[f"{_PENDING_BACKUP_PREFIX}{delivery.roots[BACKUP]}"] = asdict(
                delivery
            )

    delivered = _scan_delivered_records(lake.spark, results).persist()
    try:
        client_records = delivered.filter(col("target") == CLIENT)
        ledger = lake.append(
            EXPORT_LEDGER,
            client_records.withColumnRenamed("export_time", "delivered_at"),
        )
        if not ledger.added:
            empty_deliveries = [d for d in results if CLIENT in d.roots]
            zero_count_rows += [
                d.without_files(target) for d in empty_deliveries for target in d.roots
            ]
        zero_count_dfs = [_rows(lake.spark, zero_count_rows)] if zero_count_rows else []
        manifest = _append_to_manifest(
            lake, [_aggregate_file_stats(delivered), *zero_count_dfs]
        )
    finally:
        delivered.unpersist()
    for delivery in results:
        _leave_manifest(lake, manifest, delivery)
    lake.publish(manifest, ledger, *also, notes=notes)
    return results


def _backfill_backup(spark: SparkSession, delivery: Delivery) -> None:
    missing = delivery.read(spark).join(delivery.read(spark, BACKUP), "id", "left_anti")
    write(delivery, BACKUP, missing.select(*delivery.columns))


def _scan_delivered_records(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the columns needed for the ledger and manifest, with one scan per format and target."""
    created_at = col("created_at").cast("timestamp")
    scans = []
    dimensions = {"client_id": col("client_id"), "hour": floor_time(created_at, 3600)}
    for file_format in sorted({delivery.file_format for delivery in deliveries}):
        first, *rest = (d for d in deliveries if d.file_format == file_format)
        for target in {CLIENT}.union(first.roots, *(d.roots for d in rest)):
            records = first.read(spark, target, *rest).select(
                *("id", "export_id", "export_time", "target", "file_path", "file_size"),
                created_at.alias("created_at"),
                lit(file_format).alias("format"),
                lit(first.site_id).alias("site_id"),
                lit(first.roots.get(target, "")).alias("root"),
                *(
                    (value if name in first.manifest_by else lit(None)).alias(name)
                    for name, value in dimensions.items()
                ),
            )
            scans.append(records)
    return reduce(DataFrame.union, scans)


def _aggregate_file_stats(delivered: DataFrame) -> DataFrame:
    keys = [
        "export_id",
        "export_time",
        "target",
        "client_id",
        "hour",
        "format",
        "site_id",
        "root",
    ]
    folder = regexp_replace("file_path", "/[^/]*$", "")
    location = when(F.min(folder) == F.max(folder), F.min(folder)).otherwise(
        col("root")
    )
    return (
        delivered.groupBy(*keys, "file_path", "file_size")
        .agg(
            count("*").alias("event_count"),
            F.min("created_at").alias("range_start"),
            F.max("created_at").alias("range_end"),
        )
        .groupBy(*keys)
        .agg(
            *manifest_aggregates(),
            location.alias("location"),
            F.sum("file_size").alias("size_bytes"),
        )
        .withColumn("success", lit(True))
    )


def _rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _append_to_manifest(lake: Lake, dfs: list[DataFrame]) -> Change:
    """Append ``dfs`` to the manifest, filling missing columns with null."""

    def align_schema(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in EXPORT_MANIFEST.columns.items()
            )
        )

    return lake.append(EXPORT_MANIFEST, reduce(DataFrame.union, map(align_schema, dfs)))


def _leave_manifest(lake: Lake, manifest: Change, delivery: Delivery) -> None:
    """Write a sidecar manifest to each target, under a name that data readers ignore.

    For single-tenant deliveries it stays in the lake, since it also contains other tenants' rows.
    """
    for target, root in delivery.roots.items():
        if delivery.client_id is None and not files.exists(
            lake.spark, f"{root}/_manifest/*.json"
        ):
            rows = lake.staged(manifest).filter(col("target") == target).drop("month")
            rows.write.options(**write_options("json")).json(
                f"{root}/_manifest", mode="append"
            )


def _capture_error(func: Callable, *args) -> str | None:
    try:
        func(*args)
    except _WRITE_ERRORS as error:
        return _summarize_error(error)
    return None


def _summarize_error(error: Exception) -> str:
    """Return the error message without its Java stack trace."""
    return str(error).partition("\n\tat ")[0]
