"""Export jobs: single exports, per-tenant bucket exports, and triggered exports."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    rtrim,
    substring_index,
    when,
)

from beaconlake.functions.text import folder_name
from beaconlake.functions.times import as_utc
from beaconlake.jobs.delivery import (
    BACKUP,
    CLIENT,
    Delivery,
    deliver,
    deliver_concurrently,
    new_export_id,
    settle,
    get_undelivered_events,
)
from beaconlake.operators import exports
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.sizing import repartition_for_write
from beaconlake.operators.tenants import (
    DEFAULT_EXPORT_FORMAT,
    EXPORT_FORMATS,
    check_settings,
)
from beaconlake.sources import files
from beaconlake.sources.lake import Lake

DEFAULT_SITE_ID = "default"


@dataclass(frozen=True)
class ExportSettings:
    """The targets (directories or bucket URIs) and file format of an export."""

    client_target: str
    backup_target: str | None = None
    file_format: str = DEFAULT_EXPORT_FORMAT
    site_id: str = DEFAULT_SITE_ID

    def __post_init__(self) -> None:
        if not self.client_target:
            raise ValueError("an export needs a client target")
        if self.file_format.lower() not in EXPORT_FORMATS:
            raise ValueError(
                f"format must be one of {EXPORT_FORMATS}, not {self.file_format!r}"
            )

    def delivery(self, now: datetime, **layout) -> Delivery:
        """Create a delivery to ``<target>/analytics/YYYY/MM/DD/<export id>``."""
        export_id, now = new_export_id(now), as_utc(now)
        roots = {
            target: f"{root.rstrip('/')}/analytics/{now:%Y/%m/%d}/{export_id}"
            for target, root in [
                (CLIENT, self.client_target),
                (BACKUP, self.backup_target),
            ]
            if root
        }
        file_format = self.file_format.lower()
        return Delivery(
            export_id, now.isoformat(), file_format, self.site_id, roots, **layout
        )


@dataclass(frozen=True)
class TenantBuckets:
    """Maps tenant buckets to arbitrary URIs in ``locations``, or by default to paths under ``root``."""

    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, bucket: Column) -> Column:
        """Return the bucket's path, or null if its name is null or empty."""
        overrides = from_json(
            lit(json.dumps(dict(self.locations))), "map<string,string>"
        )
        default_path = concat(lit(f"{self.root.rstrip('/')}/"), folder_name(bucket))
        return when(
            bucket != "", coalesce(rtrim(overrides[bucket], lit("/")), default_path)
        )


def export_pending(
    lake: Lake,
    log: DataFrame,
    settings: ExportSettings,
    now: datetime,
    *,
    since: datetime | None = None,
    limit: int | None = exports.EVENTS_PER_EXPORT,
    by_client: bool = False,
    with_client_id: bool = True,
) -> Delivery:
    """Deliver the oldest ``limit`` pending events (all of them if ``None``) as one export.

    ``by_client`` partitions the output by client. ``with_client_id=False`` drops ``client_id``.
    If no events are pending, only the manifest is written.
    """
    pending = get_undelivered_events(lake, log, since)
    events = pending if limit is None else exports.oldest_events(pending, limit)
    partition_cols = ["client"] if by_client else []
    events = events.withColumn("client", folder_name(col("client_id")))
    records = exports.export_records(events, *partition_cols)
    if not with_client_id:
        records = records.drop("client_id")
    if by_client:
        records = repartition_for_write(records, partition_cols, ["id"])
    delivery = settings.delivery(now, folders_by=partition_cols)
    if pending.isEmpty():
        return settle(lake, [delivery.shaped_like(records)])[0]
    return deliver(lake, delivery, records)


def export_on_triggers(
    lake: Lake,
    log: DataFrame,
    settings: ExportSettings,
    now: datetime,
    trigger_size: int = exports.TRIGGER_SIZE,
) -> Delivery:
    """For each ingested request of ``trigger_size`` events, export all events pending at that time.

    This produces many small exports, so they share files and each record carries its export id.
    """
    delivery = settings.delivery(now)
    events = get_undelivered_events(lake, log).filter(isnotnull("request_id"))
    triggers = exports.next_triggers(
        files.materialize(exports.request_sizes(events, trigger_size))
    )
    tagged = with_export_id(events.join(triggers, "request_id"), delivery.export_id)
    return deliver(
        lake, delivery, exports.export_records(tagged, "export_id", "export_time")
    )


def export_to_tenants(
    lake: Lake,
    log: DataFrame,
    tenants: DataFrame,
    buckets: TenantBuckets,
    now: datetime,
) -> str:
    """Deliver each tenant's pending events to its buckets in its format. Return the export id.

    Files go to ``<bucket>/analytics/YYYY/MM/DD/<export id>/<target>/<client>``. The log is read
    once and staged in per-client partitions; each target is then written independently, so one
    failure does not block the others. Tenants with invalid settings are skipped.
    """
    export_id, now, spark = new_export_id(now), as_utc(now), lake.spark
    routes = check_settings(tenants).filter("bucket_ok AND format_ok")
    routes = routes.select(
        "client_id",
        "format",
        folder_name(col("client_id")).alias("folder"),
        *(
            buckets.location(col(f"{target}_bucket")).alias(target)
            for target in (CLIENT, BACKUP)
        ),
    )
    routed = get_undelivered_events(lake, log).join(
        broadcast_if_small(routes), "client_id"
    )
    records = exports.export_records(
        repartition_for_write(routed, ["folder"], ["id"]), "folder"
    )
    schema_df = records.drop("folder")
    export_path = f"analytics/{now:%Y/%m/%d}/{export_id}"

    def build_delivery(route: Row) -> Delivery:
        targets = [target for target in (CLIENT, BACKUP) if route[target]]
        return Delivery(
            export_id,
            now.isoformat(),
            route["format"],
            DEFAULT_SITE_ID,
            {
                target: f"{route[target]}/{export_path}/{target}/{route['folder']}"
                for target in targets
            },
            manifest_by=["client_id"],
            client_id=route["client_id"],
        ).shaped_like(schema_df)

    with files.scratch_scope(spark):
        staging_dir = files.new_scratch_dir(spark, "tenants")
        records.write.partitionBy("folder").parquet(staging_dir)
        partitions = set(files.glob_names(spark, f"{staging_dir}/folder=*"))
        pending_routes = {
            r["client_id"]: r
            for r in routes.collect()
            if f"folder={r['folder']}" in partitions
        }

        def load_records(delivery: Delivery) -> DataFrame:
            folder = pending_routes[delivery.client_id]["folder"]
            return spark.read.schema(schema_df.schema).parquet(
                f"{staging_dir}/folder={folder}"
            )

        if pending_routes:
            deliver_concurrently(
                lake, list(map(build_delivery, pending_routes.values())), load_records
            )
    return export_id


def parse_export_number(export_id: Column) -> Column:
    """Extract the numeric suffix from the id of a drained or triggered export."""
    return substring_index(export_id, "_", -1).try_cast("bigint")


def with_export_id(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``export_id``, formatted as ``<prefix>_<export_no>``."""
    return df.withColumn("export_id", concat_ws("_", lit(prefix), "export_no"))
