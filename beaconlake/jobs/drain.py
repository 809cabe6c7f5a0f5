"""Drain the backlog as consecutive exports, in independently committed batches called waves.

Export numbers are assigned once, and that plan is stored before anything is written. Each wave
writes only the events missing from its directories, and is removed from the plan in the commit that
marks them as exported. An interruption loses at most part of one wave and never changes numbering.
"""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnull,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)

from beaconlake.jobs import delivery as deliveries
from beaconlake.jobs.delivery import CLIENT, OPEN_DRAIN, Delivery
from beaconlake.jobs.export import ExportSettings, with_export_id
from beaconlake.operators import exports
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import DRAIN_PLAN, EXPORT_LEDGER

EXPORTS_PER_WAVE = 2000


def drain_backlog(
    lake: Lake,
    log: DataFrame,
    settings: ExportSettings,
    now: datetime,
    events_per_export: int = exports.EVENTS_PER_EXPORT,
    exports_per_wave: int = EXPORTS_PER_WAVE,
) -> Delivery:
    """Deliver all pending events, oldest first, in exports of ``events_per_export`` events.

    Each export is a ``wave=/export_id=`` partition of the returned delivery. An interrupted drain
    resumes with its original settings, and newly arrived events get the next export numbers.
    """
    lake.refresh()
    if OPEN_DRAIN not in lake.notes:
        deliveries.recover_open_deliveries(lake)
        schema_df = _build_export_records(log.withColumn("export_no", lit(0)), "")
        new_delivery = settings.delivery(now, folders_by=["export_id"]).shaped_like(
            schema_df
        )
        lake.publish(
            notes={
                OPEN_DRAIN: {"delivery": asdict(new_delivery), "exports": 0, "waves": 0}
            }
        )
    drain = Delivery(**lake.notes[OPEN_DRAIN]["delivery"])
    _deliver_waves(lake, log, drain)
    _plan_drain(lake, log, events_per_export, exports_per_wave)
    _deliver_waves(lake, log, drain)
    lake.publish(notes={OPEN_DRAIN: None})
    return drain


def _plan_drain(
    lake: Lake, log: DataFrame, events_per_export: int, exports_per_wave: int
) -> None:
    state = lake.notes[OPEN_DRAIN]
    pending = exports.pending_events(log).join(
        lake.read(EXPORT_LEDGER), "id", "left_anti"
    )
    numbered = exports.with_export_numbers(
        pending.select("id", "created_at"), events_per_export
    ).withColumns(
        {
            "export_no": col("export_no") + state["exports"],
            "wave": ceil(col("export_no") / exports_per_wave) + state["waves"],
        }
    )
    plan = lake.append(DRAIN_PLAN, numbered)
    if plan.added:
        totals = F.max("export_no").alias("exports"), F.max("wave").alias("waves")
        updated_state = state | lake.staged(plan).agg(*totals).first().asDict()
        lake.publish(plan, notes={OPEN_DRAIN: updated_state})


def _deliver_waves(lake: Lake, log: DataFrame, drain: Delivery) -> None:
    for wave_no in sorted(lake.partitions(DRAIN_PLAN), key=int):
        roots = {
            target: f"{root}/wave={wave_no}" for target, root in drain.roots.items()
        }
        wave = replace(drain, roots=roots)
        planned = lake.read(DRAIN_PLAN, [wave_no])
        unwritten = planned.join(wave.read(lake.spark), "id", "left_anti").select(
            "id", "export_no"
        )
        events = _filter_to_wave_time_range(planned, exports.pending_events(log)).join(
            broadcast_if_small(unwritten), "id"
        )
        rebalanced = events.hint("rebalance", "export_no")
        deliveries.write(
            wave, CLIENT, _build_export_records(rebalanced, wave.export_id)
        )
        deliveries.settle(lake, [wave], lake.delete(DRAIN_PLAN, [wave_no]))


def _filter_to_wave_time_range(planned: DataFrame, log: DataFrame) -> DataFrame:
    """Prune the log to the contiguous time range that the wave covers."""
    micros = unix_micros("created_at")
    *time_range, has_nulls = planned.agg(
        F.min(micros), F.max(micros), F.max(micros.isNull())
    ).first()
    start, end = (timestamp_micros(lit(bound).cast("long")) for bound in time_range)
    bounds = {"created_at": (start, end), "ingest_date": (to_date(start), to_date(end))}
    for name in bounds.keys() & log.columns:
        log = log.filter(
            col(name).between(*bounds[name]) | (isnull(name) & lit(has_nulls))
        )
    return log


def _build_export_records(numbered: DataFrame, export_id: str) -> DataFrame:
    return exports.export_records(with_export_id(numbered, export_id), "export_id")
