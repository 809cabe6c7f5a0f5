"""Shared streaming sink that commits each micro-batch to the lake exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.sources.files import scratch_scope
from beaconlake.sources.lake import Change, Lake


def get_checkpoint_dir(lake: Lake) -> str:
    """Return the checkpoint directory for streams that write to ``lake``."""
    return f"{lake.root}/_checkpoints"


def build_lake_writer(
    stream_df: DataFrame,
    lake: Lake,
    stream_name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
) -> DataStreamWriter:
    """Build a writer that publishes ``build_changes(batch_df)`` for every micro-batch.

    The batch ID is committed together with the changes, so a batch that Spark replays after a
    restart is not applied twice. The caller sets a trigger and starts the query.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress_key = f"stream/{stream_name}/{query_id}"
        lake.refresh()
        if batch_id <= lake.notes.get(progress_key, -1):
            # Stateful aggregations must still consume the replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Without caching, every action, even on one column, would reread the whole source batch.
        batch_df.persist()
        try:
            with scratch_scope(lake.spark):
                lake.publish(*build_changes(batch_df), notes={progress_key: batch_id})
        finally:
            batch_df.unpersist()

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{get_checkpoint_dir(lake)}/{stream_name}")
        .foreachBatch(commit_batch)
    )
