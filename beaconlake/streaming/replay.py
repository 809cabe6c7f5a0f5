"""Backfill a streaming job from historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.operators.sizing import estimated_bytes
from beaconlake.sources import files
from beaconlake.sources.inputs import (
    TIME_ORDERED_TABLES,
    get_max_batch_bytes,
    read_input_stream,
)

# Arrival timestamp column for each input table.
ARRIVAL_TIME_COLUMNS = {
    "access_log": "received_at",
    "collect_requests": "received_at",
    "events_log": "created_at",
    "export_receipts": "uploaded_at",
    "service_logs": "logged_at",
}

StreamBuilder = Callable[[DataFrame], DataStreamWriter]


def replay(
    df: DataFrame, table: str, build_stream: StreamBuilder, num_chunks: int
) -> None:
    """Replay ``df`` through a stream in arrival order, in ``num_chunks`` chunks of similar size.

    The stream stops after each chunk and resumes from its checkpoint for the next, as it does
    when run by a scheduler. Rows with a null timestamp go in the first chunk.

    For ``TIME_ORDERED_TABLES``, each chunk is exactly one micro-batch, so the chunk count is
    increased if the size of the input files requires more batches.
    """
    spark = df.sparkSession
    if table in TIME_ORDERED_TABLES:
        num_chunks = max(
            num_chunks, math.ceil(estimated_bytes(df) / get_max_batch_bytes(spark))
        )
    arrival_time = unix_seconds(ARRIVAL_TIME_COLUMNS[table])
    probabilities = [index / num_chunks for index in range(1, num_chunks + 1)]
    relative_error = min(0.01, 0.05 / num_chunks)
    boundaries = df.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, relative_error
    )[:-1]
    chunk_index = _bucket_index(arrival_time, boundaries)
    with files.scratch_scope(spark):
        staging_dir = files.new_scratch_dir(spark, "inbox")
        df.withColumn("waiting", chunk_index).write.partitionBy("waiting").parquet(
            staging_dir
        )
        for index in range(len(boundaries) + 1):
            if files.exists(spark, f"{staging_dir}/waiting={index}"):
                files.move(
                    spark,
                    f"{staging_dir}/waiting={index}",
                    f"{staging_dir}/arrived-{index}",
                )
            writer = build_stream(
                read_input_stream(spark, f"{staging_dir}/arrived-*", table)
            )
            writer.trigger(availableNow=True).start().awaitTermination()


def _bucket_index(
    arrival_time: Column, boundaries: Sequence[float], offset: int = 0
) -> Column:
    """Count the sorted ``boundaries`` at or before ``arrival_time`` using binary search."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    left_index = _bucket_index(arrival_time, boundaries[:mid], offset)
    right_index = _bucket_index(arrival_time, boundaries[mid + 1 :], offset + mid + 1)
    return when(arrival_time >= boundaries[mid], right_index).otherwise(left_index)
