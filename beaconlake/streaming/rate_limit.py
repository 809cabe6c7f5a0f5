"""Rate limiting for a live request stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.functions.times import MICROS_PER_MINUTE, micros_between
from beaconlake.operators.rate_limit import RATE_LIMITS, apply_rate_limits, with_limits
from beaconlake.sources.lake import Change, Lake
from beaconlake.sources.stored import RATE_HISTORY, RATE_REFUSALS
from beaconlake.streaming.sink import build_lake_writer


def rate_limit_stream(
    access: DataFrame, lake: Lake, limits: Mapping[str, int] = RATE_LIMITS
) -> DataStreamWriter:
    """Append rejected requests to ``RATE_REFUSALS``. Micro-batches must arrive in time order.

    State is stored in a table of requests admitted in the last minute of event time, so idle
    addresses expire automatically. Each micro-batch is evaluated together with this history. Keyed
    state would send all requests from a hot address to one task, causing skew exactly when rate
    limiting matters.
    """

    def build_changes(batch_df: DataFrame) -> list[Change]:
        new_requests = batch_df.withColumn("is_new", lit(True))
        all_requests = new_requests.unionByName(
            lake.read(RATE_HISTORY), allowMissingColumns=True
        )
        decisions = apply_rate_limits(all_requests.filter(col("rate_limit") > 0))
        max_received_at = all_requests.agg(F.max("received_at")).scalar()
        in_window = (
            micros_between(col("received_at"), max_received_at) <= MICROS_PER_MINUTE
        )
        return [
            lake.append(
                RATE_REFUSALS, decisions.filter(col("is_new") & ~col("admitted"))
            ),
            lake.replace(RATE_HISTORY, decisions.filter(col("admitted") & in_window)),
        ]

    requests = with_limits(access, limits).select(*RATE_HISTORY.columns)
    return build_lake_writer(requests, lake, "rate_limit", build_changes)
