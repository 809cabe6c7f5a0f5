"""Replay the per-address sliding-window rate limiter over a request log.

Rejected requests consume no quota, so each decision depends on earlier ones and cannot be
expressed as a window function. The algorithm minimizes the sequential work:

1. Counts per address and minute identify the minutes in which no request can be rejected. These
   need no further checks and split even a hot address into independent segments (``_stretch``).
2. Requests in the remaining minutes are sorted and packed into bounded-size blocks, in parallel.
3. Each segment is replayed block by block. The replay skips rejected requests by binary search
   and emits only admitted ones, so the output per minute is bounded by the highest limit.
   A segment too large for one task is replayed in iterations (``leg``) that carry history forward.
4. Each request is then checked against the admissions for its minute, again in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    inline,
    lead,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from beaconlake.functions.addresses import rate_limit_key
from beaconlake.functions.numbers import null_as_false
from beaconlake.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from beaconlake.operators import rate_replay
from beaconlake.operators.joins import join_null_safe, broadcast_if_small
from beaconlake.operators.ordering import with_window_columns
from beaconlake.sources.files import materialize

# Requests allowed per minute and address, by path prefix. All prefixes share one history.
RATE_LIMITS = {"/api/v1/admin/": 30, "/api/v1/config/": 60, "/pixel/": 100}

# Requests per replay iteration (800 MB when packed). Must be at least the Arrow batch size.
REQUESTS_PER_LEG = 50_000_000

_SEGMENT_KEY = ["address", "_stretch"]
_ARRIVAL_ORDER = ["_at", "access_id"]


def request_address() -> Column:
    """Return the address used as the rate limit key for an access log row."""
    return rate_limit_key(col("x_forwarded_for"), col("x_real_ip"), col("peer_ip"))


def with_limits(
    access_log: DataFrame, limits: Mapping[str, int] = RATE_LIMITS
) -> DataFrame:
    """Add ``address`` and the ``rate_limit`` of the first matching prefix (0 if none matches)."""
    matches = [
        when(col("path").startswith(prefix), limit) for prefix, limit in limits.items()
    ]
    return access_log.withColumns(
        {"address": request_address(), "rate_limit": coalesce(*matches, lit(0))}
    )


def apply_rate_limits(requests: DataFrame) -> DataFrame:
    """Add ``admitted`` and ``retry_after`` to the output of :func:`with_limits`."""
    ts = unix_micros("received_at")
    timed = requests.withColumns(
        {"_at": ts, "_minute": ts - pmod(ts, lit(MICROS_PER_MINUTE))}
    )
    admissions = _compute_admissions(timed.filter(col("rate_limit") > 0))
    is_rejected = null_as_false(
        (col("rate_limit") > 0) & ~array_contains("_ids", col("access_id"))
    )
    cutoff = col("_at") - MICROS_PER_MINUTE
    # Find the first admission at or after the cutoff. A higher-order function would prevent codegen.
    position = array_position(sort_array(array_append("_times", cutoff)), cutoff)
    oldest_admission = try_element_at("_times", position.cast("int"))
    retry_after = floor((oldest_admission - cutoff) / MICROS_PER_SECOND) + 1
    return join_null_safe(
        timed, broadcast_if_small(admissions), ["address", "_minute"], "left"
    ).select(
        *requests.columns,
        (~is_rejected).alias("admitted"),
        when(is_rejected, retry_after).otherwise(0).cast("int").alias("retry_after"),
    )


def offered_load(access_log: DataFrame) -> DataFrame:
    """For each request, count its address's requests in the trailing minute, bounds inclusive.

    Uses a running sum: each request adds 1 on arrival, reads the sum after all arrivals with the
    same timestamp, and subtracts 1 a minute later.
    """
    ts = unix_micros("received_at")
    deltas = array(
        *(
            struct(delta_ts.alias("at"), lit(delta).alias("change"))
            for delta_ts, delta in [(ts, 1), (ts, 0), (ts + MICROS_PER_MINUTE, -1)]
        )
    )
    running_totals = with_window_columns(
        access_log.select(
            "access_id", request_address().alias("address"), "received_at"
        ).select("access_id", "address", inline(deltas)),
        ["address"],
        ["at", -col("change"), "access_id"],
        running={"offered": col("change")},
    )
    return running_totals.filter(col("change") == 0).select(
        "access_id", "address", "offered"
    )


def _find_replay_segments(limited_requests: DataFrame) -> DataFrame:
    """Return the minutes that need a replay, with a per-address segment number (``_stretch``).

    A minute is ``calm`` if its request count plus the previous minute's is within its lowest limit.
    A segment is a run of non-calm minutes plus the preceding calm one, which seeds the history.
    """
    window = Window.partitionBy("address").orderBy("_minute")
    rolling_count = F.sum("requests").over(window.rangeBetween(-MICROS_PER_MINUTE, 0))
    follows_gap = rolling_count == col("requests")
    return (
        limited_requests.groupBy("address", "_minute")
        .agg(count("*").alias("requests"), F.min("rate_limit").alias("lowest_limit"))
        .withColumns(
            {"calm": rolling_count <= col("lowest_limit"), "fresh": follows_gap}
        )
        .withColumns(
            {
                "_stretch": count_if(col("calm") | col("fresh")).over(window),
                "leads": lead(~col("calm") & ~col("fresh"), default=False).over(window),
            }
        )
        .filter(~col("calm") | col("leads"))
        .select("address", "_minute", "_stretch")
    )


def _blocks(limited_requests: DataFrame) -> DataFrame:
    replay_minutes = broadcast_if_small(_find_replay_segments(limited_requests))
    return (
        join_null_safe(
            limited_requests, replay_minutes, ["address", "_minute"], "inner"
        )
        .select(*rate_replay.REQUEST_COLUMNS)
        .repartitionByRange("address", *_ARRIVAL_ORDER)
        .sortWithinPartitions("address", *_ARRIVAL_ORDER)
        .mapInArrow(rate_replay.pack, rate_replay.BLOCK_SCHEMA)
    )


def _compute_admissions(limited_requests: DataFrame) -> DataFrame:
    """Return each replayed minute's admitted ``_ids`` and the admission ``_times`` affecting it."""
    blocks = _blocks(limited_requests)
    if limited_requests.count() <= REQUESTS_PER_LEG:
        return _replay_iteration(blocks, None).drop("_stretch")

    running_totals = with_window_columns(
        materialize(blocks),
        _SEGMENT_KEY,
        _ARRIVAL_ORDER,
        running={"requests": col("size")},
    )
    iteration_id = floor((col("requests") - col("size")) / REQUESTS_PER_LEG)
    partitioned_blocks = materialize(
        running_totals.withColumn("leg", iteration_id), "leg"
    )
    previous, paths = None, []
    for iteration in range((partitioned_blocks.agg(F.max("leg")).first()[0] or 0) + 1):
        previous = _replay_iteration(
            partitioned_blocks.filter(col("leg") == iteration), previous
        )
        paths += previous.inputFiles()

    def merge_arrays(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    parts = limited_requests.sparkSession.read.schema(
        rate_replay.ADMISSIONS_SCHEMA
    ).parquet(*paths)
    return parts.groupBy("address", "_minute").agg(
        merge_arrays("_ids"), merge_arrays("_times")
    )


def _replay_iteration(blocks: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Compute one iteration's admissions for every segment, resuming from ``previous``."""
    if previous is None:
        blocks = blocks.withColumn("history", lit(None).cast("array<bigint>"))
    else:
        histories = previous.groupBy(*_SEGMENT_KEY).agg(
            max_by("_times", "_minute").alias("history")
        )
        blocks = join_null_safe(
            blocks, broadcast_if_small(histories), _SEGMENT_KEY, "left"
        )
    return materialize(
        blocks.repartition(*_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, *_ARRIVAL_ORDER)
        .mapInArrow(rate_replay.replay, rate_replay.ADMISSIONS_SCHEMA)
    )
