"""Gateway request validation, and traffic reports by IP address and origin."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from beaconlake.functions.times import floor_time, seconds_between
from beaconlake.functions.web import (
    declared_too_large,
    is_json_content_type,
    origin_domain,
)
from beaconlake.operators.attribution import authorized_domains
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.ordering import with_window_columns
from beaconlake.operators.rate_limit import (
    RATE_LIMITS,
    apply_rate_limits,
    request_address,
    with_limits,
)
from beaconlake.operators.sizing import shuffle_partitions

COLLECT_PREFIX = "/collect"
ADMIN_PREFIX = "/api/v1/admin/"
PASSING_DECISIONS = ("forwarded", "preflight_allowed")

# Probability of abuse implied by each signal alone at its maximum value.
SIGNAL_WEIGHTS = {
    "refused_share": 0.9,
    "burstiness": 0.7,
    "regularity": 0.6,
    "denied_origin_share": 0.5,
    "admin_share": 0.4,
}
# Minimum score for each recommended action, most severe first.
ADVICE_SCORES = {"throttle": 0.7, "watch": 0.4}

# Request count at which an address's raw score is weighted by 0.5.
_HALF_CONFIDENCE_REQUESTS = 20
# The frequent-items sketch has a maximum error of 3.5 / capacity of the total row count.
_SKETCH_ITEMS_PER_HEAVY_ADDRESS = 40


def with_origin_allowed(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add an ``allowed`` flag for ``origin_domain``. An empty registry denies every origin."""
    allowed_domains = authorized_domains(registry).select(
        col("domain").alias("origin_domain"), lit(True).alias("allowed")
    )
    return df.join(broadcast_if_small(allowed_domains), "origin_domain", "left").fillna(
        {"allowed": False}
    )


def with_gateway_decision(access_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``decision`` per request, checking rate limit, then size, content type and origin."""
    is_collect = col("path").startswith(COLLECT_PREFIX)
    is_non_json_post = (col("http_method") == "POST") & ~is_json_content_type(
        col("content_type")
    )
    decision = (
        when(~col("admitted"), "rate_limited")
        .when(is_collect & declared_too_large(col("content_length")), "too_large")
        .when(is_collect & is_non_json_post, "bad_content_type")
        .when(_is_preflight() & col("allowed"), "preflight_allowed")
        .when(_is_preflight(), "preflight_denied")
        .otherwise("forwarded")
    )
    requests = apply_rate_limits(with_limits(access_log)).withColumn(
        "origin_domain", origin_domain(col("origin"))
    )
    return with_origin_allowed(requests, registry).withColumn("decision", decision)


def origin_traffic(access_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate cross-origin requests by origin domain and flag the domains the registry allows."""
    traffic = (
        access_log.filter(col("origin") != "")
        .groupBy(origin_domain(col("origin")).alias("origin_domain"))
        .agg(
            count("*").alias("requests"),
            count_if(_is_preflight()).alias("preflights"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    flagged = with_origin_allowed(traffic, registry)
    return flagged.select("origin_domain", "allowed", *traffic.columns[1:])


def heavy_hitter_addresses(access_log: DataFrame, min_share: float) -> DataFrame:
    """Find addresses with at least ``min_share`` of all requests, in one pass and bounded memory.

    Counts are approximate, with an error under a tenth of ``min_share``, so addresses just below
    the threshold are also returned.
    """
    share_threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    sketch_capacity = math.ceil(_SKETCH_ITEMS_PER_HEAVY_ADDRESS / min_share)
    top_k = call_function(
        "approx_top_k", request_address(), lit(num_candidates), lit(sketch_capacity)
    )
    # A single task merges the sketches, so their number must not grow with the input splits.
    return (
        access_log.coalesce(shuffle_partitions(access_log.sparkSession))
        .agg(top_k.alias("frequent"), count("*").alias("total_requests"))
        .select(inline("frequent").alias("address", "requests"), "total_requests")
        .filter(isnotnull("address"))
        .filter(col("requests") >= share_threshold * col("total_requests"))
    )


def abuse_scores(access_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute five abuse signals in [0, 1], a combined ``score`` and ``advice`` per address.

    ``burstiness`` is the peak requests per minute divided by the highest rate limit. ``regularity``
    is 1 for evenly spaced requests and 0 once inter-arrival times vary as much as in a Poisson
    process. Signals are combined as independent probabilities, and the score is damped for
    addresses with few requests.
    """
    lagged = with_window_columns(
        access_log.withColumn("address", request_address()).filter(
            isnotnull("address")
        ),
        ["address"],
        ["received_at", "access_id"],
        preceding={"previous_at": col("received_at")},
    )
    gap_seconds = seconds_between(col("previous_at"), col("received_at"))
    variation = try_divide(stddev_samp(gap_seconds), avg(gap_seconds))
    timing_stats = lagged.groupBy("address").agg(
        greatest(1 - variation, lit(0.0)).alias("regularity")
    )

    total_requests = F.sum("requests")
    peak_per_minute = F.max("requests")
    request_stats = (
        with_gateway_decision(access_log, registry)
        .groupBy("address", floor_time(col("received_at"), 60))
        .agg(
            count("*").alias("requests"),
            count_if(~col("admitted")).alias("refused"),
            count_if(isnotnull("origin_domain") & ~col("allowed")).alias("denied"),
            count_if(col("path").startswith(ADMIN_PREFIX)).alias("admin"),
        )
        .groupBy("address")
        .agg(
            total_requests.alias("requests"),
            peak_per_minute.alias("peak_per_minute"),
            (F.sum("refused") / total_requests).alias("refused_share"),
            (F.sum("denied") / total_requests).alias("denied_origin_share"),
            (F.sum("admin") / total_requests).alias("admin_share"),
            least(peak_per_minute / max(RATE_LIMITS.values()), lit(1.0)).alias(
                "burstiness"
            ),
        )
    )
    benign_prob = math.prod(
        1 - weight * col(signal) for signal, weight in SIGNAL_WEIGHTS.items()
    )
    confidence = col("requests") / (col("requests") + _HALF_CONFIDENCE_REQUESTS)
    advice_cases = [
        when(col("score") >= min_score, name)
        for name, min_score in ADVICE_SCORES.items()
    ]
    return (
        request_stats.join(timing_stats, "address")
        .withColumn("score", (1 - benign_prob) * confidence)
        .withColumn("advice", coalesce(*advice_cases, lit("allow")))
    )


def _is_preflight() -> Column:
    return col("http_method") == "OPTIONS"
