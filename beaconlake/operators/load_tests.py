"""Load test statistics per step, worker and run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from beaconlake.functions.numbers import percent
from beaconlake.operators.billing import PRICE_PER_THOUSAND_EVENTS
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.ordering import value_at_rank
from beaconlake.sources.files import materialize

SUCCESS_STATUS = 200

# Minimum success rate for a step to count as reliable.
RELIABLE_PERCENT = 95
RELIABLE_PERCENT_THREADED = 98
# A step is degraded below this success rate or above this p95 latency.
DEGRADED_PERCENT = 98
DEGRADED_MS = 200
# Mean worker latency above which the load limit is considered reached.
LIMIT_MS = 1000
# Events per second for a single client, and the readiness thresholds for the phase at that rate.
CLIENT_EPS = 6
READY_PERCENT = 99
READY_EPS = 5.5
READY_MS = 100
# Projections assume 30-day months and this production speedup over the test machine.
SECONDS_PER_MONTH = 30 * 24 * 3600
PRODUCTION_FACTOR = 3

_MIN_VALUES_FOR_P95 = 20
_SKETCH_ACCURACY = 1000


def step_statistics(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Add counts, throughput and latency to each step. Metrics with no data default to 0."""
    latency = _value_if_succeeded("response_ms")
    batch_size = _value_if_succeeded("batch_size")
    metrics = requests.groupBy("step_id").agg(
        count_if(_succeeded()).alias("successes"),
        count_if(~_succeeded()).alias("failures"),
        percent(count_if(_succeeded()), count("*")).alias("success_percent"),
        F.sum(batch_size).alias("total_events"),
        avg(batch_size).alias("avg_batch_size"),
        avg(latency).alias("avg_ms"),
        F.max(latency).alias("max_ms"),
    )
    duration = col("duration_seconds")
    throughput = when(duration > 0, col("total_events") / duration).otherwise(0.0)
    return (
        steps.join(metrics, "step_id", "left")
        .fillna(0, metrics.columns[1:])
        .withColumn("actual_eps", throughput)
    )


def with_p95(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``p95_ms``: the latency at rank 0.95 * (n + 1) of n successes, or the max for small n."""
    histogram = requests.filter(_succeeded()).groupBy("step_id", "response_ms").count()
    p95 = value_at_rank(
        materialize(histogram),
        ["step_id"],
        ["response_ms"],
        col("count"),
        lambda n: when(n < _MIN_VALUES_FOR_P95, n).otherwise(95 * (n + 1) / 100),
    ).withColumnRenamed("quantile", "p95_ms")
    return steps.join(p95, "step_id", "left").fillna({"p95_ms": 0.0})


def run_peaks(step_stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Find the reliable step with the highest throughput in each run.

    If no step is reliable, all steps are considered. Ties go to the earliest step. ``extra_aggs``
    are additional aggregates over the run's steps.
    """
    is_threaded = col("test_kind") == "threaded"
    threshold = when(is_threaded, RELIABLE_PERCENT_THREADED).otherwise(RELIABLE_PERCENT)
    is_unreliable = col("success_percent") < threshold
    sort_key = struct(is_unreliable, -col("actual_eps"), "started_at", "step_id")
    return step_stats.groupBy("run_id").agg(
        count("*").alias("step_count"),
        F.sum("total_events").alias("total_events"),
        min_by("step_id", sort_key).alias("peak_step_id"),
        min_by("actual_eps", sort_key).alias("max_reliable_eps"),
        *extra_aggs,
    )


def run_limits(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each run's peak throughput, first degraded target rate, and peak CPU and memory."""
    is_degraded = (col("success_percent") < DEGRADED_PERCENT) | (
        col("p95_ms") > DEGRADED_MS
    )
    degradation_eps = min_by(
        "target_eps", when(is_degraded, struct("started_at", "step_id"))
    )
    return run_peaks(
        with_p95(step_statistics(steps, requests), requests),
        degradation_eps.alias("degradation_eps"),
        F.max("cpu_percent").alias("max_cpu"),
        F.max("memory_percent").alias("max_memory"),
    )


def capacity(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate monthly events, revenue and client capacity from each run's reliable throughput."""
    throughput = col("max_reliable_eps")
    monthly_events = throughput * SECONDS_PER_MONTH
    monthly_revenue = monthly_events / 1000 * float(PRICE_PER_THOUSAND_EVENTS)
    return run_peaks(step_statistics(steps, requests)).select(
        "run_id",
        throughput,
        monthly_events.alias("monthly_events"),
        monthly_revenue.alias("monthly_revenue"),
        floor(throughput / CLIENT_EPS).alias("clients_supported"),
        (monthly_events * PRODUCTION_FACTOR).alias("production_events"),
        (monthly_revenue * PRODUCTION_FACTOR).alias("production_revenue"),
    )


def readiness(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Check each phased step at the single-client rate against the readiness thresholds."""
    single_client_steps = steps.filter(
        (col("test_kind") == "phased") & (col("target_eps") == CLIENT_EPS)
    )
    return (
        step_statistics(single_client_steps, requests)
        .select(
            "step_id",
            "run_id",
            "success_percent",
            "actual_eps",
            "avg_ms",
            (col("success_percent") >= READY_PERCENT).alias("success_ok"),
            (col("actual_eps") >= READY_EPS).alias("throughput_ok"),
            (col("avg_ms") <= READY_MS).alias("latency_ok"),
        )
        .withColumn(
            "ready", col("success_ok") & col("throughput_ok") & col("latency_ok")
        )
    )


def worker_latency(requests: DataFrame) -> DataFrame:
    """Compute the unweighted mean and the maximum of per-worker mean latency for each step."""
    worker_stats = requests.groupBy("step_id", "worker").agg(
        count("*").alias("requests"),
        count_if(_succeeded()).alias("successes"),
        avg(_value_if_succeeded("response_ms")).alias("mean_ms"),
    )
    valid_mean_ms = when(col("mean_ms") > 0, col("mean_ms"))
    limit_reached = (col("success_percent") < RELIABLE_PERCENT) | (
        col("avg_worker_ms") > LIMIT_MS
    )
    return (
        worker_stats.groupBy("step_id")
        .agg(
            count("*").alias("workers"),
            zeroifnull(avg(valid_mean_ms)).alias("avg_worker_ms"),
            zeroifnull(F.max(valid_mean_ms)).alias("slowest_worker_ms"),
            percent(F.sum("successes"), F.sum("requests")).alias("success_percent"),
        )
        .withColumn("limit_reached", limit_reached)
    )


def latency_quantiles(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per test kind and target rate, within 0.1% rank error."""
    percentiles = percentile_approx("response_ms", [0.5, 0.95, 0.99], _SKETCH_ACCURACY)
    output_cols = ("p50_ms", "p95_ms", "p99_ms")
    return (
        _successes_with_step(
            steps.select("step_id", "test_kind", "target_eps"), requests
        )
        .groupBy("test_kind", "target_eps")
        .agg(count("*").alias("successes"), percentiles.alias("quantiles"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(output_cols)}
        )
        .drop("quantiles")
    )


def latency_fit(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Fit a linear regression of latency on target rate per run and estimate the rate at 200 ms."""
    latency = col("response_ms")
    target_eps = col("target_eps")
    has_variance = F.min(latency) < F.max(latency)
    slope = col("slope")
    intercept = col("intercept_ms")
    return (
        _successes_with_step(steps.select("step_id", "run_id", "target_eps"), requests)
        .groupBy("run_id")
        .agg(
            count("*").alias("points"),
            regr_intercept(latency, target_eps).alias("intercept_ms"),
            when(has_variance, regr_slope(latency, target_eps))
            .otherwise(0.0)
            .alias("slope"),
            when(has_variance, regr_r2(latency, target_eps)).alias("r_squared"),
            (F.min(target_eps) < F.max(target_eps)).alias("has_two_loads"),
        )
        .filter("has_two_loads")
        .drop("has_two_loads")
        .withColumn("eps_at_200ms", when(slope > 0, (DEGRADED_MS - intercept) / slope))
    )


def _succeeded() -> Column:
    return col("http_status").eqNullSafe(SUCCESS_STATUS)


def _value_if_succeeded(column: str) -> Column:
    return when(_succeeded(), col(column))


def _successes_with_step(steps: DataFrame, requests: DataFrame) -> DataFrame:
    return requests.filter(_succeeded()).join(broadcast_if_small(steps), "step_id")
