"""Performance analysis plans for load tests and monitoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.operators import load_tests, monitoring
from beaconlake.sources import files
from beaconlake.sources.inputs import read_table


def load_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput, success rate, batch size, and mean and p95 latency per load step."""
    steps, requests = _read_load_test_tables(spark, data_dir)
    return load_tests.with_p95(
        load_tests.step_statistics(steps, requests), requests
    ).select(
        *(
            "step_id",
            "run_id",
            "target_eps",
            "successes",
            "failures",
            "success_percent",
        ),
        *("total_events", "actual_eps", "avg_batch_size", "avg_ms", "max_ms", "p95_ms"),
    )


def load_limit_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's maximum reliable throughput and the load at which it starts to degrade."""
    return load_tests.run_limits(*_read_load_test_tables(spark, data_dir))


def load_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per phased test, whether the platform can handle a client's six events per second."""
    return load_tests.readiness(*_read_load_test_tables(spark, data_dir))


def compute_worker_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worker-observed latency per step and flag the steps that reached the limit."""
    return load_tests.worker_latency(read_table(spark, data_dir, "load_requests"))


def capacity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the monthly events, revenue and clients each run's reliable throughput supports."""
    return load_tests.capacity(*_read_load_test_tables(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per load level, across all runs."""
    return load_tests.latency_quantiles(*_read_load_test_tables(spark, data_dir))


def fit_latency_vs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on load per run and estimate the load at 200 ms."""
    return load_tests.latency_fit(*_read_load_test_tables(spark, data_dir))


def write_monitor_analysis(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Write a JSON report of response times and growth for each monitoring run.

    ``report_dir`` must not exist yet. Returns the report read back from storage.
    """
    analysis = monitoring.run_analysis(read_table(spark, data_dir, "monitor_snapshots"))
    report_dir = report_dir or files.new_scratch_dir(spark, "report")
    analysis.write.json(report_dir, ignoreNullFields=False)
    return spark.read.json(report_dir, analysis.schema)


def monitor_cpu_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU usage of the API and database containers per monitoring run."""
    return monitoring.cpu_by_service(read_table(spark, data_dir, "monitor_snapshots"))


def monitor_growth_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in stored event count between consecutive monitoring snapshots."""
    return monitoring.growth_deltas(read_table(spark, data_dir, "monitor_snapshots"))


def _read_load_test_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table) for table in ("load_steps", "load_requests")
    ]
