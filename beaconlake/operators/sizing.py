"""DataFrame size estimation and size-based repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SMALL_BYTES_PER_CORE = 1024 * 1024
_LARGE_BYTES_PER_CORE = 256 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few megabytes of Parquet are read by a single task but can take seconds to parse. Larger
    inputs already have enough splits and are not shuffled.
    """
    size = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(tasks)
        if tasks > 1 and size < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by ``keys`` while splitting skewed keys across partitions.

    A rebalance hint does this in one pass, but only splits keys larger than a full partition.
    That would leave most cores idle for a medium-sized input, so it is range-partitioned by
    ``keys`` and ``order_by`` instead, at the cost of a sampling pass.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        order_by
        and _SMALL_BYTES_PER_CORE < _input_bytes(df) / cores < _LARGE_BYTES_PER_CORE
    ):
        return df.repartitionByRange(*keys, *order_by)
    return df.hint("rebalance", *keys)


def _input_bytes(df: DataFrame) -> int:
    """Sum the source table sizes of ``df``. Unlike the plan estimate, joins do not inflate this."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
