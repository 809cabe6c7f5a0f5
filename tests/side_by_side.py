"""Run slow test cases concurrently, since planning a small Spark job uses only one core."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from beaconlake.sources.files import scratch_scope


@contextmanager
def started_side_by_side(
    spark: SparkSession, function: Callable, cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Run ``function`` on each case in a thread pool and yield the futures, keyed by case."""

    def run_case(case):
        with scratch_scope(spark):
            return function(case)

    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run_case, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
