"""Test that operators return exact results and distribute work across tasks under data skew."""

from __future__ import annotations

import statistics
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lit, spark_partition_id

from beaconlake.operators import rate_limit, rate_replay, sizing, visitors
from beaconlake.operators.ordering import value_at_rank, with_window_columns
from beaconlake.sources.files import materialize
from tests.compare import assert_same_rows, column, collect_records
from tests.models.gateway import simulate_rate_limiter
from tests.tables import make_access_row, to_dataframe, make_event


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have a null key and most of those have a null time."""
    return spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, null, id % 301) AS key",
        "if(id % 5 = 0, hash(id) % 50, null) AS time",
        "if(id % 1999 = 0, id, null) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_window_columns_matches_native_window_functions(skewed, keys):
    actual_df = with_window_columns(
        skewed,
        keys,
        ["time", "id"],
        running={"sum": col("id")},
        overall={"size": lit(1)},
        preceding={"previous": col("id"), "last_rare": col("rare")},
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("id").over(group_window.orderBy("time", "id")),
            "size": count("*").over(group_window),
            "previous": last("id").over(preceding_window),
            "last_rare": last("rare", ignorenulls=True).over(preceding_window),
        }
    )
    assert_same_rows(actual_df, collect_records(expected_df))


def test_hot_key_is_distributed_across_partitions(skewed, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_window_columns(
        skewed, ["key"], ["time", "id"], running={"n": lit(1)}
    )
    rows = collect_records(numbered_df.withColumn("task", spark_partition_id()))
    hot_key_partitions = [row["task"] for row in rows if row["key"] is None]
    assert max(map(hot_key_partitions.count, set(hot_key_partitions))) < 0.4 * len(
        hot_key_partitions
    )


def test_quantiles_count_repeated_values(spark):
    rng = Random(5)
    values = [round(rng.expovariate(0.01)) for _ in range(4000)] + [100] * 2000
    values_df = spark.createDataFrame(
        [("a", v) for v in values], "key string, value int"
    )
    p95_df = value_at_rank(
        values_df.groupBy("key", "value").count(),
        ["key"],
        ["value"],
        col("count"),
        lambda size: 0.95 * (size + 1),
    )
    assert column(p95_df, "quantile") == [
        pytest.approx(statistics.quantiles(values, n=20)[-1])
    ]


@pytest.mark.parametrize(
    "limits, seconds",
    [
        (rate_limit.RATE_LIMITS, 600),
        (rate_limit.RATE_LIMITS, 2),
        ({"/a": 2, "/b": 3}, 400_000),
    ],
    ids=["flood", "ties", "near the limit"],
)
@pytest.mark.parametrize("in_legs", [False, True])
def test_rate_limiter_matches_sequential_replay(
    spark, with_settings, monkeypatch, limits, seconds, in_legs
):
    if in_legs:
        with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
        monkeypatch.setattr(rate_limit, "REQUESTS_PER_LEG", 2500)
    rng = Random(6)
    rows = [
        make_access_row(n, rng.randrange(seconds * 2) / 2, rng.choice(list(limits)))
        | {"peer_ip": rng.choice([None, None, None, "10.0.0.1"])}
        for n in range(12_000)
    ]
    result_df = rate_limit.apply_rate_limits(
        rate_limit.with_limits(to_dataframe(spark, "access_log", rows), limits)
    )
    retry_after_by_id = {
        row["access_id"]: row["retry_after"] for row in collect_records(result_df)
    }
    assert retry_after_by_id == {
        row["access_id"]: row["retry_after"]
        for row in simulate_rate_limiter(rows, limits)
    }
    assert 0 < sum(map(bool, retry_after_by_id.values())) < len(rows)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-12, 12), st.integers(0, 1), st.integers(1, 4)),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_replay_is_independent_of_batch_boundaries(arrivals, batch_size):
    timestamps = sorted(20_000_000 * step + micros for step, micros, _ in arrivals)
    requests = np.array(
        [timestamps, range(len(timestamps)), [limit for _, _, limit in arrivals]]
    )
    admitted_ids = []
    for ts, request_id, limit in requests.T:
        if (
            sum(ts - timestamps[prior_id] <= 60_000_000 for prior_id in admitted_ids)
            < limit
        ):
            admitted_ids.append(request_id)

    minute_buckets = [ts - ts % 60_000_000 for ts in timestamps]
    columns = [
        ["a"] * len(timestamps),
        [0] * len(timestamps),
        minute_buckets,
        *requests,
    ]
    batches = pa.table(columns, names=rate_replay.REQUEST_COLUMNS).to_batches(
        batch_size
    )
    blocks = pa.Table.from_batches(rate_replay.pack(batches)).to_pylist()
    replayed = rate_replay.replay_segment(
        {**block, "history": None} for block in blocks
    )
    assert [
        request_id for bucket in replayed for request_id in bucket["_ids"]
    ] == admitted_ids


def test_visitor_grouping_handles_long_chains_and_large_sessions(spark):
    visitor_chain = [f"c{n}" for n in Random(7).sample(range(200), 200)]
    edges = [
        (f"s{n}", visitor_id)
        for n in range(199)
        for visitor_id in visitor_chain[n : n + 2]
    ]
    edges += [("kiosk", f"k{n}") for n in range(2000)]
    edges += [("undefined", "c5"), ("undefined", "k5"), ("undefined", "alone")]
    rows = [make_event(n, session_id=s, visitor_id=v) for n, (s, v) in enumerate(edges)]
    rows.append(make_event(-1, client_id="birch", session_id="kiosk", visitor_id="k5"))

    groups_df = visitors.linked_groups(to_dataframe(spark, "events_log", rows))
    group_sizes = collect_records(
        groups_df.groupBy("client_id", "group_id", "group_size").count()
    )
    assert sorted(tuple(row.values()) for row in group_sizes) == [
        ("acorn", "alone", 1, 1),
        ("acorn", "c0", 200, 200),
        ("acorn", "k0", 2000, 2000),
        ("birch", "k5", 1, 1),
    ]


def test_skewed_output_partition_is_written_by_multiple_tasks(
    skewed, with_settings, monkeypatch
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sizing, "_SMALL_BYTES_PER_CORE", 0)
    repartitioned_df = sizing.repartition_for_write(
        materialize(skewed), ["key"], ["id"]
    )
    rows = collect_records(repartitioned_df.withColumn("task", spark_partition_id()))
    rows_per_task = Counter(row["task"] for row in rows)
    assert max(rows_per_task.values()) < 0.2 * len(rows)
    assert len({(row["key"], row["task"]) for row in rows}) < 302 + len(rows_per_task)
