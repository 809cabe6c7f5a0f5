"""Test scans, shuffles and broadcasts in physical query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beaconlake.jobs.maintenance import bulk_load
from beaconlake.operators import joins, validation
from beaconlake.operators.envelopes import with_envelope
from beaconlake.operators.records import event_records, with_address
from beaconlake.plans.catalog import all_plans
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EVENTS_LOG, TENANT_EVENTS
from tests.tables import NOW


@pytest.fixture(autouse=True)
def unabridged_plans(with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": "10000"})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_last_hour_report_prunes_partitions_and_columns(spark, lake, odd_dir):
    bulk_load(lake, read_table(spark, odd_dir, "events_log"), NOW)
    physical_plan = get_physical_plan(all_plans()["client_last_hour"](spark, lake.root))
    assert re.search(
        r"PartitionFilters: \[.*ingest_date#\d+ >= 2025-03-20", physical_plan
    )
    assert "GreaterThanOrEqual(created_at" in physical_plan
    assert "ReadSchema: struct<created_at:timestamp,client_id:string>" in physical_plan


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(
        r"^[ :+-]*(?:\*\(\d+\) )?(\w+)", get_physical_plan(df), re.MULTILINE
    )


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges whose schema includes ``column``."""

    def count_shuffles(node) -> int:
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return count_shuffles(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.fixture
def log_writes(monkeypatch) -> list[DataFrame]:
    """Capture DataFrames written to event logs. Writes must not set ``regroup`` to be captured."""
    written_dfs, original_write = [], Lake._write

    def capture_write(lake, table, df, regroup):
        if table in (EVENTS_LOG, TENANT_EVENTS) and not regroup:
            written_dfs.append(df)
        return original_write(lake, table, df, regroup)

    monkeypatch.setattr(Lake, "_write", capture_write)
    return written_dfs


def test_typical_bodies_are_parsed_once_without_python_udf_or_shuffle(spark, odd_dir):
    requests_df = with_address(read_table(spark, odd_dir, "collect_requests"))
    rejected_df = validation.rejected_requests(
        with_envelope(requests_df), validation.storage_rules()
    )
    for df in (
        rejected_df,
        event_records(requests_df.withColumn("client_id", lit("acorn"))),
    ):
        operators = get_plan_operators(df)
        fast_path = operators[: operators.index("FileScan")]
        assert "Union" in fast_path and "ArrowEvalPython" not in fast_path
        assert (operators.count("ArrowEvalPython"), operators.count("Exchange")) == (
            1,
            0,
        )
        assert get_physical_plan(df).count("parseJson") == 1


@pytest.mark.parametrize("plan", ["ingest_events", "ingest_authorized_private"])
def test_ingest_shuffles_request_bodies_once(spark, sample_root, log_writes, plan):
    all_plans()[plan](spark, str(sample_root / "sf0.001"))
    [events_df] = log_writes
    events_df.collect()
    final_plan = get_physical_plan(events_df).partition("Initial Plan")[0]
    assert len(re.findall(r"- Exchange \w+partitioning", final_plan)) == 1


@pytest.mark.parametrize(
    "plan, shuffles",
    [
        ("scrub_stored_payloads", 0),
        ("mark_exported_merge", 1),
        ("nightly_log_maintenance", 1),
    ],
)
def test_maintenance_shuffles_payloads_at_most_once_without_broadcast_joins(
    spark, odd_dir, with_settings, monkeypatch, log_writes, plan, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    all_plans()[plan](spark, odd_dir)
    assert [count_shuffles_with_column(df, "raw_event_data") for df in log_writes] == [
        shuffles
    ]


@pytest.mark.parametrize(
    "plan",
    [
        "batch_integrity_check",
        "form_field_usage",
        "interaction_breakdown",
        "payload_containment_search",
        "purchase_line_items",
        "scroll_depth_milestones",
        "storage_width_rejects",
    ],
)
def test_payloads_are_parsed_once(spark, odd_dir, plan):
    assert get_physical_plan(all_plans()[plan](spark, odd_dir)).count("parseJson") == 1


def test_small_table_is_broadcast_without_shuffling_event_log(
    spark, odd_dir, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    physical_plan = get_physical_plan(
        all_plans()["enrich_tenant_config"](spark, odd_dir)
    )
    assert "BroadcastHashJoin" in physical_plan
    assert "Exchange hashpartitioning" not in physical_plan


def test_skew_join_is_used_above_broadcast_threshold(spark, with_settings, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    joined_df = facts_df.join(
        joins.broadcast_if_small(facts_df.groupBy("key").count()), "key", "left"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
