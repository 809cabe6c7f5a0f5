"""Test large-input code paths on the edge-case dataset by lowering the size thresholds."""

from __future__ import annotations

import pytest

from beaconlake.operators import joins, rate_limit, sizing
from beaconlake.plans.catalog import all_plans
from tests.compare import assert_same_rows, collect_records
from tests.expected import EXPECTED, JSON_COLUMNS
from tests.side_by_side import started_side_by_side

PLANS = (
    "stream_ingest_events",
    "stream_session_upsert",
    "export_per_client",
    "nightly_log_maintenance",
    "ingest_authorized_private",
    "gateway_decisions",
    "linked_visitor_groups",
    "event_log_bulk_load",
)


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")

    def run_plan(plan):
        result_df = all_plans()[plan](session, odd_dir)
        return collect_records(result_df.drop("event_id", "batch_id"))

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(sizing, "_SMALL_BYTES_PER_CORE", 0)
        monkeypatch.setattr(rate_limit, "REQUESTS_PER_LEG", 400)
        with started_side_by_side(session, run_plan, PLANS) as futures:
            yield futures


@pytest.mark.parametrize("plan", PLANS)
def test_result_matches_expected_without_broadcast_joins(outcomes, odd_dir, plan):
    assert_same_rows(outcomes[plan].result(), EXPECTED[plan](odd_dir), JSON_COLUMNS)
