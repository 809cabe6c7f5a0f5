"""Test reports on small datasets against hand-calculated results, mostly at boundary values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from beaconlake.plans.catalog import all_plans
from beaconlake.plans.common import NOW_VARIABLE, resolve_run_time
from tests.tables import MICROSECOND, NOW, ago, make_event, write_tables


def make_load_test_tables(*steps: dict) -> dict[str, list[dict]]:
    """Build load test tables from each step's success ``latencies`` and count of ``failures``."""
    defaults = {
        "run_id": 1,
        "test_kind": "phased",
        "target_eps": 6,
        "duration_seconds": 10.0,
    }
    tables = {"load_steps": [], "load_requests": []}
    for step_id, step in enumerate(steps):
        tables["load_steps"].append(
            defaults | {"step_id": step_id, "started_at": NOW} | step
        )
        responses = [(ms, 200) for ms in step["latencies"]] + [(9999, None)] * step.get(
            "failures", 0
        )
        tables["load_requests"] += [
            {
                "step_id": step_id,
                "batch_size": 1,
                "response_ms": float(ms),
                "http_status": status,
            }
            for ms, status in responses
        ]
    return tables


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        plan_name: str, tables: dict, columns: str, **options
    ) -> list[tuple]:
        result = all_plans()[plan_name](
            spark, write_tables(tmp_path, **tables), **options
        )
        return list(
            map(
                tuple,
                result.orderBy(*result.columns).select(*columns.split()).collect(),
            )
        )

    return run_report


def test_p95_uses_exclusive_method_and_falls_back_to_max_below_20_samples(report):
    tables = make_load_test_tables(
        *({"latencies": range(1, n + 1)} for n in (40, 20, 19, 0))
    )
    percentiles = [p95 for (p95,) in report("load_step_summary", tables, "p95_ms")]
    assert percentiles == pytest.approx([38.95, 19.95, 19, 0])


def test_run_degrades_below_98_percent_success_or_above_200_ms_latency(report):
    tables = make_load_test_tables(
        {"run_id": 1, "target_eps": 10, "latencies": [200] * 98, "failures": 2},
        {"run_id": 1, "target_eps": 20, "latencies": [200.1] * 100},
        {"run_id": 2, "target_eps": 30, "latencies": [1] * 95, "failures": 5},
        {"run_id": 2, "target_eps": 40, "latencies": [1] * 189, "failures": 11},
        {"run_id": 3, "target_eps": 50, "latencies": [1] * 10, "test_kind": "threaded"},
        {"run_id": 3, "latencies": [1] * 97, "failures": 3, "test_kind": "threaded"},
    )
    limits = report("load_limit_analysis", tables, "degradation_eps max_reliable_eps")
    assert limits == [(20, 10.0), (30, 9.5), (6, 1.0)]


def test_readiness_gate_thresholds_are_inclusive(report):
    tables = make_load_test_tables(
        {"latencies": [100] * 99, "failures": 1, "duration_seconds": 18.0},
        {"latencies": [100] * 98, "failures": 1},
        {"latencies": [100] * 54},
        {"latencies": [100.5] * 55},
    )
    assert report(
        "load_readiness_gate", tables, "success_ok throughput_ok latency_ok ready"
    ) == [
        (True, True, True, True),
        (False, True, True, False),
        (True, False, True, False),
        (True, True, False, False),
    ]


def test_capacity_projection_at_20_events_per_second(report):
    tables = make_load_test_tables({"latencies": [1] * 200})
    columns = "monthly_events monthly_revenue clients_supported"
    [row] = report("capacity_projection", tables, columns)
    assert row == pytest.approx((51_840_000, 518.4, 3))


def test_event_log_export_and_client_reports(report):
    tables = {
        "events_log": [
            make_event(1, created_at=ago(hours=24)),
            make_event(
                2, created_at=ago(hours=24) + MICROSECOND, processed_at=ago(hours=20)
            ),
            make_event(3, created_at=ago(minutes=45), event_type="click"),
            make_event(4, created_at=ago(minutes=30), client_id="error_a.example"),
            make_event(5, created_at=ago(minutes=15), client_id=None),
            make_event(6, created_at=ago(minutes=30), client_id="birch"),
        ]
    }
    assert report("export_status", tables, "exported_events pending_events") == [(1, 5)]
    health = report("export_health", tables, "status events avg_age_hours")
    assert health == [("exported", 1, pytest.approx(24)), ("pending", 4, 0.5)]
    type_counts = report(
        "client_type_counts", tables, "event_type events", client_id="acorn"
    )
    assert type_counts == [("click", 1), ("pageview", 2)]
    pending_queue = report(
        "client_pending_queue", tables, "id position", client_id="acorn"
    )
    assert pending_queue == [(1, 1), (3, 2)]


def test_run_time_prefers_argument_then_env_var_then_system_clock(monkeypatch):
    assert (resolve_run_time(ago(days=1)), resolve_run_time(None)) == (ago(days=1), NOW)
    monkeypatch.delenv(NOW_VARIABLE)
    assert abs(resolve_run_time(None) - datetime.now(timezone.utc)) < timedelta(
        minutes=1
    )
