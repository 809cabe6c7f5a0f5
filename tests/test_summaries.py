from __future__ import annotations

from decimal import Decimal

from beaconlake.jobs import summaries
from beaconlake.plans import gateway, operations
from beaconlake.sources.inputs import read_table
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import BILLING, FIRING_ALERTS, GATEWAY_AUDIT
from tests.compare import assert_same_rows, collect_records
from tests.expected import EXPECTED
from tests.tables import ago, to_dataframe, make_event, read_rows


def test_registry_merge_handles_out_of_order_and_duplicate_changes(
    spark, lake, odd_dir
):
    changes = sorted(
        read_rows(odd_dir, "registry_changes"), key=lambda row: row["changed_at"]
    )
    initial_df = read_table(spark, odd_dir, "domain_registry")
    for batch in (changes[40:], changes[20:45], changes[:20], changes[:30]):
        summaries.merge_registry(
            lake, initial_df, to_dataframe(spark, "registry_changes", batch)
        )
    assert_same_rows(
        summaries.read_current_registry(lake), EXPECTED["registry_upsert"](odd_dir)
    )


def test_billing_rerun_overwrites_only_affected_month(spark, lake):
    tenants_df = to_dataframe(spark, "tenant_configs", [{"client_id": "acorn"}])
    initial_events = [
        make_event(1, created_at=ago(days=30)),
        make_event(2),
        make_event(3, client_id="error_a.example"),
    ]
    corrected_march_events = [make_event(2), make_event(3)]
    for events in (initial_events, corrected_march_events):
        summaries.update_monthly_billing(
            lake, to_dataframe(spark, "events_log", events), tenants_df
        )
    bills = collect_records(lake.read(BILLING).orderBy("month"))
    assert [(row["client_id"], row["month"].month, row["amount"]) for row in bills] == [
        ("acorn", 2, Decimal("0.00001")),
        ("acorn", 3, Decimal("0.00002")),
    ]


def test_firing_alerts_are_stored_once(spark, lake, odd_dir):
    for _ in range(2):
        alerts_df = operations.monitoring_alerts(spark, odd_dir, lake_dir=lake.root)
    firing_alerts = collect_records(alerts_df.filter("firing").drop("firing"))
    assert firing_alerts
    assert_same_rows(Lake(spark, lake.root).read(FIRING_ALERTS), firing_alerts)


def test_rejected_requests_are_audited_once(spark, lake, odd_dir):
    for _ in range(2):
        decisions_df = gateway.gateway_decisions(spark, odd_dir, lake_dir=lake.root)
    rejected_df = decisions_df.filter(
        "decision NOT IN ('forwarded', 'preflight_allowed')"
    )
    audit_df = Lake(spark, lake.root).read(GATEWAY_AUDIT)
    columns = ("access_id", "decision", "origin_domain")
    assert_same_rows(
        audit_df.select(*columns), collect_records(rejected_df.select(*columns))
    )
