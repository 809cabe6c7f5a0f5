"""Compare each plan with an exact expected result against its SQL or Python reference.

Each plan runs on the sample, edge-case and empty datasets.
"""

from __future__ import annotations

import pytest

from beaconlake.plans.catalog import all_plans
from tests.compare import assert_same_rows, collect_records
from tests.expected import EXPECTED, JSON_COLUMNS
from tests.side_by_side import started_side_by_side
from tests.tables import write_tables

PROPERTY_TESTED_PLANS = {
    "abusive_address_scores",
    "approx_heavy_addresses",
    "approx_latency_quantiles",
    "approx_unique_visitors",
    "enforce_banner_consent",
    "enforce_consent_and_hipaa",
    "ingest_volume_forecast",
    "restore_from_backups",
    "session_purchase_model",
}
PLANS_WITH_DERIVED_IDS = (
    "ingest_events",
    "ingest_valid_children",
    "stream_ingest_events",
)
PLANS_WITH_RESERIALIZED_PAYLOADS = ("export_run_json", "scrub_stored_payloads")


@pytest.fixture(scope="module")
def folders(sample_root, odd_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": str(sample_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_case(case):
        plan, dataset = case
        return collect_records(all_plans()[plan](spark, folders[dataset]))

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["plan"], item.callspec.params["tables"])
        for item in selected
    ]
    with started_side_by_side(spark, run_case, cases) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", sorted(EXPECTED))
def test_result_matches_reference(results, folders, plan, tables):
    actual = results[plan, tables].result()
    assert actual or tables == "empty"
    if plan in PLANS_WITH_DERIVED_IDS:
        _check_and_remove_ids(actual)
    json_columns = (
        ["raw_event_data"] if plan in PLANS_WITH_RESERIALIZED_PAYLOADS else JSON_COLUMNS
    )
    assert_same_rows(actual, EXPECTED[plan](folders[tables]), json_columns)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("plan", sorted(PROPERTY_TESTED_PLANS))
def test_empty_input_returns_no_rows(results, plan, tables):
    assert results[plan, tables].result() == []


def _check_and_remove_ids(events):
    assert len({row.pop("event_id") for row in events}) == len(events)
    batches = {(row["request_id"], row.pop("batch_id")) for row in events}
    assert (
        len(batches) == len(dict(batches)) == len({batch_id for _, batch_id in batches})
    )
