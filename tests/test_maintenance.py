"""Test the data persisted by maintenance jobs. All visitors, IPs and secrets are synthetic."""

from __future__ import annotations

import re
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, lit

from beaconlake.jobs import maintenance
from beaconlake.jobs.erasure import confirm_erasures
from beaconlake.operators.records import with_log_defaults
from beaconlake.plans.catalog import all_plans
from beaconlake.plans.operations import billing_monthly_usage
from beaconlake.sources import files
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import ERASURE_RECEIPTS, EVENTS_LOG, MAINTENANCE_RUNS
from tests.compare import assert_same_rows, column, collect_records
from tests.stops import stopped_at
from tests.tables import (
    MICROSECOND,
    NOW,
    ago,
    to_arrow_table,
    to_dataframe,
    make_event,
    request,
    read_parquet_text,
    write_tables,
)

EVENTS = [
    make_event(
        1,
        created_at=ago(days=20),
        processed_at=ago(days=7) - MICROSECOND,
        path="/expired",
    ),
    make_event(2, created_at=ago(days=10), processed_at=ago(days=7)),
    make_event(3, created_at=ago(days=30) - MICROSECOND),
    make_event(4, created_at=ago(days=30)),
    make_event(5, created_at=None, ip_address="10.7.7.7"),
    make_event(
        6,
        created_at=ago(days=3),
        visitor_id="forget-me",
        path="/erased",
        ip_address="::7",
    ),
    make_event(7, created_at=ago(days=2), visitor_id="forget-me", client_id="birch"),
    make_event(
        8,
        [{"token": "hush"}],
        created_at=ago(days=1),
        client_id=None,
        site_id="a.example",
    ),
]
INPUT_TABLES = {
    "export_receipts": [
        {
            "log_id": 7,
            "upload_type": "client",
            "success": True,
            "uploaded_at": ago(days=1),
        }
    ],
    "subject_requests": [
        {"ticket_id": n, "kind": "erase", "client_id": "acorn", "visitor_id": visitor}
        for n, visitor in enumerate(["forget-me", "forget-me", "stranger", None])
    ],
    "tenant_configs": [{"client_id": "acorn", "privacy_level": "gdpr"}],
    "domain_registry": [
        {"domain": "a.example", "http_status": 200, "client_id": "acorn"}
    ],
}

# Job name -> (job callable, expected deleted IDs, expected changed columns by ID).
JOBS = {
    "retention": (
        lambda lake, _: maintenance.apply_retention(lake, NOW, 7, 30),
        [1],
        {3: ["processed_at"]},
    ),
    "erasure": (
        lambda lake, tables: maintenance.erase_subjects(
            lake, tables["subject_requests"], NOW
        ),
        [6],
        {},
    ),
    "hashing": (
        lambda lake, tables: maintenance.hash_addresses(
            lake, tables["tenant_configs"], NOW
        ),
        [],
        {5: ["ip_address"], 6: ["ip_address"]},
    ),
    "marking": (
        lambda lake, tables: maintenance.mark_stale_events(
            lake, tables["tenant_configs"], NOW, timedelta(days=3)
        ),
        [],
        {3: ["processed_at"], 4: ["processed_at"]},
    ),
    "receipts": (
        lambda lake, tables: maintenance.merge_receipts(
            lake, tables["export_receipts"], NOW
        ),
        [],
        {
            **dict.fromkeys(range(1, 9), ["export_status"]),
            7: ["processed_at", "export_status"],
        },
    ),
    "repair": (
        lambda lake, tables: maintenance.reattribute(
            lake, tables["domain_registry"], NOW
        ),
        [],
        {8: ["client_id"]},
    ),
    "scrubbing": (
        lambda lake, _: maintenance.scrub_payloads(lake, NOW),
        [],
        {8: ["raw_event_data"]},
    ),
}


@pytest.fixture
def loaded(spark, lake):
    maintenance.bulk_load(lake, to_dataframe(spark, "events_log", EVENTS), NOW)
    return lake


@pytest.fixture
def inputs(spark):
    return {
        table: to_dataframe(spark, table, rows) for table, rows in INPUT_TABLES.items()
    }


def list_log_files(lake: Lake) -> set[Path]:
    return set(Path(lake.root, EVENTS_LOG.name).rglob("part-*.parquet"))


def test_bulk_load_preserves_values_and_inserts_only_new_ids(spark, loaded):
    all_events = [*EVENTS, make_event(9, event_id="event-1")]
    maintenance.bulk_load(loaded, to_dataframe(spark, "events_log", all_events), NOW)
    stored_df = loaded.read(EVENTS_LOG).drop("request_id", "seq", "ingest_date")
    assert_same_rows(stored_df, to_arrow_table("events_log", all_events).to_pylist())


def test_bulk_load_fails_atomically_on_missing_required_value(spark, loaded):
    events_df = to_dataframe(
        spark, "events_log", [make_event(9), make_event(10, event_type=None)]
    )
    with pytest.raises(Exception, match="event_type is required"):
        maintenance.bulk_load(loaded, events_df, NOW)
    assert Lake(spark, loaded.root).read(EVENTS_LOG).count() == len(EVENTS)


def test_bulk_load_fills_defaults_for_generated_rows(spark, lake):
    constants = {"event_type": lit("test_event"), "raw_event_data": lit("{}")}
    maintenance.bulk_load(lake, spark.range(10_000).withColumns(constants), NOW)
    events_df = lake.read(EVENTS_LOG)
    counts_df = events_df.groupBy("created_at", "export_status").agg(
        count_distinct("event_id")
    )
    assert [list(row.values()) for row in collect_records(counts_df)] == [
        [NOW, "pending", 10_000]
    ]


@pytest.mark.parametrize("name", JOBS)
def test_job_changes_only_targeted_data_and_is_idempotent(loaded, inputs, name):
    job, deleted_ids, expected_changes = JOBS[name]
    before = {row["id"]: row for row in collect_records(loaded.read(EVENTS_LOG))}
    files_before = list_log_files(loaded)
    job(loaded, inputs)
    after = {row["id"]: row for row in collect_records(loaded.read(EVENTS_LOG))}

    differences = {
        n: [c for c in row if row[c] != before[n][c]] for n, row in after.items()
    }
    assert sorted(before.keys() - after.keys()) == deleted_ids
    assert {
        n: columns for n, columns in differences.items() if columns
    } == expected_changes
    affected_partitions = {
        before[n]["ingest_date"] for n in [*deleted_ids, *expected_changes]
    }
    assert len(files_before - list_log_files(loaded)) == len(affected_partitions)

    files_after = list_log_files(loaded)
    job(loaded, inputs)
    assert list_log_files(loaded) == files_after


def test_nightly_maintenance_is_atomic_across_crash_and_retry(spark, loaded, inputs):
    tables = [
        inputs[name]
        for name in ("export_receipts", "subject_requests", "tenant_configs")
    ]
    before = collect_records(loaded.read(EVENTS_LOG))
    with stopped_at("beaconlake.sources.files.create_text"):
        maintenance.run_nightly_maintenance(loaded, *tables, NOW)
    restarted = Lake(spark, loaded.root)
    assert_same_rows(restarted.read(EVENTS_LOG), before)
    assert not restarted.has(ERASURE_RECEIPTS)

    maintenance.run_nightly_maintenance(restarted, *tables, NOW)
    counts = {
        row["outcome"]: row["events"]
        for row in collect_records(restarted.read(MAINTENANCE_RUNS))
    }
    assert counts == {
        "marked": 1,
        "erased": 1,
        "expired": 1,
        "archived": 1,
        "hashed": 1,
        "kept": 6,
    }
    assert column(restarted.read(EVENTS_LOG), "id") == [2, 3, 4, 5, 7, 8]
    receipts = collect_records(restarted.read(ERASURE_RECEIPTS).orderBy("ticket_id"))
    assert [row["matching_rows"] for row in receipts] == [1, 1, 0, 0]
    stored_text = read_parquet_text(loaded.root)
    assert [
        value for value in ("/expired", "/erased", "10.7.7.7") if value in stored_text
    ] == []


def test_updating_only_null_date_partition_preserves_rows(spark, lake, inputs):
    rows = [
        make_event(1),
        make_event(2, created_at=None),
        make_event(3, created_at=None, ip_address="::7"),
    ]
    maintenance.bulk_load(lake, to_dataframe(spark, "events_log", rows), NOW)
    assert column(
        maintenance.hash_addresses(lake, inputs["tenant_configs"], NOW), "id"
    ) == [3]
    assert column(lake.read(EVENTS_LOG), "id") == [1, 2, 3]


def read_outcomes(lake: Lake) -> dict[str, int]:
    return dict(lake.read(MAINTENANCE_RUNS).select("outcome", "events").collect())


def test_retention_records_counts_and_preserves_billed_usage(spark, loaded):
    write_tables(Path(loaded.root), tenant_configs=INPUT_TABLES["tenant_configs"])

    def get_billed_counts() -> list:
        return sorted(column(billing_monthly_usage(spark, loaded.root), "events"))

    before = get_billed_counts()
    maintenance.apply_retention(loaded, NOW, 7, 30)
    assert read_outcomes(loaded) == {"expired": 1, "archived": 1, "kept": 7}
    assert get_billed_counts() == before


def test_erasure_is_confirmed_only_after_physical_deletion(
    spark, loaded, inputs, monkeypatch
):
    # Clear folder ownership to simulate a log written by a previous process.
    monkeypatch.setattr(files, "_own_folders", set())
    maintenance.erase_subjects(loaded, inputs["subject_requests"], NOW)
    assert read_outcomes(loaded) == {"erased": 1, "kept": 7}
    [superseded_dir] = confirm_erasures(loaded, NOW)
    assert "/erased" in read_parquet_text(superseded_dir)
    receipts = collect_records(loaded.read(ERASURE_RECEIPTS).orderBy("ticket_id"))
    assert [
        (row["matching_rows"], row["withdrawn_at"], row["erased_at"])
        for row in receipts
    ] == [(matches, NOW, None) for matches in (1, 1, 0, 0)]

    shutil.rmtree(superseded_dir)
    confirmed_at = NOW + timedelta(days=1)
    assert confirm_erasures(loaded, confirmed_at) == []
    assert column(loaded.read(ERASURE_RECEIPTS), "erased_at") == [confirmed_at] * 4

    maintenance.bulk_load(loaded, to_dataframe(spark, "events_log", EVENTS), NOW)
    assert "/erased" not in read_parquet_text(loaded.root)


def test_erasure_removes_raw_requests_and_rejected_child_events(spark, loaded, inputs):
    def make_visitor_request(
        request_id: int, visitor_id: str, host: str = "a.example", **fields
    ) -> dict:
        body = {
            "eventType": "a",
            "visitorId": visitor_id,
            "path": f"/raw{request_id}",
            **fields,
        }
        return request(request_id, body, host=host)

    request_to_truncate = make_visitor_request(3, "forget-me")
    requests = [
        make_visitor_request(1, "forget-me"),
        make_visitor_request(
            2, "forget-me", "proxy.example", siteId="a.example", events=["/raw2"]
        ),
        request_to_truncate | {"body": request_to_truncate["body"][:-1]},
        make_visitor_request(4, "forget-me", "other.example", events=[4]),
        make_visitor_request(5, "someone else", events=[5]),
    ]
    data_dir = write_tables(
        Path(loaded.root), collect_requests=requests, **INPUT_TABLES
    )
    validation_plans = ("validate_requests", "validate_child_events")
    for plan in ("ingest_events", *validation_plans, "stream_drop_resends"):
        all_plans()[plan](spark, data_dir, lake_dir=loaded.root)
    all_plans()["erase_data_subjects"](spark, data_dir, lake_dir=loaded.root)

    assert set(re.findall("/raw[0-9]", read_parquet_text(loaded.root))) == {
        "/raw4",
        "/raw5",
    }
    assert set(
        column(Lake(spark, loaded.root).read(ERASURE_RECEIPTS), "erased_at")
    ) == {NOW}


def test_maintenance_and_concurrent_append_to_same_partition_succeed(
    spark, loaded, inputs
):
    other_writer = Lake(spark, loaded.root)
    batches = [
        to_dataframe(spark, "events_log", [make_event(n, created_at=ago(days=3))])
        for n in (9, 10)
    ]
    maintenance.bulk_load(other_writer, batches[0], NOW)
    maintenance.erase_subjects(loaded, inputs["subject_requests"], NOW)
    other_writer.publish(
        other_writer.append(EVENTS_LOG, with_log_defaults(batches[1], NOW))
    )
    assert column(other_writer.read(EVENTS_LOG), "id") == [1, 2, 3, 4, 5, 7, 8, 9, 10]
