"""Tests for the data the ingest jobs persist. All secrets and addresses are synthetic."""

from __future__ import annotations

import hashlib
import json
from itertools import count
from pathlib import Path

import pytest

from beaconlake.jobs import ingest
from beaconlake.jobs.maintenance import erase_subjects
from beaconlake.plans import collection
from beaconlake.sources import files, stored
from beaconlake.sources.lake import Lake
from tests.compare import assert_same_rows, column, collect_records
from tests.tables import (
    NOW,
    ago,
    to_arrow_table,
    to_dataframe,
    request,
    read_parquet_text,
    parse_utc,
    write_tables,
)

BATCH = {
    "eventType": "batch",
    "sessionId": "s1",
    "timestamp": "2025-03-20T10:00:00Z",
    "browser": {"language": "de"},
    "custom": 1,
    "events": [
        {
            "eventType": " click ",
            "sessionId": "own",
            "eventData": {"user": {"Email": "hush"}},
        },
        {
            "eventType": "purchase",
            "timestamp": "2025-03-20T11:00Z",
            "eventData": {"value": 20.0},
        },
    ],
}


@pytest.fixture
def registry(spark):
    entries = [
        {"domain": f"{client_id}.example", "http_status": 200, "client_id": client_id}
        for client_id in ("shop", "hashing", "dropping", "clinic", "unconfigured")
    ]
    return to_dataframe(spark, "domain_registry", entries)


def test_requests_are_ingested_or_quarantined_exactly_once(spark, lake, registry):
    duplicate_key_body = '{"eventType":"a","eventData":{"pwd":"hush"},"eventData":{}}'
    initial_requests = [
        request(1, BATCH),
        request(1, BATCH),
        request(2, "{"),
        request(-(2**63), duplicate_key_body),
    ]
    lake.publish(
        *ingest.ingest(
            lake, to_dataframe(spark, "collect_requests", initial_requests), registry
        )
    )
    initial_events = collect_records(
        lake.read(stored.EVENTS_LOG).orderBy("request_id", "seq")
    )

    _, envelope, click, purchase = (
        json.loads(row["raw_event_data"]) for row in initial_events
    )
    assert envelope["custom"] == 1
    assert envelope["events"][0]["eventData"] == click["eventData"]
    assert click["eventData"] == {"user": {"Email": "[REDACTED]"}}
    assert (click["eventType"], click["sessionId"]) == ("click", "s1")
    assert (click["timestamp"], click["browser"]) == (
        BATCH["timestamp"],
        BATCH["browser"],
    )
    assert repr(purchase["eventData"]["value"]) == "20.0"
    assert [row["event_ts"] for row in initial_events[2:]] == [
        parse_utc("2025-03-20T10"),
        parse_utc("2025-03-20T11"),
    ]
    assert len({row["id"] for row in initial_events}) == 4
    assert "hush" not in read_parquet_text(lake.root)
    assert list(Path(lake.root).glob("events_log/*/ingest_date=2025-03-20"))

    rerun_requests = [
        *initial_requests,
        request(3, {"eventType": "late"}, received_at=ago(days=40)),
    ]
    reopened_lake = Lake(spark, lake.root)
    reopened_lake.publish(
        *ingest.ingest(
            reopened_lake,
            to_dataframe(spark, "collect_requests", rerun_requests),
            registry,
        )
    )
    assert_same_rows(
        reopened_lake.read(stored.EVENTS_LOG).filter("request_id != 3"), initial_events
    )
    assert reopened_lake.read(stored.EVENTS_LOG).count() == 5
    [quarantined] = collect_records(reopened_lake.read(stored.QUARANTINE))
    assert (quarantined["body"], quarantined["reasons"]) == ("{", "bad_json")


def test_private_ingest_masks_hashes_or_drops_ip_addresses(spark, lake, registry):
    tenants = [
        {"client_id": "shop"},
        {
            "client_id": "hashing",
            "privacy_level": "gdpr",
            "ip_collection": {"salt": "s"},
        },
        {
            "client_id": "dropping",
            "privacy_level": "gdpr",
            "ip_collection": {"enabled": False},
        },
    ]
    requests = [
        request(
            n, {"eventType": "a", "siteId": f"{site}.example"}, peer_ip=f"10.7.7.{n}"
        )
        for n, site in enumerate(
            ["shop", "hashing", "dropping", "unconfigured", "foreign"]
        )
    ]
    inputs = to_dataframe(spark, "collect_requests", requests), registry
    lake.publish(
        *ingest.ingest_private(
            lake, *inputs, to_dataframe(spark, "tenant_configs", tenants)
        )
    )

    ip_by_client = {
        row["client"]: row["ip_address"]
        for row in collect_records(lake.read(stored.TENANT_EVENTS))
    }
    digest = hashlib.sha256(b"s10.7.7.1").hexdigest()
    assert ip_by_client == {"shop": "10.7.7.0", "hashing": digest, "dropping": None}
    assert (
        column(lake.read(stored.BLOCKED_REQUESTS), "reasons")
        == ["unauthorized_site"] * 2
    )
    assert read_parquet_text(lake.root).count("10.7.7.") == 1


def test_consent_is_enforced_persisted_and_audited(spark, lake, registry):
    tenants = [
        {"client_id": "shop", "consent": {"required": False}},
        {"client_id": "hashing", "privacy_level": "GDPR"},
        {
            "client_id": "clinic",
            "privacy_level": "hipaa",
            "consent": {"required": True, "default_behavior": "opt_in"},
        },
    ]
    scenario = [
        ("shop", "ann", False, "stored", "not_required"),
        ("hashing", "ann", None, "withheld", "opted_out_by_default"),
        ("hashing", "ann", True, "stored", "granted"),
        ("hashing", "ann", None, "stored", "granted"),
        ("hashing", "undefined", "granted", "stored", "granted"),
        ("hashing", "undefined", None, "withheld", "opted_out_by_default"),
        ("hashing", "silent", "yes", "withheld", "opted_out_by_default"),
        ("clinic", "ann", None, "stored", "opted_in_by_default"),
        ("clinic", "ann", "denied", "withheld", "denied"),
        ("clinic", "ann", None, "withheld", "denied"),
        ("hashing", "ann", None, "stored", "granted"),
    ]
    requests = [
        request(
            n,
            {
                "eventType": "a",
                "siteId": f"{site}.example",
                "visitorId": visitor_id,
                "consent": consent,
            },
        )
        for n, (site, visitor_id, consent, _, _) in enumerate(scenario)
    ]
    tenants_df = to_dataframe(spark, "tenant_configs", tenants)
    for request_batch in (requests[:9], requests):
        requests_df = to_dataframe(spark, "collect_requests", request_batch)
        lake.publish(
            *ingest.ingest_with_consent(lake, requests_df, registry, tenants_df)
        )

    decisions = collect_records(
        lake.read(stored.CONSENT_DECISIONS).orderBy("request_id")
    )
    assert [(row["decision"], row["basis"]) for row in decisions] == [
        step[3:] for step in scenario
    ]
    permitted_ids = [n for n, step in enumerate(scenario) if step[3] == "stored"]
    assert column(lake.read(stored.TENANT_EVENTS), "request_id") == permitted_ids
    audit_df = lake.read(stored.HIPAA_AUDIT)
    assert column(audit_df, "request_id") == [7, 8, 9]
    assert set(column(audit_df, "visitor_hash")) == {hashlib.sha256(b"ann").hexdigest()}
    assert "silent" not in read_parquet_text(lake.root)


def test_private_ingest_does_not_restore_erased_events_on_redelivery(
    spark, lake, registry
):
    tenants_df = to_dataframe(spark, "tenant_configs", [{"client_id": "shop"}])
    bodies = [
        {"eventType": "a", "siteId": "shop.example", "visitorId": visitor_id}
        for visitor_id in "xy"
    ]
    requests_df = to_dataframe(
        spark, "collect_requests", list(map(request, count(), bodies))
    )
    erasure_request = {
        "ticket_id": 1,
        "kind": "erase",
        "client_id": "shop",
        "visitor_id": "x",
    }

    lake.publish(*ingest.ingest_private(lake, requests_df, registry, tenants_df))
    erase_subjects(
        lake, to_dataframe(spark, "subject_requests", [erasure_request]), NOW
    )
    lake.publish(*ingest.ingest_private(lake, requests_df, registry, tenants_df))
    assert column(lake.read(stored.TENANT_EVENTS), "visitor_id") == ["y"]


def test_lenient_ingest_rejects_only_invalid_child_events(spark, lake, registry):
    batch = {**BATCH, "events": [{"eventType": 7}, *BATCH["events"]]}
    requests_df = to_dataframe(spark, "collect_requests", [request(1, batch)] * 2)
    for _ in range(2):
        lake.publish(*ingest.ingest_leniently(lake, requests_df, registry))
    assert column(lake.read(stored.EVENTS_LOG), "event_type") == [
        "batch",
        "click",
        "purchase",
    ]
    [child] = collect_records(lake.read(stored.INVALID_CHILDREN))
    assert (child["seq"], child["reason"], child["entry"]) == (
        1,
        "wrong_type",
        '{"eventType":7}',
    )
    assert lake.read(stored.QUARANTINE).isEmpty()


def test_pathological_payloads_do_not_fail_ingest(spark, lake, registry):
    def make_nested_body(depth):
        event_data = '{"a":' * depth + '{"pwd":"hush"}' + "}" * depth
        return '{"eventType":"a","eventData":' + event_data + "}"

    def make_metadata_body(value):
        return (
            '{"eventType":"a","eventData":{"pwd":"hush"},"batchMetadata":{"x":'
            + value
            + "}}"
        )

    accepted_bodies = [
        make_nested_body(398),
        make_nested_body(399),
        make_nested_body(990),
        make_metadata_body("9" * 10_000),
    ]
    metadata_values = [
        "1e" + "9" * 40,
        json.dumps("\\" * 10**5),
        "[" * 50_000 + "]" * 50_000,
    ]
    accepted_bodies += map(make_metadata_body, metadata_values)
    expected_rejections = {
        make_nested_body(50_000): "data_too_large",
        "[" * 10**6: "bad_json",
        json.dumps(
            {"eventType": "batch", "events": [0] * 200_000}
        ): "bad_child,too_many_events",
    }
    bodies = [*accepted_bodies, *expected_rejections]
    requests_df = to_dataframe(
        spark, "collect_requests", list(map(request, count(), bodies))
    )
    lake.publish(*ingest.ingest_leniently(lake, requests_df, registry))

    assert column(lake.read(stored.EVENTS_LOG), "request_id") == list(
        range(len(accepted_bodies))
    )
    assert (
        dict(lake.read(stored.QUARANTINE).select("body", "reasons").collect())
        == expected_rejections
    )
    assert "hush" not in read_parquet_text(f"{lake.root}/{stored.EVENTS_LOG.name}")


def test_validation_persists_rejected_records(spark, lake, tmp_path):
    children = [{"eventType": "a"}, [1], {"eventType": " "}]
    requests = [
        request(1, {"eventType": "batch", "events": children}),
        request(2, children[0]),
    ]
    data_dir = write_tables(tmp_path / "data", collect_requests=requests * 2)
    for plan in (collection.validate_requests, collection.validate_child_events) * 2:
        plan(spark, data_dir, lake_dir=lake.root)

    lake.refresh()
    input_rows = to_arrow_table("collect_requests", requests).to_pylist()
    invalid_df = lake.read(stored.INVALID_REQUESTS).drop("month")
    assert_same_rows(invalid_df, [input_rows[0] | {"reasons": "bad_child"}])
    assert_same_rows(
        lake.read(stored.CLEAN_REQUESTS).drop("ingest_date"), input_rows[1:]
    )
    rejected_children = (
        lake.read(stored.INVALID_CHILDREN).select("seq", "reason", "entry").collect()
    )
    assert sorted(rejected_children) == [
        (2, "not_object", "[1]"),
        (3, "blank_type", '{"eventType":" "}'),
    ]


def test_events_without_consent_signal_can_be_withheld_without_leaking_ip_to_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    body = {"eventType": "a", "siteId": "shop.example", "visitorId": "silent"}
    data_dir = write_tables(
        tmp_path / "data",
        consent_requests=[request(1, body, peer_ip="10.7.7.7")],
        domain_registry=[
            {"domain": "shop.example", "http_status": 200, "client_id": "shop"}
        ],
        tenant_configs=[
            {
                "client_id": "shop",
                "consent": {"required": True, "default_behavior": "opt_in"},
            }
        ],
    )
    decisions_df = collection.enforce_banner_consent(
        spark, data_dir, collect_silent_under="never"
    )
    assert column(decisions_df, "decision") == ["withheld"]
    scratch_text = read_parquet_text(str(tmp_path / "scratch"))
    assert (
        "withheld" in scratch_text
        and "10.7.7.7" not in scratch_text
        and "silent" not in scratch_text
    )
