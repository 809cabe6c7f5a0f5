"""Test that streams match batch results regardless of micro-batch boundaries and crashes."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial
from operator import itemgetter
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from beaconlake.operators.joins import id_range_filter
from beaconlake.plans import gateway, streams
from beaconlake.sources import inputs
from beaconlake.sources.inputs import read_input_stream
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EVENTS_LOG, QUARANTINE, RATE_HISTORY, SUBMISSIONS
from beaconlake.streaming.requests import ingest_stream
from tests.compare import assert_same_rows, column, collect_records
from tests.expected import EXPECTED
from tests.side_by_side import started_side_by_side
from tests.stops import stopped_at
from tests.tables import (
    NOW,
    make_access_row,
    ago,
    to_arrow_table,
    to_dataframe,
    make_event,
    read_rows,
    request,
    write_tables,
)

SOURCE_TABLES = {
    "stream_ingest_events": "collect_requests",
    "stream_export_hourly": "events_log",
    "stream_drop_resends": "collect_requests",
    "stream_rate_limit": "access_log",
    "stream_registry_attribution": "collect_requests",
    "stream_billing_meter": "export_receipts",
    "stream_hourly_client_counts": "events_log",
    "stream_session_upsert": "events_log",
    "stream_insert_alerts": "service_logs",
}


class StreamHarness:
    """Write files to a stream's input directory and run it on the available data."""

    def __init__(self, spark, plan: str, data_dir: str, work_dir: Path):
        self.table = SOURCE_TABLES[plan]
        self.inbox = work_dir / "inbox"
        self.lake_dir = work_dir / "lake"
        self.inbox.mkdir()
        path_options = {"inbox": str(self.inbox), "lake_dir": str(self.lake_dir)}
        self.run = partial(getattr(streams, plan), spark, data_dir, **path_options)

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            to_arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
        )


@pytest.fixture(scope="module")
def after_stops(spark, odd_dir, tmp_path_factory):
    """Yield a (result, lake) future per stream, crashing just before and after batch commits."""
    original_publish, crash_points = Lake.publish, {}
    work_dirs = {plan: tmp_path_factory.mktemp(plan) for plan in SOURCE_TABLES}

    def publish_with_injected_crash(lake, *changes, notes=None):
        is_batch_commit = any(name.startswith("stream/") for name in notes or {})
        crash_point = crash_points.pop(lake.root, None) if is_batch_commit else None
        if crash_point != "before":
            original_publish(lake, *changes, notes=notes)
        if crash_point:
            raise RuntimeError("stopped by the test")

    def run_with_crashes(plan):
        harness = StreamHarness(spark, plan, odd_dir, work_dirs[plan])
        rows = read_rows(odd_dir, harness.table)
        Random(4).shuffle(rows)
        if plan == "stream_rate_limit":
            rows.sort(key=itemgetter("received_at", "access_id"))
        batch_size = len(rows) // 3
        for batch, crash_point in [
            (rows[:batch_size], "after"),
            (rows[batch_size:-batch_size], "before"),
        ]:
            harness.deliver(batch)
            crash_points[str(harness.lake_dir)] = crash_point
            with pytest.raises(Exception, match="stopped by the test"):
                harness.run()
        harness.deliver(rows[-batch_size:])
        return harness.run(), Lake(spark, str(harness.lake_dir))

    with patch.object(Lake, "publish", publish_with_injected_crash):
        with started_side_by_side(spark, run_with_crashes, SOURCE_TABLES) as futures:
            yield futures


def test_each_request_is_ingested_or_quarantined(after_stops, odd_dir):
    _, lake = after_stops["stream_ingest_events"].result()
    stored_ids = column(lake.read(EVENTS_LOG).filter("seq = 0"), "request_id")
    quarantined_ids = column(lake.read(QUARANTINE), "request_id")
    input_ids = {row["request_id"] for row in read_rows(odd_dir, "collect_requests")}
    assert sorted(stored_ids + quarantined_ids) == sorted(input_ids)


def test_hourly_manifest_matches_exported_files(spark, after_stops):
    manifest_df, lake = after_stops["stream_export_hourly"].result()
    paths = Path(lake.root).glob(
        "exports/client/analytics/*/*/*/*/ingest_date=*/part-*.json"
    )
    ids = column(spark.read.schema("id bigint").json(list(map(str, paths))), "id")
    assert len(ids) == len(set(ids)) == sum(column(manifest_df, "event_count"))


def test_deduplicated_submissions_preserve_full_first_request(after_stops, odd_dir):
    result_df, lake = after_stops["stream_drop_resends"].result()
    requests_by_id = {
        row["request_id"]: row for row in read_rows(odd_dir, "collect_requests")
    }
    submissions_df = lake.read(SUBMISSIONS).drop("submission", "ingest_date")
    assert_same_rows(
        submissions_df,
        [requests_by_id[request_id] for request_id in column(result_df, "request_id")],
    )


def test_running_stream_ingests_json_lines_incrementally(spark, lake, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream_df = read_input_stream(spark, str(inbox), "collect_requests", "json")
    query = ingest_stream(
        stream_df, lake, lambda: to_dataframe(spark, "domain_registry", [])
    ).start()
    try:
        for file_index in range(2):
            requests = [
                request(n, {"eventType": "click"}) for n in (file_index, file_index + 1)
            ]
            staging_path = tmp_path / f"{file_index}.json"
            staging_path.write_text(
                "\n".join(json.dumps(row, default=str) for row in requests)
            )
            staging_path.rename(inbox / staging_path.name)
            query.processAllAvailable()
            assert column(lake.read(EVENTS_LOG), "request_id") == list(
                range(file_index + 2)
            )
    finally:
        query.stop()


def test_hourly_export_has_no_duplicates_after_crash_before_status_update(
    spark, tmp_path
):
    harness = StreamHarness(spark, "stream_export_hourly", str(tmp_path), tmp_path)
    harness.deliver([make_event(1), make_event(2)])
    with stopped_at("beaconlake.jobs.delivery.settle"):
        harness.run()
    harness.deliver([make_event(3)])
    assert column(harness.run(), "event_count") == [3]
    paths = harness.lake_dir.glob(
        "exports/client/analytics/*/*/*/*/ingest_date=*/part-*.json"
    )
    lines = [line for path in paths for line in path.read_text().splitlines()]
    assert sorted(json.loads(line)["id"] for line in lines) == [1, 2, 3]


def test_hourly_export_defers_events_until_due(spark, tmp_path):
    harness = StreamHarness(spark, "stream_export_hourly", str(tmp_path), tmp_path)
    harness.deliver(
        [make_event(n, created_at=NOW + timedelta(hours=n)) for n in (-1, 0, 1, 30)]
    )
    for hours, expected_count in [(0, 1), (1, 2), (2, 3), (48, 4), (49, 4)]:
        manifest_df = harness.run(now=NOW + timedelta(hours=hours))
        assert column(manifest_df, "event_count") == [1] * expected_count


@pytest.mark.parametrize(
    "plan", ["stream_session_upsert", "stream_hourly_client_counts"]
)
def test_incremental_aggregation_does_not_read_existing_files(spark, tmp_path, plan):
    harness = StreamHarness(spark, plan, str(tmp_path), tmp_path)
    harness.deliver(
        [make_event(n, session_id="s", created_at=ago(days=n)) for n in range(1, 41)]
    )
    harness.run()
    original_files = {
        path: path.read_bytes() for path in harness.lake_dir.glob("*/write=*/*/part-*")
    }
    for path in original_files:
        path.write_text("made unreadable by the test")
    harness.deliver([make_event(41, session_id="s", created_at=ago(days=40))])
    harness.run()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert sum(column(harness.run(), "events")) == 41


def test_id_range_filter_stays_selective_with_outlier_ids(spark):
    batch_df = spark.range(999_000, 1_000_000).union(spark.range(7, 8))
    assert (
        spark.range(1_000_000).filter(id_range_filter(batch_df, "id")).count() == 1001
    )
    extremes_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id long")
    assert (
        extremes_df.union(batch_df).filter(id_range_filter(extremes_df, "id")).count()
        == 2
    )


def test_rate_limiter_evicts_state_older_than_one_minute(spark, tmp_path):
    harness = StreamHarness(spark, "stream_rate_limit", str(tmp_path), tmp_path)
    idle_peer_row = make_access_row(0, 0.999999, peer_ip="10.0.0.2")
    harness.deliver(
        [
            idle_peer_row,
            *(make_access_row(n, 1) for n in range(1, 31)),
            make_access_row(31, 61, "/collect"),
        ]
    )
    harness.run()
    history_df = Lake(spark, str(harness.lake_dir)).read(RATE_HISTORY)
    assert column(history_df, "access_id") == list(range(1, 31))

    harness.deliver([])
    harness.run()
    harness.deliver(
        [
            make_access_row(32, 61, "/api/v1/admin/"),
            make_access_row(33, 61.000001, "/api/v1/admin/"),
        ]
    )
    assert [
        (row["access_id"], row["retry_after"]) for row in collect_records(harness.run())
    ] == [(32, 1)]


@pytest.fixture
def scattered_burst(spark, tmp_path, monkeypatch) -> Path:
    """Write an access log with one long burst, out of order across four micro-batches of files."""
    rows = [make_access_row(n, n // 2 / 2) for n in range(1200)]
    Random(4).shuffle(rows)
    log_dir = tmp_path / "access_log.parquet"
    log_dir.mkdir()
    for file_index in range(4):
        pq.write_table(
            to_arrow_table("access_log", rows[file_index::4]),
            log_dir / f"{file_index}.parquet",
        )
    total_bytes = sum(path.stat().st_size for path in log_dir.iterdir())
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", total_bytes // (4 * cores) + 1)
    return log_dir


def test_rate_limiter_backfills_large_log_by_time_range(spark, lake, scattered_burst):
    data_dir = str(scattered_burst.parent)
    rejected_df = streams.stream_rate_limit(spark, data_dir, lake_dir=lake.root)
    expected_df = (
        gateway.rate_limit_admission(spark, data_dir)
        .filter("NOT admitted")
        .drop("admitted")
    )
    assert rejected_df.count() == expected_df.count() > 0
    assert_same_rows(
        rejected_df.select(*expected_df.columns), collect_records(expected_df)
    )
    lake.refresh()
    assert [
        last_batch_id + 1
        for name, last_batch_id in lake.notes.items()
        if name.startswith("stream/")
    ] == [4]


def test_rate_limiter_processes_large_inbox_as_single_batch(spark, scattered_burst):
    data_dir = str(scattered_burst.parent)
    rejected_df = streams.stream_rate_limit(spark, data_dir, inbox=str(scattered_burst))
    expected = EXPECTED["stream_rate_limit"](data_dir)
    assert rejected_df.count() == len(expected) > 0
    assert_same_rows(rejected_df, expected)


def test_attribution_applies_registry_changes(spark, tmp_path):
    entry = {"domain": "shop.example", "http_status": 200, "client_id": "acorn"}
    data_dir = write_tables(tmp_path / "data", domain_registry=[entry])
    harness = StreamHarness(spark, "stream_registry_attribution", data_dir, tmp_path)
    harness.deliver([request(1, None)])
    harness.run()

    changed_at = ago(hours=1) + timedelta(seconds=1)
    owner_change = {
        **entry,
        "client_id": "birch",
        "change_id": 1,
        "changed_at": changed_at,
        "removed": False,
    }
    write_tables(
        tmp_path / "data", domain_registry=[entry], registry_changes=[owner_change]
    )
    harness.deliver(
        [
            request(n, None, received_at=changed_at + timedelta(seconds=n))
            for n in (298, 299)
        ]
    )
    client_by_request = {
        row["request_id"]: row["client_id"] for row in collect_records(harness.run())
    }
    assert client_by_request == {1: "acorn", 298: "acorn", 299: "birch"}

    with pytest.raises(ValueError, match="backfill"):
        streams.stream_registry_attribution(
            spark, data_dir, lake_dir=str(harness.lake_dir)
        )
