from __future__ import annotations

import csv
import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from beaconlake.jobs import delivery, export
from beaconlake.jobs.delivery import (
    BACKUP,
    CLIENT,
    retry_failed_backups,
    get_undelivered_events,
)
from beaconlake.jobs.export import TenantBuckets, ExportSettings
from beaconlake.operators import exports
from beaconlake.plans import exports as plans
from beaconlake.plans.collection import ingest_with_export_trigger
from beaconlake.sources.export_files import read_records, write_records
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EXPORT_LEDGER, EXPORT_MANIFEST, EVENTS_LOG
from tests.compare import assert_same_rows, column, collect_records
from tests.models.payloads import export_record
from tests.odd_rows import random_json_value
from tests.stops import stopped_at
from tests.tables import (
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
    make_event(5, created_at=ago(days=3)),
    make_event(1, {"price": 20.0}, created_at=ago(days=2)),
    make_event(2, created_at=ago(days=2)),
    make_event(3, created_at=ago(days=1)),
    make_event(0, created_at=None),
    make_event(4, created_at=ago(days=9), processed_at=ago(days=8)),
]


@pytest.fixture
def log(spark):
    return to_dataframe(spark, "events_log", EVENTS)


@pytest.fixture
def settings(tmp_path):
    return ExportSettings(
        str(tmp_path / "client"), str(tmp_path / "backup"), site_id="site"
    )


def json_lines(
    folder: str, pattern: str = "analytics/2025/03/20/*/part-*.json"
) -> list[dict]:
    paths = Path(folder).glob(pattern)
    return [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet"])
def test_round_trip_preserves_special_characters_and_nulls(
    spark, tmp_path, file_format
):
    rng = Random(3)

    def random_text() -> str | None:
        characters = rng.choices("\"',\\\n\r\t\0 #aé😀\ufeff\u2028", k=rng.randrange(5))
        return "".join(characters) if rng.random() < 0.9 else None

    rows = [
        make_event(n, url=random_text(), path=random_text(), client_id=random_text())
        | {
            "raw_event_data": json.dumps(
                random_json_value(rng), indent=rng.choice([None, 1])
            )
        }
        for n in range(5000)
    ]
    export_df = exports.export_records(to_dataframe(spark, "events_log", rows))
    write_records(export_df, str(tmp_path / "out"), file_format)
    reloaded_df = read_records(
        spark, [str(tmp_path / "out")], file_format, dict(export_df.dtypes)
    )
    json_columns = ["raw_event_data"] if file_format == "json" else []
    assert_same_rows(
        reloaded_df.select(*export_df.columns), map(export_record, rows), json_columns
    )


def test_rejects_invalid_settings(spark, odd_dir, settings):
    with pytest.raises(ValueError, match="lake_dir"):
        plans.export_run_json(spark, odd_dir, client_target=settings.client_target)
    with pytest.raises(ValueError, match="format"):
        ExportSettings("somewhere", file_format="xml")
    with pytest.raises(ValueError, match="client target"):
        ExportSettings("")


@pytest.mark.parametrize("limit", [1, 2, 4, 5, 9])
def test_oldest_events_breaks_ties_by_id_and_sorts_nulls_last(log, limit):
    oldest_df = exports.oldest_events(exports.pending_events(log), limit)
    assert column(oldest_df, "id") == sorted([5, 1, 2, 3, 0][:limit])


@pytest.mark.parametrize("shared_time", [ago(days=1), None])
def test_oldest_events_handles_skewed_timestamps(spark, shared_time):
    rows = [make_event(999, created_at=ago(days=2))]
    rows += [
        make_event(log_id, created_at=shared_time) for log_id in reversed(range(500))
    ]
    assert column(
        exports.oldest_events(to_dataframe(spark, "events_log", rows), 3), "id"
    ) == [0, 1, 999]


def test_runs_deliver_each_event_once_with_metadata(lake, log, settings):
    first_export = export.export_pending(lake, log, settings, NOW, limit=2)
    for target, root in first_export.roots.items():
        delivered = json_lines(root, "part-*.json")
        assert [record["id"] for record in delivered] == [5, 1]
        assert repr(delivered[1]["raw_event_data"]) == "{'eventData': {'price': 20.0}}"
        [manifest] = json_lines(root, "_manifest/part-*.json")
        assert manifest.pop("location").endswith(
            f"{target}/analytics/2025/03/20/{first_export.export_id}"
        )
        assert manifest == {
            "export_id": first_export.export_id,
            "target": target,
            "client_id": None,
            "hour": None,
            "export_time": "2025-03-20T15:00:00.000000+00:00",
            "format": "json",
            "site_id": "site",
            "event_count": 2,
            "range_start": "2025-03-17T15:00:00.000000+00:00",
            "range_end": "2025-03-18T15:00:00.000000+00:00",
            "size_bytes": sum(
                path.stat().st_size for path in Path(root).glob("part-*")
            ),
            "success": True,
            "error": None,
        }

    export.export_pending(lake, log, settings, NOW)
    last_export = export.export_pending(lake, log, settings, NOW)
    assert sorted(record["id"] for record in json_lines(settings.client_target)) == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert column(lake.read(EXPORT_MANIFEST), "event_count") == [0, 0, 2, 2, 3, 3]
    assert not list(Path(last_export.roots[CLIENT]).glob("part-*"))


def test_csv_export_uses_standard_dialect_and_can_omit_client_id(lake, log, tmp_path):
    settings = ExportSettings(str(tmp_path / "client"), file_format="CSV")
    result = export.export_pending(
        lake, log, settings, NOW, since=ago(days=1), with_client_id=False
    )
    [path] = Path(result.roots[CLIENT]).glob("part-*.csv")
    [record] = csv.DictReader(path.read_text().splitlines())
    assert list(record) == list(export_record(EVENTS[3]))[:-1]
    assert (record["id"], record["raw_event_data"]) == ("3", '{"eventData": null}')


def test_failed_client_write_leaves_events_pending(lake, log, settings):
    Path(settings.client_target).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="client"):
        export.export_pending(lake, log, settings, NOW)
    [manifest] = collect_records(lake.read(EXPORT_MANIFEST))
    assert (manifest["target"], manifest["success"]) == (CLIENT, False)
    assert get_undelivered_events(lake, log).count() == 5


def test_failed_backup_does_not_block_delivery_and_can_be_retried(lake, log, settings):
    Path(settings.backup_target).write_text("a file where the folder should be")
    assert list(export.export_pending(lake, log, settings, NOW).roots) == [CLIENT]
    success_by_target = {
        row["target"]: row["success"]
        for row in collect_records(lake.read(EXPORT_MANIFEST))
    }
    assert success_by_target == {CLIENT: True, BACKUP: False}
    assert get_undelivered_events(lake, log).isEmpty()

    Path(settings.backup_target).unlink()
    for _ in range(2):
        retry_failed_backups(lake)
    assert sorted(record["id"] for record in json_lines(settings.backup_target)) == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert column(lake.read(EXPORT_MANIFEST).filter("success"), "event_count") == [5, 5]


@pytest.mark.parametrize("step", ["write_records", "settle", "_leave_manifest"])
def test_interrupted_export_recovers_without_data_loss_or_duplicates(
    spark, lake, log, settings, step
):
    with stopped_at(f"beaconlake.jobs.delivery.{step}"):
        export.export_pending(lake, log, settings, NOW, limit=3)
    reopened_lake = Lake(spark, lake.root)
    assert reopened_lake.read(EXPORT_LEDGER).isEmpty()
    export.export_pending(reopened_lake, log, settings, NOW, limit=None)
    for target in (settings.client_target, settings.backup_target):
        assert sorted(record["id"] for record in json_lines(target)) == [0, 1, 2, 3, 5]
    assert column(reopened_lake.read(EXPORT_LEDGER), "id") == [0, 1, 2, 3, 5]


@pytest.mark.parametrize("visible", [0, 90, 180], ids=["nothing", "half", "all"])
def test_interrupted_backlog_drain_resumes_with_same_exports(
    spark, lake, tmp_path, monkeypatch, visible
):
    rows = [
        make_event(n, created_at=ago(minutes=n // 3) if n % 5 else None)
        for n in range(500)
    ]
    data_dir = write_tables(tmp_path / "data", events_log=rows)
    options = {"lake_dir": lake.root, "size": 60, "exports_per_wave": 3}

    def write_and_fail_on_second_wave(df, root, *write_args):
        should_fail = root.endswith("wave=2")
        write_records(df.limit(visible) if should_fail else df, root, *write_args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(delivery, "write_records", write_and_fail_on_second_wave)
        plans.export_backlog_drain(spark, data_dir, **options)
    assert Lake(spark, lake.root).read(EXPORT_LEDGER).count() == 180
    with pytest.raises(RuntimeError, match="drain"):
        plans.export_pending_csv(spark, data_dir, lake_dir=lake.root)

    late_event = make_event(500, created_at=ago(days=9))
    write_tables(tmp_path / "data", events_log=[*rows, late_event])
    exported_rows = collect_records(
        plans.export_backlog_drain(spark, data_dir, **options)
    )

    rows.sort(key=lambda row: (row["created_at"] is None, row["created_at"], row["id"]))
    expected_positions = {
        row["id"]: (index // 60 + 1, index % 60 + 1) for index, row in enumerate(rows)
    }
    assert len(exported_rows) == 501
    assert {
        r["id"]: (r["export_no"], r["position"]) for r in exported_rows
    } == expected_positions | {500: (10, 1)}
    export_sizes = {row["export_no"]: row["event_count"] for row in exported_rows}
    assert export_sizes == dict.fromkeys(range(1, 9), 60) | {9: 20, 10: 1}
    export_dirs = Path(lake.root).glob(
        "exports/client/analytics/*/*/*/*/wave=*/export_id=*"
    )
    assert len(list(export_dirs)) == 10


def test_exports_are_isolated_by_tenant(spark, lake, tmp_path):
    tenants = [
        {"client_id": "acorn", "client_bucket": "shared", "backup_bucket": "copies"},
        {"client_id": "Acorn", "client_bucket": "shared"},
        {"client_id": "birch", "client_bucket": "../outside"},
        {"client_id": "cedar", "client_bucket": "cedar", "export_format": "xml"},
    ]
    client_ids = ["acorn", "Acorn", "birch", "cedar", "stranger", None]
    events_df = to_dataframe(
        spark,
        "events_log",
        [make_event(n, client_id=client_ids[n % 6]) for n in range(12)],
    )
    root = tmp_path / "buckets"
    tenants_df = to_dataframe(spark, "tenant_configs", tenants)
    export.export_to_tenants(lake, events_df, tenants_df, TenantBuckets(str(root)), NOW)

    paths = sorted(root.glob("*/analytics/2025/03/20/*/*/*/part-*.json"))
    client_ids_per_file = [
        [row["client_id"] for row in json_lines(path.parent, path.name)]
        for path in paths
    ]
    assert sorted(client_ids_per_file) == [
        ["Acorn"] * 2,
        ["acorn"] * 2,
        ["acorn"] * 2,
        ["birch"] * 2,
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["buckets", "lake"]
    assert column(get_undelivered_events(lake, events_df), "id") == [3, 4, 5, 9, 10, 11]


def test_due_tenants_export_to_configured_locations_despite_target_failures(
    spark, lake, tmp_path
):
    tenants = [
        {"client_id": "acorn", "client_bucket": "here", "backup_bucket": "blocked"},
        {"client_id": "birch", "client_bucket": "nowhere", "backup_bucket": "here"},
        {"client_id": "cedar", "client_bucket": "here", "export_schedule": "daily"},
    ]
    events = [
        make_event(n, client_id=tenant["client_id"]) for n, tenant in enumerate(tenants)
    ]
    events += [
        row | {"id": row["id"] + 3, "processed_at": ago(hours=1)} for row in events
    ]
    data_dir = write_tables(
        tmp_path / "data", events_log=events, tenant_configs=tenants
    )
    (tmp_path / "blocked").write_text("a file where the folder should be")
    bucket_locations = {
        name: (tmp_path / name).as_uri() for name in ("here", "blocked")
    }

    def run_export(birch_location: str) -> list[tuple]:
        options = {
            "lake_dir": lake.root,
            "bucket_locations": bucket_locations | {"nowhere": birch_location},
        }
        report_df = plans.export_due_tenants(spark, data_dir, **options)
        return [row[3:] for row in sorted(report_df.collect())]

    outcomes = run_export("unknown://bucket")
    assert outcomes == [
        ("exported", 1, 0, 0),
        ("failed", 0, 1, 1),
        ("not_due", 0, 0, 1),
    ]
    lake.refresh()
    failed_df = (
        lake.read(EXPORT_MANIFEST).filter("NOT success").select("client_id", "target")
    )
    assert sorted(failed_df.collect()) == [("acorn", BACKUP), ("birch", CLIENT)]
    assert column(lake.read(EVENTS_LOG).filter("id < 3"), "processed_at") == [
        None,
        None,
        NOW,
    ]

    with stopped_at("beaconlake.jobs.delivery._publish"):
        run_export(str(tmp_path / "mended"))
    assert run_export(str(tmp_path / "mended"))[:2] == [("not_due", 0, 0, 0)] * 2
    (tmp_path / "blocked").unlink()
    retry_failed_backups(Lake(spark, lake.root))
    for bucket, expected_ids in [("mended", [1]), ("blocked", [0])]:
        assert [
            row["id"] for row in json_lines(tmp_path / bucket, "**/part-*.json")
        ] == expected_ids


def test_restore_deduplicates_overlapping_backups_across_formats(spark, lake, tmp_path):
    rows = [
        make_event(n, {"n": n}, visitor_id=f"v{n}", url="", path=' "a",\r\n')
        for n in range(4)
    ]
    rows[0]["created_at"] = None
    for offset, file_format in enumerate(["json", "csv", "parquet"]):
        settings = ExportSettings(
            str(tmp_path / "client"), str(tmp_path / "backup"), file_format
        )
        events_df = to_dataframe(spark, "events_log", rows[offset : offset + 2])
        export.export_pending(Lake(spark), events_df, settings, ago(hours=offset))
    erasure_request = {
        "ticket_id": 1,
        "kind": "erase",
        "client_id": "acorn",
        "visitor_id": "v3",
    }
    data_dir = write_tables(tmp_path / "data", subject_requests=[erasure_request])

    options = {"backup_dir": str(tmp_path / "backup"), "lake_dir": lake.root}
    for _ in range(2):
        restored_df = plans.restore_from_backups(spark, data_dir, **options)
    original_rows = (
        to_arrow_table("events_log", rows).select(restored_df.columns[:-2]).to_pylist()
    )
    backup_history = [(1, ago(hours=0)), (2, ago(hours=1)), (2, ago(hours=2))]
    backups = [
        {"copies": copies, "first_backup_at": first_backup_at}
        for copies, first_backup_at in backup_history
    ]
    assert_same_rows(
        restored_df, [row | backup for row, backup in zip(original_rows, backups)]
    )
    assert "v3" not in read_parquet_text(lake.root)


def test_parquet_export_is_incremental_and_partitioned_by_client_with_consistent_schema(
    spark, lake, tmp_path
):
    client_ids = ["acorn", "Acorn", "", None, "a/b"]
    rows = [
        make_event(n, client_id=client_ids[n % 5], url="u" if n == 0 else None)
        for n in range(10)
    ]
    data_dir = write_tables(tmp_path / "data", events_log=rows)
    result_dfs = [
        plans.export_since_parquet(spark, data_dir, lake_dir=lake.root)
        for _ in range(2)
    ]
    assert [df.count() for df in result_dfs] == [10, 0]

    paths = Path(lake.root).glob(
        "exports/client/analytics/2025/03/20/*/client=*/part-*"
    )
    tables = [pq.ParquetFile(path).read() for path in paths]
    assert [len(set(table["client_id"].to_pylist())) for table in tables] == [1] * 5
    assert len({tuple(table.schema.types) for table in tables}) == 1


def test_triggered_export_includes_pending_events_from_previous_run(
    spark, lake, tmp_path
):
    single_event = {"eventType": "click"}
    large_batch = {"eventType": "batch", "events": [single_event] * 4}
    bodies = [single_event, large_batch, single_event, large_batch, single_event]
    requests = [
        request(n, body, received_at=ago(minutes=9 - n))
        for n, body in enumerate(bodies)
    ]
    for request_count in (3, 5):
        data_dir = write_tables(
            tmp_path / f"first {request_count}",
            collect_requests=requests[:request_count],
        )
        result_df = ingest_with_export_trigger(spark, data_dir, lake_dir=lake.root)

    exported_by = [
        row["exported_by"] for row in collect_records(result_df.orderBy("request_id"))
    ]
    assert exported_by == [1, 1, 3, 3, None]
    written_counts = Counter(
        record["export_id"] for record in json_lines(f"{lake.root}/exports/client")
    )
    manifest = collect_records(
        Lake(spark, lake.root).read(EXPORT_MANIFEST).orderBy("export_time")
    )
    assert {row["export_id"]: row["event_count"] for row in manifest} == written_counts
    assert [
        (row["event_count"], row["range_start"], row["range_end"]) for row in manifest
    ] == [
        (6, ago(minutes=9), ago(minutes=8)),
        (6, ago(minutes=7), ago(minutes=6)),
    ]
