from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beaconlake.cli import main
from beaconlake.plans.catalog import all_plans
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EXPORT_LEDGER
from tests.tables import request, parse_utc, write_tables


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_plans()) <= set(capsys.readouterr().out.split())


def test_docs_list_every_plan():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(all_plans())


def test_jobs_run_end_to_end_in_shared_directory(spark, tmp_path, capsys):
    requests = [request(request_id, {"eventType": "click"}) for request_id in range(3)]
    data_dir = write_tables(tmp_path / "data", collect_requests=requests)

    def run_plan(plan, *options):
        main([plan, data_dir, "--lake-dir", data_dir, *options])

    def get_export_status(output_name):
        main(["export_status", data_dir, "--output", str(tmp_path / output_name)])
        return list(pq.read_table(tmp_path / output_name).to_pylist()[0].values())

    run_plan("ingest_events")
    assert "unauthorized_shop.example" in capsys.readouterr().out
    run_plan("export_run_json", "--limit", "2", "--now", "2025-03-21T02:00+02:00")
    assert get_export_status("exported") == [3, 2, 1, parse_utc("2025-03-21")]

    run_plan("nightly_log_maintenance", "--now", "2025-03-22")
    main(["compact", data_dir])
    assert Lake(spark, data_dir).read(EXPORT_LEDGER).isEmpty()
    assert get_export_status("merged") == [3, 2, 1, parse_utc("2025-03-21")]

    run_plan("export_pending_csv", "--now", "2025-03-25")
    run_plan("retention_cleanup", "--now", "2025-03-29")
    assert get_export_status("expired") == [1, 1, 0, parse_utc("2025-03-25")]

    run_plan("ingest_events")
    assert get_export_status("redelivered") == [1, 1, 0, parse_utc("2025-03-25")]
