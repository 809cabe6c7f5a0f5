from __future__ import annotations

import json

import duckdb
import pytest

from beaconlake.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.tables import read_rows


def test_read_table_supports_csv_database_dump(spark, odd_dir, tmp_path):
    dump_query = (
        f"SELECT * RENAME (event_ts AS timestamp) FROM '{odd_dir}/events_log.parquet'"
    )
    duckdb.sql(f"COPY ({dump_query}) TO '{tmp_path}/events_log.csv' (HEADER)")
    events_df = read_table(spark, str(tmp_path), "events_log")
    assert_same_rows(events_df, read_rows(odd_dir, "events_log"))


def test_read_table_supports_json_lines(spark, odd_dir, tmp_path):
    requests = read_rows(odd_dir, "collect_requests")
    lines = [json.dumps(request, default=str) for request in requests]
    (tmp_path / "collect_requests.json").write_text("\n".join(lines))
    assert_same_rows(read_table(spark, str(tmp_path), "collect_requests"), requests)


def test_read_table_raises_on_missing_or_malformed_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="service_logs"):
        read_table(spark, str(tmp_path), "service_logs")
    # The JSON record is intentionally truncated.
    (tmp_path / "service_logs.json").write_text('{"collector": "on')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "service_logs").collect()
