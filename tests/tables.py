"""Helpers for building small input tables in tests."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from beaconlake.sources.inputs import SCHEMAS

NOW = datetime(2025, 3, 20, 15, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_event(log_id: int, event_data: object = None, **columns) -> dict:
    """Build an event log row with ``event_data`` as its ``eventData`` payload."""
    return {
        "id": log_id,
        "event_id": f"event-{log_id}",
        "event_type": "pageview",
        "event_ts": ago(hours=2),
        "created_at": ago(hours=2),
        "client_id": "acorn",
        "raw_event_data": json.dumps({"eventData": event_data}),
        **columns,
    }


def request(request_id: int, body: object, **columns) -> dict:
    """Build a collection request row, serializing ``body`` to JSON if it is a dict."""
    return {
        "request_id": request_id,
        "received_at": ago(hours=2),
        "host": "shop.example",
        "content_type": "application/json",
        "peer_ip": "10.0.0.1",
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **columns,
    }


def make_access_row(
    access_id: int, offset_seconds: float, path: str = "/pixel/a", **columns
) -> dict:
    """Build an access log row received ``offset_seconds`` after a fixed hour boundary."""
    return {
        "access_id": access_id,
        "received_at": ago(hours=2) + timedelta(seconds=offset_seconds),
        "http_method": "GET",
        "path": path,
        "peer_ip": "10.0.0.1",
        **columns,
    }


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, _arrow_schema(table))


def to_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: list
) -> list:
    """Apply a column function to ``texts`` and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(function(df["text"])).toArrow().column(0).to_pylist()


def read_parquet_text(root: str) -> str:
    """Return all Parquet data under ``root`` as text, including files no table references."""
    tables = (
        pq.ParquetFile(path).read() for path in Path(root).rglob("part-*.parquet")
    )
    return repr([table.to_pylist() for table in tables])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``, empty unless rows are given."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        arrow_table = to_arrow_table(table, tables.get(table, []))
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


def read_rows(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str | Path, statement: str) -> list[dict]:
    with _connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect().execute("SET TimeZone = 'UTC'")


@cache
def _arrow_schema(table: str) -> pa.Schema:
    columns = re.sub(r"array<(.*)>", r"\1[]", SCHEMAS[table]).replace(
        "timestamp", "timestamptz"
    )
    with _connect() as connection:
        connection.execute(
            f"CREATE TABLE t ({columns.translate(str.maketrans('<>:', '() '))})"
        )
        return connection.table("t").to_arrow_table().schema
