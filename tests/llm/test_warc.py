"""Tests for WARC round trips, gzip member layout, corruption and reruns. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from beaconlake.llm import queries, warc
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import generate_text, run_sql, with_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
PAGES = [
    (1, "https://example.org/a", "é" * 500),
    (7, "https://example.org/ü x\r\nWARC-Type: forged", "é" * 500),
    (3, None, "é" * 500),
    (4, "", "x" * 999),
    (5, "https://example.org/b", "x" * 999),
    (6, "https://example.org/c", None),
    (8, "https://example.org/d", ""),
    (9, "https://example.org/e", FAKE_WARC_RECORD),
    (-2, "https://example.org/f", generate_text(1, 1_200_000)),
    *((n, f"https://example.org/{n}", "hot" * 400) for n in range(100, 400)),
]


def make_pages_table(pages: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, page)) for page in pages], PAGE_SCHEMA
    )


def read_gzip_members(path: Path) -> list[bytes]:
    members, data = [], path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def make_resource_record(record_id: int) -> bytes:
    block = random.Random(record_id).randbytes(3000)
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:{record_id}\r\nNote: a\r\n b\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("pages", [PAGES, [], None], ids=["odd", "empty", "sample"])
def test_archived_pages_matches_equivalent_sql(spark, tmp_path, corpus_dir, pages):
    data_dir = corpus_dir if pages is None else tmp_path
    pq.write_table(make_pages_table(pages or []), tmp_path / "pages.parquet")
    expected = run_sql(data_dir, "pages", queries.equivalent_sql("archived_pages"))
    assert_same_rows(queries.archived_pages(spark, str(data_dir)), expected)


def test_normalize_writes_one_gzip_member_per_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 100_000)
    pages = [*PAGES, PAGES[1], (None, None, "é" * 500), *[(None, None, "z" * 1000)] * 2]
    pages_df = spark.createDataFrame(make_pages_table(pages)).coalesce(1)
    pages_df = with_conflicting_columns(pages_df, "content", "original", "payload")
    archives_df = warc.write_archives(pages_df, str(tmp_path / "whole files"))
    report = collect_records(
        warc.normalize_archives(archives_df, str(tmp_path / "seekable"))
    )
    assert len(report) == 2 and sum(row["records"] for row in report) == len(pages)
    for row in report:
        [source_bytes] = read_gzip_members(Path(row["source"].removeprefix("file:")))
        members = read_gzip_members(Path(row["file"].removeprefix("file:")))
        assert (b"".join(members), len(members), row["error"]) == (
            source_bytes,
            row["records"],
            None,
        )

    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "seekable")))
    digest = warc.digest_as_hex(col("headers")["warc-payload-digest"])
    records = records_df.withColumn("digest", digest).collect()
    response_payloads = {
        row.headers["warc-record-id"]: row.payload
        for row in records
        if row.headers["warc-type"] == "response"
    }
    page_counts = Counter()
    for row in records:
        payload = response_payloads[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert row.digest == hashlib.sha1(payload).hexdigest()
        page_counts[row.headers.get("page-id"), payload.decode()] += 1
    assert page_counts == Counter(
        (page_id and str(page_id), html or "") for page_id, _, html in pages
    )
    assert sum(row.headers["warc-type"] == "revisit" for row in records) == 299 + 3


def test_normalize_preserves_complete_records_from_external_archives(spark, tmp_path):
    records = [make_resource_record(record_id) for record_id in range(3)]
    warc_bytes = b"".join(records)
    # The last three archives are intentionally corrupt.
    archives = {
        "plain.warc": (warc_bytes, 3),
        "members.warc.gz": (b"".join(map(gzip.compress, records)), 3),
        "nothing.warc.gz": (gzip.compress(b""), 0),
        "bad-cut.warc.gz": (gzip.compress(warc_bytes)[:-1000], 2),
        "bad-tail.warc.gz": (gzip.compress(records[0] + b"junk\r\n"), 1),
        "bad-length.warc": (b"WARC/1.1\r\nContent-Length: -1\r\n\r\n", 0),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in archives.items():
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    archives_df = archives_df.union(archives_df).union(spark.sql("SELECT string(NULL)"))

    report = collect_records(warc.normalize_archives(archives_df, output_dir))
    assert len(report) == len(archives)
    for row in report:
        name = row["source"].rpartition("/")[2]
        assert (
            read_gzip_members(Path(row["file"].removeprefix("file:")))
            == records[: archives[name][1]]
        )
        assert (row["error"] is not None) == name.startswith("bad")

    matching_records = warc.read_records(
        warc.read_index(spark, output_dir).filter("url = 'urn:1'")
    ).collect()
    assert [bytes(row.payload) for row in matching_records] == [
        random.Random(1).randbytes(3000)
    ] * 3
    assert matching_records[0].headers["note"] == "a b"

    mtimes = {path: path.stat().st_mtime_ns for path in Path(output_dir).glob("*.gz")}
    assert_same_rows(warc.normalize_archives(archives_df, output_dir), report)
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in Path(output_dir).glob("*.gz")
    }
