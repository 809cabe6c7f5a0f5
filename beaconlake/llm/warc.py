"""Write web archives (WARC 1.1, ISO 28500), make them seekable, and read them by index.

An archive gzipped as a single stream is compact but not splittable: one task must read it
sequentially. :func:`normalize_archives` decompresses it once and rewrites each record as a separate
gzip member, with a sidecar index of offsets. Spark can then filter and partition the index like any
other table, and :func:`read_records` fetches only the matching records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
)

from beaconlake.llm import shared_files
from beaconlake.llm.corpus import (
    arrow_schema,
    configure_arrow_batch_size,
    text_or_empty,
)
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.sources import files
from beaconlake.sources.lake import empty_dataframe

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1024**3
COMPRESSION_LEVEL = 3
UNKNOWN_DATE = datetime.fromtimestamp(0, timezone.utc)
INDEX_SUFFIX = ".idx"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 * 1024 * 1024

_REPORT_SCHEMA = "source string, file string, records long, error string"
_INDEX_SCHEMA = "file string, offset long, size long, record_type string, record_id string, url string"
_RECORDS_SCHEMA = (
    "headers map<string,string>, http_headers map<string,string>, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page to single-stream gzip archives and return each archive's ``file``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records that refer to it. Every row produces a record,
    so duplicates of a response row are also responses. A null ``html`` becomes empty, a missing URL
    becomes ``about:blank``, and a page with a null id is never the target of a revisit. Use only
    the returned files, since task retries may leave orphan files.
    """
    payloads = (
        configure_arrow_batch_size(pages)
        .select(
            col("page_id").cast("long"),
            coalesce(nullif(text_or_empty("url"), lit("")), lit("about:blank")).alias(
                "url"
            ),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("content", unhex(sha2("payload", 256)))
    )
    revisit_targets = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1 AND original.page_id IS NOT NULL")
        .select("content", "original")
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archives, files.qualify_path(pages.sparkSession, folder), date
    )
    records = payloads.join(broadcast_if_small(revisit_targets), "content", "left")
    return files.materialize(records.mapInArrow(write_partition, "file string"))


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``file`` in ``archives`` to ``folder``, with one gzip member per record.

    Returns one report per archive: its ``source``, the new ``file``, the ``records`` count and any
    ``error``. Inputs may be uncompressed or use any gzip layout. For a corrupt archive, complete
    records before the corruption are kept. Duplicate and null paths are dropped. Each report is
    written last and marks its archive as done, so an interrupted job resumes without rewriting it.
    """
    sources = archives.select("file").dropna().distinct()
    normalize_partition = partial(
        _normalize_archives,
        files.qualify_path(archives.sparkSession, folder),
        arrow_schema(_REPORT_SCHEMA),
    )
    partitioned_sources = sources.repartitionByRange(max(sources.count(), 1), "file")
    return files.materialize(
        partitioned_sources.mapInArrow(normalize_partition, _REPORT_SCHEMA)
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``file`` of every archive in a folder or glob ``pattern``, without reading any."""
    return (
        spark.read.format("binaryFile").load(pattern).select(col("path").alias("file"))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read sidecar indexes in ``folder`` as ``file, offset, size, record_type, record_id, url``."""
    if not files.exists(spark, folder):
        return empty_dataframe(spark, _INDEX_SCHEMA)
    index = spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index.withColumn(
        "file", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the ``headers``, ``http_headers`` and ``payload`` of the records listed in ``index``.

    Header names are lowercased. For non-HTTP records, the payload is the entire content block.
    """
    read_partition = partial(_read_records, arrow_schema(_RECORDS_SCHEMA))
    return index.select("file", "offset", "size").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def digest_as_hex(labelled_digest: Column) -> Column:
    """Convert a ``sha1:<base32>`` header value to 40 hex digits, 10 per 8 base32 characters."""
    base32 = substring_index(labelled_digest, ":", -1)
    base32hex = translate(
        base32, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    )
    hex_groups = (
        conv(substring(base32hex, start, 8), 32, 16) for start in range(1, 32, 8)
    )
    return lower(concat(*(lpad(group, 10, "0") for group in hex_groups)))


def _write_archives(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
        with shared_files.open_output(uri) as file:
            for record in chain([first_record], records):
                bytes_written += file.write(compressor.compress(record))
                if bytes_written >= ARCHIVE_BYTES:
                    break
            file.write(compressor.flush())
        yield pa.record_batch({"file": [uri]})


def _serialize_record(
    date: str,
    content: bytes,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original is not None and original["page_id"] != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, content, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, content, **original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _record_id(date: str, content: bytes, page_id: int | None, url: str) -> str:
    """Return a deterministic id, so a revisit record can refer to its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {content.hex()}').urn}>"


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _normalize_archives(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
        report_uri = f"{folder}/_reports/{name}.json"
        if not shared_files.exists(report_uri):
            report = {"source": source, "file": f"{folder}/{name}"} | _rewrite_archive(
                source, folder, name
            )
            with shared_files.open_output(report_uri) as file:
                file.write(json.dumps(report).encode())
        with shared_files.open_input(report_uri) as file:
            yield pa.RecordBatch.from_pylist([json.loads(file.read())], schema)


def _rewrite_archive(source: str, folder: str, name: str) -> dict:
    n_records, offset, error = 0, 0, None
    with (
        io.BufferedReader(
            shared_files.open_input(source), shared_files.BUFFER_BYTES
        ) as raw,
        shared_files.open_output(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar,
        shared_files.open_output(f"{folder}/{name}") as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            for headers, member in _members(stream):
                entry = {
                    "file": name,
                    "offset": offset,
                    "size": archive.write(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"records": n_records, "error": error}


def _members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytearray]]:
    """Yield each record's headers and gzip member, buffering one compressed record at a time."""
    while raw_headers := stream.readline(_MAX_HEADER_BYTES):
        if not raw_headers.strip():
            continue
        if not raw_headers.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        while not raw_headers.endswith(_BLANK_LINE):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(raw_headers))):
                raise EOFError("a record's headers do not end")
            raw_headers += line
        headers = _parse_headers(raw_headers)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")

        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
        member = bytearray(compressor.compress(raw_headers))
        remaining = int(headers["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, shared_files.BUFFER_BYTES))):
                raise EOFError("a record is cut off")
            member += compressor.compress(chunk)
            remaining -= len(chunk)
        yield headers, member + compressor.compress(_BLANK_LINE) + compressor.flush()


def _read_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in chain.from_iterable(map(shared_files.portions, batches)):
        records = [
            _parse_record(member) for member in shared_files.read_ranges(entries)
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(member: bytes) -> dict:
    raw_headers, _, body = zlib.decompress(member, _GZIP_WINDOW).partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    raw_http_headers = b""
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
    return {
        "headers": headers,
        "http_headers": _parse_headers(raw_http_headers),
        "payload": payload,
    }
