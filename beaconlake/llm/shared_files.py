"""Direct file I/O from tasks, on storage shared by all executors.

Paths are absolute URIs, as returned by ``beaconlake.sources.files.qualify_path``, on a file system
that Arrow supports: a local mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from beaconlake.llm.arrays import partition_runs, lengths_to_offsets

BUFFER_BYTES = 4 * 1024 * 1024


def exists(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.get_file_info(path).type == FileType.File


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def open_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``uri`` on success.

    A failed task leaves only the temporary file behind.
    """
    file_system, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def portions(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split an index into consecutive batches whose total ``size`` is about ``BUFFER_BYTES``."""
    return (
        index[rows]
        for rows in partition_runs(
            lengths_to_offsets(index["size"].to_numpy()), BUFFER_BYTES
        )
    )


def read_ranges(index: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes of each ``(file, offset, size)`` range, coalescing adjacent reads."""
    entries = zip(*(index[name].to_pylist() for name in ("file", "offset", "size")))
    for uri, file_entries in groupby(entries, key=lambda entry: entry[0]):
        reads: list[list[int]] = []
        for _, offset, size in file_entries:
            if (
                not reads
                or reads[-1][-1] != offset
                or offset - reads[-1][0] > BUFFER_BYTES
            ):
                reads.append([offset])
            reads[-1].append(offset + size)
        with open_input(uri) as file:
            for read_start, *ends in reads:
                data = file.read_at(ends[-1] - read_start, read_start)
                for start, end in zip([read_start, *ends], ends):
                    yield data[start - read_start : end - read_start]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
