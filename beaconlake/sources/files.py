"""Directory and small-file utilities for any Hadoop-compatible file system.

This module contains the library's only delete operation. It is restricted to directories
allocated by :func:`new_temp_path` in the current process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_own_folders: set[str] = set()
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("scoped_scratch")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match the glob ``pattern``."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def max_glob_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the maximum of :func:`glob_names` without fetching every name from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def new_temp_path(prefix: str) -> str:
    """Return a unique path starting with ``prefix`` and mark it as deletable by this process."""
    path = f"{prefix}{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if it is a directory owned by this process or a direct child of one.

    Returns whether the path was deleted.
    """
    if path not in _own_folders and path.rpartition("/")[0] not in _own_folders:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.delete(hadoop_path, True)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path under the cluster's shared checkpoint directory."""
    path = new_temp_path(f"{_shared_folder(spark).rstrip('/')}/beaconlake-{purpose}-")
    _scoped_scratch_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames that read from them are unusable afterwards, so consume results inside the block.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            delete_if_owned(spark, scratch_dir)


def materialize(df: DataFrame, *folders_by: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    The result survives executor loss, has no upstream lineage, and gives Spark size statistics.
    """
    path = new_scratch_dir(df.sparkSession, "rows")
    df.write.partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beaconlake-"))
    return sc.getCheckpointDir()
