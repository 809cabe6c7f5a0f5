"""Parquet tables with atomic multi-table commits.

Each change is staged in a new directory, ``<table>/write=<id>/[<partition>=<value>/]``. It becomes
visible once a versioned JSON file in ``_commits`` lists that directory. A job that stops before
committing leaves all tables unchanged, and no job overwrites files that it is reading.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date
from pyspark.sql.types import StructType

from beaconlake.operators.joins import join_null_safe, broadcast_if_small
from beaconlake.operators.sizing import repartition_for_write
from beaconlake.session import configure
from beaconlake.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition_by`` is the partition column, which must hold dates or path-safe values. If
    ``partition_rule`` gives a SQL expression over the other columns, it is derived on write.

    ``combine`` enables merge-on-read and lists SQL aggregates for all columns outside ``key``. An
    append then acts as an upsert without reading existing data: rows with the same key are merged
    on read or during compaction.
    """

    name: str
    schema: str
    partition_by: str | None = None
    partition_rule: str | None = None
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    combine: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> dict[str, str]:
        """A mapping of column names to data types."""
        fields = StructType.fromDDL(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key using the ``combine`` expressions."""
        return _enforce_schema(
            df.groupBy(*self.key).agg(*map(expr, self.combine)), self
        )


@dataclass(frozen=True)
class Change:
    """A staged table change: the data directories to add and those to remove."""

    table: Table
    added: frozenset[str]
    removed: frozenset[str] = frozenset()

    @property
    def partitions(self) -> set[str]:
        """The partitions with added or removed directories."""
        return _parse_partition_values(self.added | self.removed)

    @property
    def appended_to(self) -> set[str]:
        """The partitions with added directories but no removed ones."""
        return _parse_partition_values(self.added) - _parse_partition_values(
            self.removed
        )


class ConcurrentChangeError(RuntimeError):
    """Raised when another job has committed a conflicting change. The job is safe to retry."""


class Lake:
    """The tables stored under ``root``, or under a scratch directory if none is given.

    Write methods return a staged :class:`Change`, which is invisible to readers until committed
    with :meth:`publish`. Concurrent jobs must each use their own instance.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.is_scratch = not root
        self.root = (
            str(root).rstrip("/") if root else files.new_scratch_dir(spark, "lake")
        )
        self._folders: dict[str, list[str]] = {}
        self.notes: dict[str, Any] = {}
        latest_commit = files.max_glob_name(spark, f"{self.root}/_commits/*.json")
        self._version = (
            int(latest_commit.removesuffix(".json")) - 1 if latest_commit else 0
        )
        self.refresh()

    def refresh(self) -> None:
        """Load any commits that other jobs have published since the last refresh."""
        while files.exists(self.spark, self._next_commit()):
            commit = json.loads(files.read_text(self.spark, self._next_commit()))
            self._folders, self.notes = commit["folders"], commit["notes"]
            self._version += 1

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been committed, even if empty."""
        return table.name in self._folders

    def read(self, table: Table, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the committed rows of ``table``, optionally limited to ``partitions``."""
        df = self._scan(table, self._live(table, partitions)).drop("write")
        return table.combined(df) if table.combine else df

    def partitions(self, table: Table) -> set[str]:
        """Return the partitions of ``table`` that have data files."""
        return _parse_partition_values(self._live(table))

    def staged(self, change: Change) -> DataFrame:
        """Read the rows staged by ``change``."""
        return self._scan(change.table, change.added).drop("write")

    def append(self, table: Table, df: DataFrame, *, regroup: bool = True) -> Change:
        """Append ``df``. Pass ``regroup=False`` if it is already clustered by partition."""
        return Change(table, self._write(table, df, regroup))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        *,
        regroup: bool = True,
    ) -> Change:
        """Overwrite ``partitions``, or the whole table by default, with ``df``."""
        return Change(
            table, self._write(table, df, regroup), self._live(table, partitions)
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> Change:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        append_change = self.append(table, df)
        return Change(
            table, append_change.added, self._live(table, append_change.partitions)
        )

    def upsert(self, table: Table, df: DataFrame, *, regroup: bool = True) -> Change:
        """Upsert ``df`` into a partitioned table, replacing existing rows with the same key.

        Key matching is null-safe. Only directories that contain matching rows are rewritten.
        """
        append_change = self.append(table, df, regroup=regroup)
        candidate_dirs = self._live(
            table, append_change.partitions if table.partition_by in table.key else None
        )
        if not candidate_dirs:
            return append_change
        keys_df = broadcast_if_small(self.staged(append_change).select(*table.key))
        return self._superseding(
            append_change, self._folders_with(table, keys_df, candidate_dirs), keys_df
        )

    def delete(self, table: Table, partitions: Iterable[Any]) -> Change:
        """Drop ``partitions`` from ``table``."""
        return Change(table, frozenset(), self._live(table, partitions))

    def compact(self, table: Table) -> Change:
        """Rewrite the partitions that appends have fragmented across multiple directories."""
        dir_counts = Counter(map(_parse_partition_value, self._live(table)))
        fragmented_partitions = [
            partition for partition, count in dir_counts.items() if count > 1
        ]
        if not fragmented_partitions:
            return Change(table, frozenset())
        return self.replace(
            table, self.read(table, fragmented_partitions), fragmented_partitions
        )

    def publish(self, *changes: Change, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically commit ``changes`` and ``notes``. Setting a note to ``None`` removes it.

        Concurrent rewrites of the same directory conflict, as do concurrent appends to the same
        partition, which could introduce duplicates. An append does not conflict with a rewrite.

        Superseded directories are deleted if this process wrote them. Those from earlier runs are
        left in place and reported by :meth:`unused_folders`.
        """
        base_snapshot = {change.table: self._live(change.table) for change in changes}
        self.refresh()
        dirs_by_table = dict(self._folders)
        for change in changes:
            table_name = change.table.name
            base_dirs = base_snapshot[change.table]
            live_dirs = self._live(change.table)
            concurrent_change = Change(
                change.table, live_dirs - base_dirs, base_dirs - live_dirs
            )
            if (
                change.removed - live_dirs
                or change.appended_to & concurrent_change.appended_to
            ):
                raise ConcurrentChangeError(f"{table_name} was changed by another job")
            dirs_by_table[table_name] = sorted(
                set(dirs_by_table.get(table_name, ())) - change.removed | change.added
            )
        merged_notes = {**self.notes, **(notes or {})}
        commit_notes = {
            key: note for key, note in merged_notes.items() if note is not None
        }
        commit = json.dumps({"folders": dirs_by_table, "notes": commit_notes}, indent=1)
        files.create_text(self.spark, self._next_commit(), commit)
        self._folders, self.notes = dirs_by_table, commit_notes
        self._version += 1
        for change in changes:
            self._discard_superseded(change)

    def unused_folders(self) -> list[str]:
        """List orphaned data directories, either superseded or left by unfinished jobs."""
        orphan_paths = []
        for table_name in files.glob_names(self.spark, f"{self.root}/*"):
            table_root, live_dirs = f"{self.root}/{table_name}", self._folders.get(
                table_name, ()
            )
            for write_dir in files.glob_names(self.spark, f"{table_root}/write=*"):
                orphan_dirs = self._data_folders(
                    f"{table_root}/{write_dir}"
                ).difference(live_dirs)
                orphan_paths += [f"{table_root}/{folder}" for folder in orphan_dirs]
        return sorted(orphan_paths)

    def _folders_with(
        self, table: Table, keys_df: DataFrame, candidate_dirs: frozenset[str]
    ) -> frozenset[str]:
        matched_df = join_null_safe(
            self._scan(table, candidate_dirs), keys_df, table.key, "left_semi"
        )
        return frozenset(
            f"write={write_id}/{table.partition_by}={_format_partition_value(partition)}"
            for write_id, partition in matched_df.select("write", table.partition_by)
            .distinct()
            .collect()
        )

    def _superseding(
        self, append_change: Change, matched_dirs: frozenset[str], keys_df: DataFrame
    ) -> Change:
        """Extend ``append_change`` by rewriting ``matched_dirs`` without keys in ``keys_df``."""
        if not matched_dirs:
            return append_change
        table = append_change.table
        unmatched_df = join_null_safe(
            self._scan(table, matched_dirs), keys_df, table.key, "left_anti"
        )
        return Change(
            table,
            append_change.added | self._write(table, unmatched_df, regroup=True),
            matched_dirs,
        )

    def _discard_superseded(self, change: Change) -> None:
        table_root = f"{self.root}/{change.table.name}"
        deleted_count = sum(
            files.delete_if_owned(self.spark, f"{table_root}/{name}")
            for name in change.removed
        )
        if remaining_count := len(change.removed) - deleted_count:
            logger.warning(
                "%d superseded folders of earlier runs remain in %s",
                remaining_count,
                table_root,
            )

    def _next_commit(self) -> str:
        return f"{self.root}/_commits/{self._version + 1:010d}.json"

    def _live(
        self, table: Table, partitions: Iterable[Any] | None = None
    ) -> frozenset[str]:
        live_dirs = self._folders.get(table.name, ())
        if partitions is None:
            return frozenset(live_dirs)
        partition_values = set(map(_format_partition_value, partitions))
        return frozenset(
            folder
            for folder in live_dirs
            if _parse_partition_value(folder) in partition_values
        )

    def _scan(self, table: Table, data_dirs: frozenset[str]) -> DataFrame:
        schema = f"{table.schema}, write string"
        if not data_dirs:
            return empty_dataframe(self.spark, schema)
        table_root = f"{self.root}/{table.name}"
        paths = [f"{table_root}/{folder}" for folder in sorted(data_dirs)]
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_root)
            .parquet(*paths)
        )

    def _write(self, table: Table, df: DataFrame, regroup: bool) -> frozenset[str]:
        partition_cols = [table.partition_by] if table.partition_by else []
        df = _enforce_schema(df, table)
        if regroup:
            df = repartition_for_write(df, partition_cols, table.sort_by)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        path = files.new_temp_path(f"{self.root}/{table.name}/write=")
        df.write.partitionBy(*partition_cols).parquet(path)
        return self._data_folders(path)

    def _data_folders(self, path: str) -> frozenset[str]:
        """Return the data directories of a single write, relative to the table root."""
        write_dir = path.rpartition("/")[2]
        if files.exists(self.spark, f"{path}/*.parquet"):
            return frozenset([write_dir])
        partitions = files.glob_names(self.spark, f"{path}/*=*")
        return frozenset(f"{write_dir}/{partition}" for partition in partitions)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """Collect a timestamp column's distinct dates. Their low cardinality keeps the result small."""
    return [row[0] for row in df.select(to_date(column)).distinct().collect()]


def get_month_starts(dates: Iterable[date | None]) -> set[date | None]:
    """Return the first day of each month in ``dates``."""
    return {day and day.replace(day=1) for day in dates}


def _format_partition_value(value: Any) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _parse_partition_values(data_dirs: Iterable[str]) -> set[str]:
    return set(map(_parse_partition_value, data_dirs))


def _enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table schema, failing on nulls in required columns."""
    select_exprs = []
    for name, data_type in table.columns.items():
        partition_expr = table.partition_rule if name == table.partition_by else None
        column_expr = f"CAST({partition_expr or name} AS {data_type})"
        if name in table.required:
            column_expr = f"coalesce({column_expr}, raise_error('{table.name}.{name} is required'))"
        select_exprs.append(f"{column_expr} AS {name}")
    return df.selectExpr(*select_exprs)
