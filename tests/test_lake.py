from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from beaconlake.sources import files
from beaconlake.sources.lake import ConcurrentChangeError, Lake, Table
from tests.compare import column
from tests.stops import stopped_at
from tests.tables import read_parquet_text

NOTES = Table(
    "notes",
    "name string, text string, day date",
    "day",
    key=("name",),
    required=("text",),
)
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema).coalesce(1)


def test_changes_are_visible_only_after_publish(spark, lake, notes):
    change = lake.append(NOTES, notes(("a", "first", MONDAY), ("b", "undated", None)))
    assert column(lake.staged(change), "text") == ["first", "undated"]
    with stopped_at("beaconlake.sources.files.create_text"):
        lake.publish(change, notes={"step": 1})
    assert Lake(spark, lake.root).read(NOTES).isEmpty()
    assert len(lake.unused_folders()) == 2

    lake.publish(change, notes={"step": 1})
    reopened = Lake(spark, lake.root)
    assert reopened.notes == {"step": 1}
    assert column(reopened.read(NOTES, [None]), "text") == ["undated"]
    assert reopened.unused_folders() == []


def test_null_in_required_column_fails_entire_write(lake, notes):
    with pytest.raises(Exception, match="notes.text is required"):
        lake.append(NOTES, notes(("a", "fine", MONDAY), ("b", None, TUESDAY)))
    assert not lake.has(NOTES)


def test_upsert_rewrites_only_folders_with_outdated_rows(lake, notes):
    lake.publish(
        lake.append(NOTES, notes((None, "outdated", MONDAY), ("b", "beside", MONDAY)))
    )
    unrelated_change = lake.append(NOTES, notes(("c", "elsewhere", MONDAY)))
    lake.publish(unrelated_change)
    change = lake.upsert(NOTES, notes((None, "moved", TUESDAY), ("d", "new", MONDAY)))
    lake.publish(change)
    assert column(lake.read(NOTES), "text") == ["beside", "elsewhere", "moved", "new"]
    assert not change.removed & unrelated_change.added
    assert "outdated" not in read_parquet_text(lake.root)

    lake.publish(lake.compact(NOTES))
    assert column(lake.read(NOTES), "text") == ["beside", "elsewhere", "moved", "new"]
    assert len(list(Path(lake.root).glob("notes/*/day=*"))) == 2


def test_concurrent_writes_conflict_only_on_same_operation_and_partition(
    spark, lake, notes
):
    lake.publish(lake.append(NOTES, notes(("a", "a", MONDAY))))
    rewriter, stale_rewriter, stale_appender, disjoint_writer = (
        Lake(spark, lake.root) for _ in range(4)
    )
    lake.publish(lake.append(NOTES, notes(("b", "b", MONDAY))))
    disjoint_writer.publish(disjoint_writer.append(NOTES, notes(("c", "c", TUESDAY))))
    with pytest.raises(ConcurrentChangeError):
        stale_appender.publish(stale_appender.append(NOTES, notes(("b", "b", MONDAY))))

    rewriter.publish(
        rewriter.replace(NOTES, notes(("a", "rewritten", MONDAY)), [MONDAY])
    )
    lake.publish(lake.append(NOTES, notes(("d", "d", MONDAY))))
    with pytest.raises(ConcurrentChangeError):
        stale_rewriter.publish(
            stale_rewriter.replace(NOTES, notes(("a", "x", MONDAY)), [MONDAY])
        )
    assert column(Lake(spark, lake.root).read(NOTES), "text") == [
        "b",
        "c",
        "d",
        "rewritten",
    ]


def test_rows_with_same_key_are_merged_on_read_and_compaction(lake, notes):
    merge_table = replace(
        NOTES, combine=("max_by(text, day) AS text", "max(day) AS day")
    )
    for row in [("a", "old", MONDAY), *[("b", "b", MONDAY)] * 2, ("a", "new", TUESDAY)]:
        lake.publish(lake.append(merge_table, notes(row)))
    assert column(lake.read(merge_table), "text") == ["b", "new"]
    lake.publish(lake.compact(merge_table))
    assert column(lake.read(merge_table), "text") == ["b", "new"]
    assert column(lake.read(NOTES), "text") == ["b", "new", "old"]


def test_folders_from_previous_runs_are_reported_but_not_deleted(
    lake, notes, monkeypatch, caplog
):
    lake.publish(lake.append(NOTES, notes(("a", "old", MONDAY))))
    monkeypatch.setattr(files, "_own_folders", set())
    with caplog.at_level(logging.WARNING):
        lake.publish(lake.replace(NOTES, notes(("a", "new", MONDAY))))
    [superseded_dir] = lake.unused_folders()
    assert "old" in read_parquet_text(superseded_dir)
    assert column(lake.read(NOTES), "text") == ["new"]
    assert "1 superseded folders" in caplog.text


def test_delete_if_owned_skips_unowned_folders(spark, tmp_path):
    assert not files.delete_if_owned(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_dir_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with files.scratch_scope(spark):
        scratch_dir = files.new_scratch_dir(spark, "test")
        spark.range(1).write.parquet(scratch_dir)
    checkpoint_dir = (
        spark.conf.get(files.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)
    assert not files.exists(spark, scratch_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_SETTING):
        files.new_scratch_dir(cluster_session, "test")
