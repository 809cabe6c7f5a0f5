"""Tests for streaming exact deduplication: restarts, digest collisions and edge cases."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from beaconlake.llm import exact_dedup, queries
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 400_000)
ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS * 2,
            "ONE",
            "one ",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
            *["hot"] * 50,
        ]
    )
)


@pytest.mark.parametrize("rows", [ROWS, [], None], ids=["odd", "empty", "sample"])
def test_report_matches_equivalent_sql(spark, tmp_path, corpus_dir, rows):
    input_dir = corpus_dir if rows is None else tmp_path
    pq.write_table(
        make_documents_table(rows or []),
        tmp_path / "documents.parquet",
        row_group_size=10,
    )
    expected = run_sql(
        input_dir, "documents", queries.equivalent_sql("exact_duplicate_groups")
    )
    assert_same_rows(queries.exact_duplicate_groups(spark, str(input_dir)), expected)


@pytest.mark.parametrize("files", [6, 30])
def test_micro_batch_count_is_bounded_regardless_of_file_count(spark, tmp_path, files):
    table_dir = tmp_path / "documents.parquet"
    table_dir.mkdir()
    for i in range(files):
        rows = [(i, "in every file"), (100 + i, f"only in {i:02}")]
        pq.write_table(make_documents_table(rows), table_dir / f"{i}.parquet")
    with patch.object(
        exact_dedup, "_verdicts", wraps=exact_dedup._verdicts
    ) as batch_spy:
        groups_df = queries.exact_duplicate_groups(spark, str(tmp_path))
    assert 3 <= batch_spy.call_count <= 5
    assert sorted(
        map(tuple, groups_df.select("doc_id", "keep_id", "group_size").collect())
    ) == [
        *((i, files - 1, files) for i in range(files)),
        *((100 + i, 100 + i, 1) for i in range(files)),
    ]
    ledger_df = batch_spy.call_args.args[0].read(exact_dedup.LEDGER)
    assert ledger_df.filter("is_first").count() == files + 1


def test_state_survives_restarts_and_byte_comparison_resolves_digest_collisions(
    lake, tmp_path
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    batches = [
        [(5, "aaa"), (6, "bbb"), (7, "zz")],
        [(1, "aaa"), (9, "bbb"), (2, "ccc")],
        [],
        [(8, "aaa"), (3, "ccc"), (4, "new!")],
    ]
    for i, rows in enumerate(batches):
        pq.write_table(make_documents_table(rows), input_dir / f"part [{i}].parquet")
        query = exact_dedup.start_deduplication(
            lake,
            str(input_dir),
            lambda text: length(text).cast("string"),
            max_batch_bytes=1,
        )
        query.awaitTermination()

    groups_df = exact_dedup.get_duplicate_groups(lake).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (1, 8, 3, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 8, 3, False),
        (6, 9, 2, False),
        (7, 7, 1, True),
        (8, 8, 3, True),
        (9, 9, 2, True),
    ]
    ledger_rows = collect_records(lake.read(exact_dedup.LEDGER))
    assert {row["first_id"] for row in ledger_rows if row["digest"] == "3"} == {5}
    assert {row["doc_id"] for row in ledger_rows if row["is_first"]} == {4, 5, 7}
    assert any(Path(lake.root).rglob("*.changelog"))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "locator", "digest", "kept", "_metadata"
    )
    deduped_df = exact_dedup.drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert Counter(row[:3] for row in deduped_df.collect()) == Counter(
        [(2, "a", "other"), (None, "b", "other"), (4, "", "other")]
    )


def test_empty_table(spark):
    assert (
        collect_records(exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )
