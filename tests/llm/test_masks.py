"""Tests for bitmask semi joins and anti joins against Python set operations."""

from __future__ import annotations

from collections import Counter

import pytest

from beaconlake.llm.masks import listed_in, not_listed_in
from beaconlake.operators import joins
from beaconlake.sources.files import materialize
from tests.llm.corpora import with_conflicting_columns

NUMBERS = [None, -(2**63), 2**63 - 1, 2**40, *range(-130, 130)]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
@pytest.mark.parametrize("share", [0, 3])
def test_edge_case_keys_and_duplicate_rows(spark, monkeypatch, broadcast_bytes, share):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(file, number) for file in ("a", "b", None) for number in NUMBERS] * 2
    lookup_rows = [row for i, row in enumerate(rows) if i % 7 < share]
    df, lookup_df = (
        spark.createDataFrame(data, "file string, n long")
        for data in (rows, lookup_rows)
    )
    df = with_conflicting_columns(df, "mask", "key_0")

    matching_keys = {row for row in lookup_rows if None not in row}
    for filter_fn, keep_matches in [(listed_in, True), (not_listed_in, False)]:
        filtered_df = filter_fn(df, lookup_df, "file", "n")
        assert filtered_df.columns == df.columns
        expected = Counter(
            row for row in rows if (row in matching_keys) == keep_matches
        )
        assert Counter(row[:2] for row in filtered_df.collect()) == expected


def test_lookup_far_above_broadcast_threshold_avoids_shuffle(
    spark, monkeypatch, with_settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 250_000)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1_000_000)
    lookup_df = materialize(df.filter("hash(id) % 2 = 0"))
    assert not joins.fits_broadcast(lookup_df)

    unmatched_df = not_listed_in(df, lookup_df, "id")
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert unmatched_df.count() == df.count() - lookup_df.count()
