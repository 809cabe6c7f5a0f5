"""Tests for sequence packing: completeness, validity and packing efficiency."""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconlake.llm import packing, queries
from beaconlake.llm.configuration_lp import solve_lp_relaxation, plan_sequences
from beaconlake.llm.packing import (
    assemble_sequences,
    assign_sequences,
    tokenize_and_split,
)
from beaconlake.llm.queries import BYTE_TOKENIZER
from beaconlake.llm.tokenizing import tokenizer_file
from tests.compare import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*get_reference_token_ids(tokenizer, text), 2]
        ends = list(range(len(token_ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    pack_token_ids(token_ids[start:end]),
                )
            )
    return pieces


def validate_sequences(
    assigned_pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for piece in sorted(assigned_pieces, key=lambda piece: piece["offset"]):
        preceding_pieces = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(other["length"] for other in preceding_pieces)
        assert piece["offset"] + piece["length"] <= capacity
        preceding_pieces.append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10) | st.integers(1, 10**12)))
def test_plan_matches_length_histogram(histogram):
    planned_counts = Counter()
    for lengths, count in plan_sequences(histogram, 24).items():
        assert 0 < sum(lengths) <= 24 and count > 0
        for length in lengths:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_lp_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = {520: 600, 272: 600, 264: 600, 240: 1200}
    assert best_fit_decreasing(list(Counter(histogram).elements()), 1024) == 1100
    counts = np.bincount(list(histogram), list(histogram.values()), 1025).astype(int)
    assert solve_lp_relaxation(counts).total() == pytest.approx(900, rel=0.05)
    assert plan_sequences(histogram, 1024).total() <= 905


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.integers(1, 257, 4000),
        lambda rng: rng.integers(50, 130, 4000),
        lambda rng: rng.integers(100, 257, 4000),
        lambda rng: rng.lognormal(4, 0.7, 4000).astype(int) % 256 + 1,
    ],
)
def test_plan_is_no_worse_than_best_fit_within_tolerance(draw):
    lengths = draw(np.random.default_rng(0)).tolist()
    n_sequences = plan_sequences(Counter(lengths), 256).total()
    assert n_sequences <= 1.002 * best_fit_decreasing(lengths, 256)


def test_packing_preserves_pieces_with_edge_cases_and_skewed_lengths(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a" + " a" * n for n in (14, 15, 30, 31)),
        generate_text(1, 20_000),
    ]
    rows = [
        *enumerate(texts + ["same text"] * 1500),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "piece", "length", "token_ids"
    )
    pieces_df = tokenize_and_split(df, tokenizer_file(BYTE_TOKENIZER), 2, capacity=16)
    assigned_df = assign_sequences(
        with_conflicting_columns(pieces_df, "position", "offset", "row"), capacity=16
    )

    result = collect_records(assigned_df)
    assert Counter(tuple(row.values())[:5] for row in result) == Counter(
        expected_pieces(rows, 16)
    )
    assert {row["position"] for row in result} == {"other"}
    sequences = validate_sequences(result, 16)
    assembled = collect_records(assemble_sequences(assigned_df))
    assert len(assembled) == len(sequences)
    for row in assembled:
        sequence_pieces = sequences[row["sequence_id"]]
        assert row["token_ids"] == b"".join(
            piece["token_ids"] for piece in sequence_pieces
        )
        assert row["doc_ids"] == [piece["doc_id"] for piece in sequence_pieces]


def test_slot_join_fanout_is_bounded_for_frequent_short_length(spark):
    plan = Counter(
        {(1,) * 64: 500, **{(n,) + (1,) * (64 - n): 1 + n % 3 for n in range(2, 64)}}
    )
    n_pieces = sum(lengths.count(1) * count for lengths, count in plan.items())
    pieces_df = spark.range(1, n_pieces + 1).selectExpr(
        "1L AS length", "id AS position"
    )
    candidates_df = packing._join_candidate_slots(
        pieces_df, packing._build_slots(spark, plan)
    )
    assert candidates_df.count() <= 2 * n_pieces
    assert (
        candidates_df.filter(
            "position BETWEEN first_position AND last_position"
        ).count()
        == n_pieces
    )


def test_rejects_oversized_and_null_lengths(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 17), (2, 0, None)], ["doc_id", "piece", "length"]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(pieces_df, capacity=16)


def test_empty_table(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), tokenizer_file(BYTE_TOKENIZER), 2
    )
    assert collect_records(assemble_sequences(assign_sequences(pieces_df))) == []


def test_report_on_sample_corpus(spark, corpus_dir, corpus_texts):
    assigned_pieces = collect_records(queries.packed_pieces(spark, corpus_dir))
    pieces = expected_pieces(corpus_texts.items(), 1024)
    expected = [(*fields, zlib.crc32(token_bytes)) for *fields, token_bytes in pieces]
    assert sorted(tuple(row.values())[:5] for row in assigned_pieces) == sorted(
        expected
    )
    lower_bound = math.ceil(sum(row["length"] for row in assigned_pieces) / 1024)
    assert len(validate_sequences(assigned_pieces, 1024)) <= 1.005 * lower_bound
