"""Tests for the Jaccard join and its inverted index against brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconlake.llm import jaccard_join, queries
from beaconlake.llm.arrays import lengths_to_offsets
from beaconlake.llm.divide_skip import InvertedIndex
from beaconlake.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from beaconlake.llm.shingles import Hashes
from tests.compare import assert_same_rows, column, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


def brute_force_components(
    rows: list[tuple], width: int, threshold: float
) -> list[dict]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    parents = {doc_id: doc_id for doc_id in ids}
    degrees = [0] * len(rows)

    def find_root(doc_id):
        return doc_id if parents[doc_id] == doc_id else find_root(parents[doc_id])

    valid_indices = [
        i for i in range(len(rows)) if shingle_sets[i] and ids[i] is not None
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap * denominator >= numerator * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_root, max_root = sorted([find_root(ids[a]), find_root(ids[b])])
            parents[max_root] = min_root
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": find_root(doc_id),
            "n_links": n,
        }
        for doc_id, shingles, n in zip(ids, shingle_sets, degrees)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near duplicates of one text (a third of the rows), sliding windows, prefixes and boilerplate."""
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    words = generate_text(3, 400).split()
    texts = [
        *(apply_random_edits(base_text, n, n % 4) for n in range(100)),
        *(" ".join(words[5 * n : 5 * n + 130]) for n in reversed(range(50))),
        *(" ".join(generate_text(4, 140).split()[:n]) for n in range(1, 140, 3)),
        *(f"{boilerplate} {generate_text(n + 10, n % 20)}" for n in range(60)),
        *(generate_text(n, 30, vocabulary=2) for n in range(40)),
    ]
    return [(n * 7919 % 1009, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_groups_spanning_many_buckets_match_brute_force(
    spark, many_small_blocks, monkeypatch, width, similarity
):
    monkeypatch.setattr("beaconlake.llm.jaccard_join.SETS_PER_HOME", 6)
    rows = make_near_duplicate_corpus()
    actual_df = find_similar_documents(
        make_documents_df(spark, rows), width, similarity
    )
    assert_same_rows(actual_df, brute_force_components(rows, width, similarity))


def test_edge_cases_and_threshold_boundary(spark):
    long_text = generate_text(5, 80_000)
    ten_shingle_text = "a b c d e f g h i j k l"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 1, 500),
    ]
    texts += [ten_shingle_text, ten_shingle_text[:-2], ten_shingle_text[:-6]]
    rows = [
        *enumerate(texts),
        (None, long_text),
        (-1, "twice the same"),
        (-1, "twice the same"),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "digest", "set_id", "component_id"
    )
    expected = brute_force_components(rows, 3, 0.9)
    assert [row["n_links"] for row in expected[-6:]] == [1, 1, 0, 0, 1, 1]
    assert_same_rows(find_similar_documents(df, 3, 0.9), expected)


def test_templated_documents_are_searched_as_one_equivalence_class(spark, monkeypatch):
    searched_counts = []
    original_search = jaccard_join._search_tiles

    def search_spy(sets_df, *args):
        searched_counts.append(sets_df.count())
        return original_search(sets_df, *args)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_spy)
    # Variants of the longest template match each other; those of the middle one match only the unfilled template.
    templates = [
        f"{generate_text(n, n)} %s {generate_text(n + 1, n)}" for n in (60, 45, 44)
    ]
    texts = [templates[0] % f"serial{n}" for n in range(300)] + [
        templates[1] % "a b c d"
    ]
    texts += [
        template % f"a{n} b{n} c{n} d{n}"
        for n, template in enumerate(templates[1:] * 100)
    ]
    rows = list(enumerate(texts + [" ".join((templates[1] % "").split())]))
    expected = brute_force_components(rows, 3, 0.9)
    assert {row["n_links"] for row in expected} == {0, 1, 101, 299}
    assert_same_rows(
        find_similar_documents(make_documents_df(spark, rows), 3, 0.9), expected
    )
    assert searched_counts[0] < 15


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (9, text),
        (4, generate_text(2, 50)),
        (4, generate_text(2, 50)),
    ]
    rows += [(None, text), (6, None), (7, ""), (7, "same id, other text")]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "stays", "count", "component_id"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert column(deduped_df, "doc_id") == [None, 3, 4, 6, 7, 7]


def test_empty_table(spark):
    assert collect_records(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_report_on_sample_corpus(spark, corpus_dir, corpus_texts):
    expected = brute_force_components(list(corpus_texts.items()), 3, 0.9)
    assert_same_rows(queries.similar_document_groups(spark, corpus_dir), expected)


_SETS = st.sets(st.integers(0, 40), min_size=1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(_SETS, st.integers(1, 25)), min_size=1, max_size=30),
    _SETS,
    st.data(),
)
def test_index_returns_exactly_the_sets_meeting_min_overlap(entries, query, data):
    keys = np.array(
        [key for members, _ in entries for key in sorted(members)], np.uint64
    )
    index = InvertedIndex(
        Hashes(keys, lengths_to_offsets([len(members) for members, _ in entries]))
    )
    candidates = entries[: data.draw(st.integers(0, len(entries)))]
    min_overlaps = np.array([min_overlap for _, min_overlap in candidates], np.int64)
    expected = [
        n
        for n, (members, min_overlap) in enumerate(candidates)
        if len(members & query) >= min_overlap
    ]
    assert (
        index.search(np.array(sorted(query), np.uint64), min_overlaps).tolist()
        == expected
    )
