"""Tests for substring deduplication against a brute-force reference, and for its count-min sketch."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from beaconlake.llm import queries
from beaconlake.llm.count_min import BlockedCorpus
from beaconlake.llm.shingles import shingle_sets
from beaconlake.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, words and indices of the words to remove for each row."""
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]

    def get_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(start, " ".join(words[start : start + window])) for start in starts]

    min_doc_ids = {}
    for doc_id, words in tokenized_rows:
        for _, key in get_windows(doc_id, words):
            min_doc_ids[key] = min(min_doc_ids.get(key, doc_id), doc_id)
    result = []
    for doc_id, words in tokenized_rows:
        starts = [
            start
            for start, key in get_windows(doc_id, words)
            if min_doc_ids[key] < doc_id
        ]
        result.append(
            (doc_id, words, {start + i for start in starts for i in range(window)})
        )
    return result


def remove_words(words: list[str], removed_indices: set[int]) -> str:
    return " ".join(word for i, word in enumerate(words) if i not in removed_indices)


def assert_matches_brute_force(df, rows, window):
    actual = Counter()
    for row in collect_records(remove_repeated_passages(df, window)):
        removed_indices = {
            span["first_word"] + i
            for span in row["removed"]
            for i in range(span["n_words"])
        }
        remaining_text = " ".join(split_words(row["text"]))
        actual[
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            frozenset(removed_indices),
            remaining_text,
        ] += 1
    assert actual == Counter(
        (
            doc_id,
            len(words),
            len(removed_indices),
            frozenset(removed_indices),
            remove_words(words, removed_indices),
        )
        for doc_id, words, removed_indices in brute_force_dedup(rows, window)
    )


def test_repeated_passages_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 40)}\n{passage}\t{generate_text(-n, 7)} {short_passage} {n}"
            for n in range(10, 70)
        ),
        passage.upper(),
        f"{generate_text(4, 60)} {generate_text(4, 60)}",
        "same " * 400,
        "same " * 60,
        long_text,
        apply_random_edits(long_text, 5, 900),
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (-7, generate_text(6, 80)),
        (-7, generate_text(6, 80)),
    ]
    rows += [(2**62, generate_text(6, 80))] * 2
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "high", "n_words", "removed"
    )
    assert_matches_brute_force(df, rows, 50)


@pytest.mark.parametrize("window", [1, 2, 7])
def test_random_repeats_across_many_blocks_and_shards(spark, many_small_blocks, window):
    rows = [
        (n, generate_text(n, n % 90, vocabulary=4 if window > 2 else 300))
        for n in range(400)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\r\ny ")]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " x\t\r\ny ",
    }


def test_empty_table(spark):
    assert collect_records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(
    spark, many_small_blocks
):
    corpus = BlockedCorpus(
        make_documents_df(
            spark, [(n, generate_text(n, 100, 50_000)) for n in range(300)]
        )
    )
    estimates = corpus.with_counts(
        lambda block: shingle_sets(block.texts, 1),
        lambda _, sets, counts: [sets.keys.view("int64"), counts.astype("int64")],
        "key long, estimate long",
        bytes_per_key=5,
    ).collect()
    exact_counts = Counter(key for key, _ in estimates)
    assert len(set(estimates)) == len(exact_counts)
    assert all(estimate >= exact_counts[key] for key, estimate in estimates)
    assert sum(
        estimate > exact_counts[key] for key, estimate in estimates
    ) < 0.02 * len(estimates)


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_blocks(spark, many_small_blocks, hot_id):
    rows = [
        (n if n % 3 else hot_id, f"{generate_text(n, 30)} {generate_text(n % 50, 10)}")
        for n in range(600)
    ]
    block_sizes_df = BlockedCorpus(make_documents_df(spark, rows)).with_counts(
        lambda block: shingle_sets(block.texts, 1),
        lambda block, *_: [[len(block.ids)]],
        "size long",
        bytes_per_key=5,
    )
    assert max(size for (size,) in block_sizes_df.collect()) < 50
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 10)


def test_report_on_sample_corpus_scans_text_once(spark, corpus_dir, corpus_texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "kept_sha256": hashlib.sha256(
                remove_words(words, removed_indices).encode()
            ).hexdigest(),
        }
        for doc_id, words, removed_indices in brute_force_dedup(
            list(corpus_texts.items()), 50
        )
    ]
    report_df = queries.repeated_passage_removal(spark, corpus_dir)
    assert_same_rows(report_df, expected)
    final_plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
