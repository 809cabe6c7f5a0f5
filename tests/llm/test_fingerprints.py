"""Tests for bottom-k sketch estimates against exact shingle set statistics."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from beaconlake.llm import fingerprints
from beaconlake.llm.fingerprints import compute_sketch
from tests.compare import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


def estimate_similarities(spark, pairs: list[tuple], sketch_size: int) -> list[dict]:
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns(
        {
            "left": compute_sketch("a", sketch_size),
            "right": compute_sketch("b", sketch_size),
        }
    )
    left, right = col("left"), col("right")
    metrics = {
        "resemblance": fingerprints.estimate_jaccard(left, right, sketch_size),
        "containment": fingerprints.estimate_containment(left, right, sketch_size),
        "distinct": fingerprints.estimate_cardinality(left, sketch_size),
        "text": fingerprints.sketch_to_hex(left),
    }
    return collect_records(df.withColumns(metrics))


def test_estimates_are_exact_when_set_fits_in_sketch(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20),
        generate_text(1, 30),
        generate_text(1, 30).upper(),
    ]
    for row in estimate_similarities(spark, [(a, b) for a in texts for b in texts], 64):
        a, b = get_shingles(row["a"], 5), get_shingles(row["b"], 5)
        assert row["resemblance"] == (len(a & b) / len(a | b) if a | b else 1)
        assert row["containment"] == (len(a & b) / len(a) if a else 1)
        assert row["distinct"] == len(a)
        assert row["text"] == "".join(f"{value:016x}" for value in sorted(row["left"]))


def test_estimates_for_long_texts_are_within_tolerance(spark):
    words = generate_text(2, 200_000).split()
    slice_bounds = [
        (0, 100_000, 0),
        (0, 50_000, 25_000),
        (0, 20_000, 100_000),
        (150_000, 200_000, 0),
    ]
    pairs = [(" ".join(words[a:b]), " ".join(words[c:])) for a, b, c in slice_bounds]
    for row in estimate_similarities(spark, pairs, 1024):
        a, b = get_shingles(row["a"], 5), get_shingles(row["b"], 5)
        assert row["resemblance"] == pytest.approx(len(a & b) / len(a | b), abs=0.05)
        assert row["containment"] == pytest.approx(len(a & b) / len(a), abs=0.1)
        assert row["distinct"] == pytest.approx(len(a), rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(3, 3000).split()
    chunks = [(1, " ".join(words[start : start + 14])) for start in range(0, 2996, 10)]
    chunks += [(2, None), (2, ""), (None, "a b"), (None, "a b")]
    full_documents = [(1, " ".join(words)), (2, ""), (None, "a b")]
    chunks_df = with_conflicting_columns(
        make_documents_df(spark, chunks), "sketch rank"
    )
    merged_df = fingerprints.merge_sketches(
        chunks_df.withColumn("sketch", compute_sketch("text")), "doc_id"
    )
    expected_df = make_documents_df(spark, full_documents).select(
        "doc_id", compute_sketch("text")
    )
    assert dict(merged_df.collect()) == dict(expected_df.collect())

    pair_df = spark.createDataFrame(
        [(" ".join(words[:1004]), " ".join(words[1000:]))], ["a", "b"]
    )
    [(union,)] = pair_df.select(
        fingerprints.union_sketches(compute_sketch("a"), compute_sketch("b"))
    ).collect()
    assert union == dict(expected_df.collect())[1]


def test_empty_table(spark):
    sketches_df = make_documents_df(spark, []).withColumn(
        "sketch", compute_sketch("text")
    )
    assert collect_records(fingerprints.merge_sketches(sketches_df, "doc_id")) == []
