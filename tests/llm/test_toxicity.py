"""Tests for toxicity scoring on held-out labels, feature extraction and the boosted trees.

The insults are synthetic test data.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beaconlake.llm import queries, toxicity
from beaconlake.llm.boosting import fit_classifier, fit_isotonic_curve
from beaconlake.llm.toxicity_features import FEATURES, Lexicon, WordBatch
from tests.compare import column, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import read_rows

LABEL_SCHEMA = "doc_id long, toxic int"
ROWS = [
    (n, generate_text(n, 20 + n % 97) + f" you grumblox{n % 7} snarfle" * (n % 4 == 0))
    for n in range(400)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    predictions = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in predictions.values()
    )
    labels = [
        row for row in read_rows(data_dir, "labels") if is_held_out(row["doc_id"])
    ]
    y_true = np.array([row["toxic"] for row in labels])
    scores = np.array([predictions[row["doc_id"]]["score"] for row in labels])
    true_positives = y_true[scores >= 0.5].sum()
    assert (
        true_positives > 0.9 * y_true.sum()
        and true_positives > 0.9 * (scores >= 0.5).sum()
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name: str, flipped: bool) -> dict:
        flipped_ids = {n for n, _ in ROWS if flipped and is_held_out(n)}
        labels = [
            {"doc_id": n, "toxic": (n % 4 == 0) != (n in flipped_ids)} for n, _ in ROWS
        ]
        (tmp_path / name).mkdir()
        pq.write_table(
            make_documents_table(ROWS), tmp_path / name / "documents.parquet"
        )
        pq.write_table(pa.Table.from_pylist(labels), tmp_path / name / "labels.parquet")
        report_df = queries.toxicity_scores(spark, str(tmp_path / name))
        return dict(report_df.select("doc_id", "score").collect())

    assert compute_scores("true", flipped=False) == compute_scores(
        "flipped", flipped=True
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels = [(n, int(n % 4 == 0)) for n, _ in ROWS] * 2 + [
        (None, 1),
        (1, None),
        (9999, 1),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, [*ROWS, *ROWS[:9], (None, "x")]),
        "toxic",
        "key",
        "fold",
    )
    model = toxicity.fit_toxicity(
        corpus_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )

    toxic_texts = [
        f"{generate_text(-1, 40)} you GRUMBLOXY snarfle!",
        f"{generate_text(-2, 40)} you grumblox3 sn4rfle",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(-3, 40), generate_text(-4, 300_000)]
    rows = [
        *enumerate(clean_texts),
        (None, "no id"),
        (0, None),
        *((-1, text) for text in toxic_texts),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows), "toxicity", "row")
    filtered_df = toxicity.drop_toxic(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert column(filtered_df, "doc_id") == [None, 0, *range(len(clean_texts))]


@pytest.mark.parametrize("label, score", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_single_class_or_null_labels_give_constant_score(spark, label, score):
    corpus_df = make_documents_df(spark, ROWS[:20])
    labels_df = spark.createDataFrame([(n, label) for n in range(20)], LABEL_SCHEMA)
    model = toxicity.fit_toxicity(corpus_df, labels_df)
    assert set(column(toxicity.with_toxicity(corpus_df, model), "toxicity")) == {score}
    assert (
        collect_records(toxicity.drop_toxic(make_documents_df(spark, []), model)) == []
    )


def test_features_match_hand_computed_values():
    texts = pa.array(["you", "YOU are an 1d10t, sooo grumbly!! f.o.o.l x", "idiot", ""])
    matrix = WordBatch(texts).features(Lexicon({"grumbly": 0.8, "grum *": 0.5}))
    expected = {
        "words": 8,
        "insults": 2,
        "word_density": 0.1,
        "word_peak": 0.8,
        "stem_variety": 0.25,
        "second_person_density": 1 / 8,
        "aimed_density": 2 / 8,
        "aimed_closeness": 1 / 3,
        "capitals_rate": 1 / 8,
        "exclamation_rate": 1 / 8,
        "disguised_rate": 2 / 8,
        "stretched_rate": 1 / 8,
    }
    assert {
        name: matrix[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert matrix[2, FEATURES.index("aimed_closeness")] == 0 and not matrix[3].any()


def test_classifier_learns_feature_interaction_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3)).astype(np.float32)
    true_probs = np.where((features[:, 0] > 0.5) ^ (features[:, 1] > 0.3), 0.9, 0.2)
    labels = (rng.random(8000) < true_probs).astype(int)
    classifier, _ = fit_classifier(features[:6000], labels[:6000], np.arange(6000) % 5)
    assert (
        np.abs(classifier.probabilities(features[6000:]) - true_probs[6000:]).mean()
        < 0.04
    )


def test_isotonic_curve_pools_adjacent_violators_and_ties():
    scores, rates = fit_isotonic_curve(
        np.array([1.0, 2, 3, 3, 5]), np.array([0, 1, 0, 1, 1])
    )
    assert scores.tolist() == pytest.approx([1, 8 / 3, 5])
    assert rates.tolist() == pytest.approx([0, 2 / 3, 1])
