"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon used for the density features is also learned: Spark counts word and stem occurrences in
toxic and non-toxic training documents. To avoid target leakage, the trees are fitted on features
computed with out-of-fold lexicons. Only the text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beaconlake.llm.arrays import to_raw_bytes, rebatch
from beaconlake.llm.boosting import FOLDS, CalibratedClassifier, fit_classifier
from beaconlake.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    text_or_empty,
    with_computed_columns,
)
from beaconlake.llm.toxicity_features import FEATURES, Lexicon, WordBatch
from beaconlake.sources.files import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_LEXICON_TERMS = 20_000
THRESHOLD = 0.5

# Pseudocount for smoothing each term's toxic rate toward the overall rate.
_PRIOR_DOCUMENTS = 4
_MIN_TOXIC_DOCUMENTS, _MIN_WEIGHT = 3, 0.3
_TERM_COUNTS_SCHEMA = (
    "term string, fold int, toxic_documents double, toxic double, seen double"
)
_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the classifier over its features."""

    lexicon: Lexicon
    classifier: CalibratedClassifier


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` distinct texts with a ``toxic`` label of 0 or 1.

    Null ids and null labels are ignored. Duplicate texts and label rows collapse into one example,
    which is toxic if at least half of its labels are. Without toxic examples, every score is 0.
    """
    sample = _training_sample(documents, labels, max_documents)
    *without_fold, lexicon = _learn_lexicons(sample)
    schema = "key long, fold int, toxic int, features binary"
    rows = (
        sample.mapInArrow(partial(_build_training_rows, without_fold), schema)
        .toArrow()
        .sort_by("key")
    )
    feature_bytes, _ = to_raw_bytes(rows["features"].combine_chunks())
    features = feature_bytes.view(np.float32).reshape(-1, len(FEATURES))
    classifier, _ = fit_classifier(
        features, rows["toxic"].to_numpy(), rows["fold"].to_numpy()
    )
    return ToxicityModel(lexicon, classifier)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the full text is toxic, or 0 if it has no words.

    Rows are processed independently, so ids, duplicate rows and other columns pass through. An
    existing ``toxicity`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> list:
        words = WordBatch(texts)
        return [
            model.classifier.probabilities(words.features(model.lexicon))
            * (words.n_words > 0)
        ]

    return with_computed_columns(
        documents, text_or_empty(), "toxicity double", score_batch
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = with_toxicity(documents.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def _training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``key``, ``fold``, ``toxic`` and ``text``, sampling by key before shuffling text."""
    texts = select_id_and_text(documents).withColumn("key", xxhash64("text"))
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels_by_key = (
        texts.join(valid_labels, "doc_id")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
    )
    sampled_labels = broadcast(
        bounded_sample(materialize(labels_by_key), max_documents, "key")
    )
    return materialize(
        texts.join(sampled_labels, ["doc_id", "key"])
        .select(
            "key", pmod("key", lit(FOLDS)).cast("int").alias("fold"), "toxic", "text"
        )
        .repartitionByRange(2 * FOLDS, "fold", "key")
        .distinct()
    )


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all folds."""
    prior = sample.agg(avg("toxic")).first()[0] or 0.0

    def sum_out_of_fold(fold: int) -> Column:
        out_of_fold = col("fold") != fold
        columns = ("toxic_documents", "toxic", "seen")
        return struct(
            *(F.sum(when(out_of_fold, col(name))).alias(name) for name in columns)
        )

    counts = list(map(sum_out_of_fold, range(FOLDS + 1)))
    smoothed_rate = (col("toxic") + _PRIOR_DOCUMENTS * prior) / (
        col("seen") + _PRIOR_DOCUMENTS
    )
    rank_window = Window.partitionBy("lexicon").orderBy(desc("weight"), "term")
    top_terms = (
        sample.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(array(*counts).alias("counts"), F.sum("toxic_documents").alias("support"))
        .filter(isnotnull("term") & (col("support") >= _MIN_TOXIC_DOCUMENTS))
        .select("term", posexplode("counts").alias("lexicon", "count"))
        .select("term", "lexicon", "count.*")
        .withColumn("weight", try_divide(smoothed_rate - prior, lit(1 - prior)))
        .filter(col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS)
        .filter(col("weight") >= _MIN_WEIGHT)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= MAX_LEXICON_TERMS)
    )
    weights: list[dict[str, float]] = [{} for _ in counts]
    for lexicon_index, term, weight in top_terms.select(
        "lexicon", "term", "weight"
    ).collect():
        weights[lexicon_index][term] = weight
    return [Lexicon(term_weights) for term_weights in weights]


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch(batches, _BATCH_BYTES):
        for fold in batch["fold"].unique().to_pylist():
            yield fold, batch.filter(pc.equal(batch["fold"], fold))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, batch in _split_by_fold(batches):
        is_toxic = batch["toxic"].to_numpy() == 1
        for terms, term_ids, text_ids, mention_counts in WordBatch(
            batch["text"]
        ).mentions():
            counts = {
                "term": terms,
                "fold": np.full(len(terms), fold, np.int32),
                "toxic_documents": np.bincount(
                    term_ids, is_toxic[text_ids], len(terms)
                ),
                "toxic": np.bincount(
                    term_ids, is_toxic[text_ids] * mention_counts, len(terms)
                ),
                "seen": np.bincount(term_ids, mention_counts, len(terms)),
            }
            if len(terms):
                yield pa.record_batch(counts)


def _build_training_rows(
    without_fold: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fold, batch in _split_by_fold(batches):
        features = WordBatch(batch["text"]).features(without_fold[fold])
        feature_bytes = pa.array([row.tobytes() for row in features])
        yield batch.select(["key", "fold", "toxic"]).append_column(
            "features", feature_bytes
        )
