"""Find and redact e-mail addresses, IP addresses, payment cards and phone numbers.

High-recall generators propose overlapping spans (``pii_candidates``). Spans that match a strict
pattern and pass validation are *certain* and always kept. Boosted trees score the rest on format
and context, and those whose calibrated probability reaches a per-kind threshold are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    size,
    struct,
    when,
    xxhash64,
)

from beaconlake.llm.arrays import to_raw_bytes
from beaconlake.llm.boosting import FOLDS, CalibratedClassifier, fit_classifier
from beaconlake.llm.corpus import bounded_sample, text_or_empty, with_computed_columns
from beaconlake.llm.pii_candidates import KINDS, Candidate, features, find_candidates
from beaconlake.sources.files import materialize

MAX_TRAINING_CANDIDATES = 20_000
# Thresholds maximize the F-beta score with this beta, the weight of recall relative to precision.
RECALL_WEIGHT = 2.0

_DETECTION_SCHEMA = """
    spans array<struct<kind:string, start:long, end:long, certain:boolean, probability:double>>,
    redacted string"""
_SCORING_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PiiDetector:
    """A candidate classifier and the per-kind probability thresholds for redaction."""

    classifier: CalibratedClassifier
    thresholds: dict[str, float]


def fit_detector(
    labelled: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
) -> PiiDetector:
    """Train a detector on at most ``max_candidates`` candidates from labelled texts.

    ``labelled`` has a ``text`` and all its ground-truth ``spans`` (``kind``, ``start``, ``end``);
    null means no spans. ``pii_examples.generate_synthetic_examples`` produces such rows for an
    unlabelled corpus. A detector trained on no examples finds only the ``certain`` spans.
    """
    texts = labelled.select(
        text_or_empty().alias("text"), "spans", xxhash64("text").alias("key")
    )
    schema = "key long, kind string, label long, features binary"
    candidates = materialize(texts.mapInArrow(_label_candidates, schema))
    sample = bounded_sample(candidates, max_candidates, "key", "features").toArrow()

    feature_bytes, _ = to_raw_bytes(sample["features"].combine_chunks())
    n_features = len(features("", Candidate(KINDS[0], 0, 0, False)))
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()
    classifier, out_of_fold_probs = fit_classifier(
        feature_bytes.view(np.float32).reshape(-1, n_features),
        labels,
        sample["key"].to_numpy() % FOLDS,
    )
    thresholds = {
        kind: _find_best_threshold(
            out_of_fold_probs[kinds == kind], labels[kinds == kind]
        )
        for kind in KINDS
    }
    return PiiDetector(classifier, thresholds)


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan each text in full and add the detected ``spans`` and the ``redacted`` text.

    Spans are ordered by kind, as in ``KINDS``, then by start. ``certain`` spans of different kinds
    may overlap. A span added by the classifier overlaps no other; conflicts are resolved by highest
    probability, then longest span, then earliest start. A null text has no spans and stays null.
    Rows are processed independently, so ids, duplicate rows and other columns pass through.
    Existing ``spans`` and ``redacted`` columns are replaced.
    """

    def detect_batch(texts: pa.Array) -> list:
        spans = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        for row, candidates in find_candidates(texts).items():
            text = texts[row].as_py()
            spans[row] = _select_spans(text, candidates, detector)
            redacted[row] = _redact(text, spans[row])
        return [spans, redacted]

    detections = with_computed_columns(
        documents, text_or_empty(), _DETECTION_SCHEMA, detect_batch
    )
    return detections.withColumn("redacted", coalesce("redacted", "text"))


def redact_documents(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``<EMAIL>``.

    All rows and columns are preserved, and ``n_chars`` is updated if present.
    """
    detections = detect_pii(
        documents.select(struct("*").alias("row"), "text"), detector
    )
    redacted_row = col("row").withField("text", col("redacted"))
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(n_chars_type)
        )
    row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return detections.select(inline(array(row)))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples, rows = batch.to_pylist(), []
        for row, candidates in find_candidates(batch["text"]).items():
            text, spans, key = examples[row].values()
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            rows += [
                (
                    key,
                    span.kind,
                    int(span[:3] in true_spans),
                    features(text, span).tobytes(),
                )
                for span in candidates
            ]
        if rows:
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(columns, ["key", "kind", "label", "features"])


def _find_best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the best F-beta score, taking the median on ties."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predicted = probabilities >= thresholds[:, None]
    scores = (
        predicted
        @ labels
        / np.maximum(RECALL_WEIGHT**2 * labels.sum() + predicted.sum(1), 1)
    )
    return float(np.quantile(thresholds[scores == scores.max()], 0.5, method="nearest"))


def _select_spans(
    text: str, candidates: list[Candidate], detector: PiiDetector
) -> list[dict]:
    scored = [(1.0, span) for span in candidates if span.certain]
    uncertain = [span for span in candidates if not span.certain]
    for batch_start in range(0, len(uncertain), _SCORING_BATCH_SIZE):
        spans = uncertain[batch_start : batch_start + _SCORING_BATCH_SIZE]
        feature_matrix = np.array([features(text, span) for span in spans])
        scored += zip(detector.classifier.probabilities(feature_matrix).tolist(), spans)

    def priority_key(entry: tuple[float, Candidate]) -> tuple:
        probability, span = entry
        return (
            not span.certain,
            -probability,
            span.start - span.end,
            span.start,
            span.kind,
        )

    covered, selected = np.zeros(len(text), bool), []
    for probability, span in sorted(scored, key=priority_key):
        meets_threshold = probability >= detector.thresholds[span.kind]
        if span.certain or (
            meets_threshold and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append(span._asdict() | {"probability": probability})
    return sorted(selected, key=lambda span: (KINDS.index(span["kind"]), span["start"]))


def _redact(text: str, spans: list[dict]) -> str:
    """Replace each group of overlapping spans with a placeholder for the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
