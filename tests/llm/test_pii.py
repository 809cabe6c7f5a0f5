"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from beaconlake.llm import pii, pii_candidates, queries
from beaconlake.llm.pii_examples import generate_synthetic_examples
from beaconlake.sources.files import scratch_scope
from tests.compare import collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in reversed_digits[1::2]]
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def as_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def detector(spark):
    with scratch_scope(spark):
        corpus_df = make_documents_df(
            spark, [(n, generate_text(n, 150)) for n in range(200)]
        )
        return pii.fit_detector(generate_synthetic_examples(corpus_df))


def test_certain_spans_match_strict_rules(spark, detector):
    fragments = [
        *"..@@ -+()_a7😀é\n٣",
        "4111 1111 1111 1111",
        "10.0",
        "255",
        "256",
        "0001",
        "b.org",
    ]
    fragments += ["+49 30", "123456", "192.0.2.", ".1"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(4000)),
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "0" * 5000 + ".1.1.1"]
    kind_counts = Counter()
    for row in collect_records(
        pii.detect_pii(make_documents_df(spark, enumerate(texts)), detector)
    ):
        certain_spans = as_tuples([span for span in row["spans"] if span["certain"]])
        assert len(row["text"] or "") > 4300 or certain_spans == find_strict_spans(
            row["text"]
        )
        kind_counts.update(kind for kind, _, _ in certain_spans)
    assert min(kind_counts[kind] for kind in STRICT_RULES) > 10


@pytest.mark.parametrize(
    "address",
    ["jane.doe at example.com", "JANE AT BÜCHER.EXAMPLE", "josé@bücher.example"],
)
def test_obfuscated_or_unicode_email_is_candidate_without_context(address):
    candidates = pii_candidates.find_candidates(pa.array([address]))
    assert candidates == {0: [("email", 0, len(address), False)]}


def test_trigger_prefilter_does_not_drop_email_candidates(monkeypatch):
    fragments = [
        *"..@@ -_é\n",
        "ana",
        "b.org",
        " at ",
        " AT ",
        " dot ",
        "[at]",
        "(dot)",
        "{At}",
    ]
    rng = random.Random(0)
    texts = pa.array("".join(rng.choices(fragments, k=n % 12)) for n in range(20_000))
    candidates = pii_candidates.find_candidates(texts)
    unfiltered_generators = [
        generator._replace(trigger="") for generator in pii_candidates.GENERATORS
    ]
    monkeypatch.setattr(pii_candidates, "GENERATORS", unfiltered_generators)
    expected = pii_candidates.find_candidates(texts)
    assert len(candidates) == len(expected) > 500
    assert candidates == expected


def test_precision_and_recall_on_held_out_examples(spark, detector):
    corpus_df = make_documents_df(
        spark, [(n, generate_text(-n, 150)) for n in range(500, 600)]
    )
    held_out_df = generate_synthetic_examples(corpus_df, 1500)
    predictions = collect_records(
        pii.detect_pii(held_out_df.withColumnRenamed("spans", "true"), detector)
    )
    true_positives = sum(
        len(set(as_tuples(row["true"])) & set(as_tuples(row["spans"])))
        for row in predictions
    )
    strict_matches = sum(len(find_strict_spans(row["text"])) for row in predictions)
    assert (
        true_positives
        > 0.97 * sum(len(row["true"]) for row in predictions)
        > 2 * strict_matches
    )
    assert true_positives > 0.95 * sum(len(row["spans"]) for row in predictions)


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "write to ana [at] example [dot] org today": "write to <EMAIL> today",
        "call (212) 555-0147 now": "call <PHONE> now",
        "phone: 2125550147": "phone: <PHONE>",
        "from 2001:db8::8a2e:370:7334 again": "from <IP> again",
        "card 4111 1111 1111 1112, mistyped": "card <CARD>, mistyped",
        "+1 (843) 555-0172 192.0.2.18": "<PHONE> <IP>",
        "😀 192.0.2.1@example.org!": "😀 <EMAIL>!",
    }
    non_pii_texts = [
        "order no. 2125550147 has shipped",
        "tracking 4111111111111112",
        "on 03.04.2021 at 12:30:45, version 2.0.1",
        "pi is 3.1415926535897932",
        "commit 9765fab7324201123a5ddfac0",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result_df = pii.detect_pii(make_documents_df(spark, enumerate(expected)), detector)
    assert dict(result_df.select("text", "redacted").collect()) == expected


def test_redaction_preserves_edge_case_rows_and_schema(spark, detector):
    long_text = (
        "a" * 1_000_000 + " @ " + "1" * 1_000_000 + ".2.3 " + generate_text(1, 100_000)
    )
    rows = [
        (None, "a@b.org"),
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, f"{long_text} a@b.org"),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "redacted", "row"
    )
    df = df.withColumn("n_chars", lit(-1).cast("long"))
    result_df = pii.redact_documents(df, detector)
    assert result_df.dtypes == df.dtypes
    assert Counter(
        map(tuple, result_df.select("doc_id", "text", "n_chars", "spans").collect())
    ) == {
        (None, "<EMAIL>", 7, "other"): 1,
        (1, None, -1, "other"): 1,
        (2, "", -1, "other"): 1,
        (3, "x", -1, "other"): 2,
        (4, f"{long_text} <EMAIL>", len(long_text) + 8, "other"): 1,
    }


def test_detector_fit_on_empty_table_falls_back_to_strict_rules(spark):
    empty_df = make_documents_df(spark, [])
    untrained_detector = pii.fit_detector(generate_synthetic_examples(empty_df))
    assert collect_records(pii.redact_documents(empty_df, untrained_detector)) == []
    pii_df = make_documents_df(spark, [(1, "a@b.org 212-555-0147")])
    [row] = collect_records(pii.redact_documents(pii_df, untrained_detector))
    assert row["text"] == "<EMAIL> 212-555-0147"


def test_report_on_sample_corpus(spark, corpus_dir, corpus_texts):
    report = collect_records(queries.pii_spans(spark, corpus_dir))
    assert len(report) == len(corpus_texts)
    for row in report:
        text = corpus_texts[row["doc_id"]]
        strict_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert set(strict_spans) <= set(row["spans"].split(","))
        for kind in STRICT_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in strict_spans
            )
        assert (
            row["spans"] == ""
            or strict_spans
            or re.search(r"\b[0-9]{16}\b|\+[0-9]", text)
        )
