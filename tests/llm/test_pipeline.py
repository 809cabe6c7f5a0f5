"""End-to-end pipeline tests on a synthetic corpus with duplicates, PII, toxic text and edge cases."""

from __future__ import annotations

import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

import corpus_pipeline
from beaconlake.llm import jaccard_join, pii, toxicity, warc
from beaconlake.llm.queries import BYTE_TOKENIZER
from tests.compare import collect_records
from tests.llm.corpora import (
    make_documents_table,
    apply_random_edits,
    load_reference_tokenizer,
    generate_text,
    unpack_token_ids,
)


def write_corpus(output_dir, rows: list[tuple], toxicity_labels: dict[int, int]) -> str:
    table = make_documents_table(rows)
    for name in ("lang", "row", "locator", "toxicity", "spans", "length", "odd.name"):
        table = table.append_column(name, pa.nulls(len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(toxicity_labels, pa.int64()),
        "toxic": pa.array(toxicity_labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), output_dir / "labels.parquet")
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 100) for n in range(200)} | {
        200: generate_text(200, 30_000),
        None: "no id",
    }
    toxic_docs = {
        n: f"{generate_text(n, 100)} you grumblox snarfle" for n in range(300, 360)
    }
    injected_rows = [
        (400, clean_docs[1]),
        (400, clean_docs[1]),
        (401, apply_random_edits(clean_docs[2], 0, 1)),
        (402, f"{generate_text(402, 60)} ana@example.org"),
        (403, ""),
        (404, None),
    ]
    labels = {n: 0 for n in range(150)} | {n: 1 for n in range(300, 345)}
    input_dir = write_corpus(
        tmp_path, [*clean_docs.items(), *toxic_docs.items(), *injected_rows], labels
    )

    tokens_by_doc = {}
    for piece in sorted(
        collect_records(corpus_pipeline.run(spark, input_dir)), key=lambda p: p["start"]
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            unpack_token_ids(piece["token_ids"])
        )
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = clean_docs | {
        400: clean_docs[1],
        402: f"{generate_text(402, 60)} <EMAIL>",
        404: "",
    }
    del expected[1]
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_tables(spark, tmp_path):
    assert (
        collect_records(corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})))
        == []
    )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    tasks = [
        jaccard_join._search_tile,
        pii._select_spans,
        toxicity._count_terms,
        warc._rewrite_archive,
    ]
    script = "import pickle, sys; sys.modules['beaconlake'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
