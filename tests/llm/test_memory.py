"""Tests that per-task text buffers stay bounded regardless of input size."""

from __future__ import annotations

import random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from beaconlake.llm import tokenizing
from beaconlake.llm.arrays import rebatch
from tests.llm.corpora import make_documents_table

MB = 1024 * 1024
ROW_GROUP = "parquet.block.size"
READ_BATCH = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory) -> str:
    """Write a single-file corpus with 24 MB of random text and return its directory."""
    output_dir = tmp_path_factory.mktemp("long_texts")
    rng = random.Random(0)
    rows = [(n, rng.randbytes(2000).hex()) for n in range(6000)]
    pq.write_table(make_documents_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def spell(chunks: pa.Array) -> pa.Array:
    return chunks.cast(pa.binary())


def test_encoding_uses_little_memory_beyond_chunk_cache():
    batches = (
        pa.array(["".join(f" w{n:07d}" for n in range(start, start + 10_000))])
        for start in range(0, 2_000_000, 10_000)
    )
    cache = tokenizing.ChunkTokenCache()
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def encode_and_record_memory(chunks: pa.Array) -> pa.Array:
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        return spell(chunks)

    for texts in rebatch(batches, tokenizing.BATCH_BYTES):
        assert cache.encode(texts, encode_and_record_memory).equals(spell(texts))
    assert max(memory_samples) < 40 * MB


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    def hash_by_length(words) -> np.ndarray:
        return (words.ends - words.starts).astype(np.uint64)

    monkeypatch.setattr(tokenizing, "word_hashes", hash_by_length)
    cache = tokenizing.ChunkTokenCache()
    for texts in (["one two six"], ["two one ten", ""], ["ten six seven two"]):
        assert cache.encode(pa.array(texts), spell).equals(spell(pa.array(texts)))


def test_stage_output_uses_small_row_groups(spark, long_texts, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda _, df, __: df.coalesce(1))]
    )
    (file_uri,) = corpus_pipeline.run(session, long_texts).inputFiles()
    metadata = pq.read_metadata(urlparse(file_uri).path)
    assert metadata.num_rows == 6000
    assert (
        max(
            metadata.row_group(n).total_byte_size
            for n in range(metadata.num_row_groups)
        )
        < 12 * MB
    )
    assert [session.conf.get(key, None) for key in (ROW_GROUP, READ_BATCH)] == [
        None,
        None,
    ]


def test_standalone_stage_applies_defaults_only_to_unset_size_configs(spark):
    session = spark.newSession()
    session.conf.set(ROW_GROUP, str(64 * MB))
    corpus_pipeline.pack_sequences(
        session, session.createDataFrame(make_documents_table([(1, "a text")])), ""
    )
    assert [session.conf.get(key) for key in (ROW_GROUP, READ_BATCH)] == [
        str(64 * MB),
        "512",
    ]
