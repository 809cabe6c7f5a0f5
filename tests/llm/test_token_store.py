"""Tests for token stores: lossless round trips, file format and corruption detection."""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from beaconlake.llm import queries
from beaconlake.llm.queries import BYTE_TOKENIZER
from beaconlake.llm.token_store import read_token_store, write_token_store
from beaconlake.llm.tokenizing import tokenizer_file
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)

SHORT_ROWS = [
    (n, f"Dear reader, this is note {generate_text(n, 25, 200)}. Regards.")
    for n in range(600)
]


def expected_rows(sorted_rows: list[tuple], end_id: int = 2) -> list[dict]:
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    encoded_docs = [
        [*get_reference_token_ids(tokenizer, text), end_id] for _, text in sorted_rows
    ]
    return [
        {"doc_id": doc_id, "start": start, "token_ids": pack_token_ids(token_ids)}
        for (doc_id, _), token_ids, start in zip(
            sorted_rows, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


def write_test_store(df, output_dir, end_id: int = 2) -> str:
    write_token_store(df, str(output_dir), tokenizer_file(BYTE_TOKENIZER), end_id)
    return str(output_dir)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, with_settings, end_id
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(2**60, generate_text(1, 200_000)), (2**60 + 1, "last")]
    df = with_conflicting_columns(
        make_documents_df(spark, reversed(rows)), "start", "token_ids", "shard", "file"
    )
    store_path = write_test_store(df, tmp_path / "a store", end_id)
    assert len(list((tmp_path / "a store" / "shards").glob("*.zst"))) > 2
    assert_same_rows(read_token_store(spark, store_path), expected_rows(rows, end_id))


def test_zstd_frame_decodes_independently_and_dictionary_improves_compression(
    spark, tmp_path
):
    store_path = write_test_store(make_documents_df(spark, SHORT_ROWS), tmp_path)
    metadata = json.loads((tmp_path / "store.json").read_text())
    dictionary = zstandard.ZstdCompressionDict(base64.b64decode(metadata["dictionary"]))
    assert dictionary.dict_id() != 0
    assert (
        hashlib.sha256(dictionary.as_bytes()).hexdigest()
        == metadata["dictionary_sha256"]
    )

    [entry] = pq.read_table(
        tmp_path / "index", filters=[("doc_id", "=", 77)]
    ).to_pylist()
    frame = (tmp_path / "shards" / entry["shard"]).read_bytes()[entry["offset"] :][
        : entry["size"]
    ]
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    expected = expected_rows(SHORT_ROWS)[77]
    assert pack_token_ids(np.frombuffer(token_bytes, "<u2")) == expected["token_ids"]
    assert len(frame) < 0.9 * len(zstandard.compress(token_bytes))
    assert collect_records(read_token_store(spark, store_path, "doc_id = 77")) == [
        expected
    ]


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    store_path = write_test_store(make_documents_df(spark, SHORT_ROWS[:20]), tmp_path)
    with pytest.raises(FileExistsError):
        write_test_store(make_documents_df(spark, []), tmp_path)

    # Deliberately corrupt the shard: first its dictionary hash, then its last checksum.
    shard = next((tmp_path / "shards").glob("*.zst"))
    original_bytes = shard.read_bytes()
    for offset, message in [
        (8, "another dictionary"),
        (len(original_bytes) - 1, "checksum"),
    ]:
        shard.write_bytes(
            original_bytes[:offset]
            + bytes([original_bytes[offset] ^ 1])
            + original_bytes[offset + 1 :]
        )
        with pytest.raises(Exception, match=message):
            read_token_store(spark, store_path).collect()


def test_ignores_duplicate_shard_from_retried_task(spark, tmp_path):
    store_path = write_test_store(make_documents_df(spark, SHORT_ROWS[:5]), tmp_path)
    shard = next((tmp_path / "shards").glob("*.zst"))
    shard.with_name("00000000-repeated.zst").write_bytes(shard.read_bytes())
    assert_same_rows(read_token_store(spark, store_path), expected_rows(SHORT_ROWS[:5]))


def test_empty_table(spark, tmp_path):
    assert (
        collect_records(
            read_token_store(
                spark, write_test_store(make_documents_df(spark, []), tmp_path)
            )
        )
        == []
    )


def test_report_on_sample_corpus(spark, corpus_dir, corpus_texts):
    expected = expected_rows(sorted(corpus_texts.items()))
    for row in expected:
        token_bytes = row.pop("token_ids")
        row |= {"n_tokens": len(token_bytes) // 4, "ids_crc32": zlib.crc32(token_bytes)}
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)
