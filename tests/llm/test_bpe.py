"""Test both BPE encoders and the decoder against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from beaconlake.llm import bpe, queries, tokenizing
from beaconlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from beaconlake.llm.tokenizing import as_id_array, tokenizer_file, with_token_ids
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)

# Fragments that exercise edge cases in pre-tokenization and normalization.
FRAGMENTS = [
    *" \n\n\t\r  aAsz.,!?'<[|07éÉ̸́=  　\x85\x1cΣİ中😀",
    *("'s", "'ll", "the", "aa", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(3000)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 100_000), "ab" * 20_000]
    return [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]


def write_modified_tokenizer(output_dir: Path, name: str, **overrides) -> str:
    config = json.loads(Path(tokenizer_file(name)).read_text("utf-8"))
    config["model"] |= overrides.pop("model", {})
    path = output_dir / name
    path.write_text(json.dumps(config | overrides), "utf-8")
    return str(path)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_bpe_encode_and_decode_match_reference(spark, rows, name):
    reference = load_reference_tokenizer(name)
    path = tokenizer_file(name)
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "Token_Ids", "decoded"
    )
    result = collect_records(bpe.decode(bpe.encode(df, path), path))
    assert len(result) == len(rows)
    assert list(result[0]) == ["doc_id", "text", "odd.name", "token_ids", "decoded"]
    for row in result:
        expected_ids = get_reference_token_ids(reference, row["text"])
        assert unpack_token_ids(row["token_ids"]) == expected_ids, repr(row["text"])
        assert row["decoded"] == reference.decode(
            expected_ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(spark, rows, name):
    reference = load_reference_tokenizer(name)
    for row in collect_records(
        with_token_ids(make_documents_df(spark, rows), tokenizer_file(name), end_id=2)
    ):
        assert unpack_token_ids(row["token_ids"]) == [
            *get_reference_token_ids(reference, row["text"]),
            2,
        ]


@pytest.mark.parametrize("limit", [None, "REMEMBERED_CHUNKS", "REMEMBERED_BYTES"])
def test_chunks_are_reencoded_only_when_cache_is_full(rows, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(tokenizing, limit, 200)
    cache = tokenizing.ChunkTokenCache()
    encoded_chunks = []

    def fake_encode(chunks: pa.Array) -> pa.Array:
        encoded_chunks.extend(chunks.to_pylist())
        return chunks.cast(pa.binary())

    texts = [text or "" for _, text in rows]
    for batch in ([], [""], texts[:500], [], texts[:500], texts[300:2000], texts):
        result = cache.encode(pa.array(batch, pa.string()), fake_encode)
        assert result.to_pylist() == [text.encode() for text in batch]
    assert (len(encoded_chunks) > len(set(encoded_chunks))) == bool(limit)
    assert encoded_chunks.count("one") == 1


@pytest.mark.parametrize("encode", [bpe.encode, with_token_ids])
def test_token_ids_match_reference_across_batches_in_a_task(
    spark, rows, monkeypatch, encode
):
    for module in (bpe, tokenizing):
        monkeypatch.setattr(module, "BATCH_BYTES", 3000)
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    for row in collect_records(
        encode(make_documents_df(spark, rows), tokenizer_file(BYTE_TOKENIZER))
    ):
        assert unpack_token_ids(row["token_ids"]) == get_reference_token_ids(
            reference, row["text"]
        )


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "trim_offsets": True,
    }
    path = write_modified_tokenizer(
        tmp_path, BYTE_TOKENIZER, pre_tokenizer=pre_tokenizer
    )
    reference = load_reference_tokenizer(path)
    df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    for row in collect_records(bpe.encode(df, path)) + collect_records(
        with_token_ids(df, path)
    ):
        assert unpack_token_ids(row["token_ids"]) == get_reference_token_ids(
            reference, row["text"]
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    id_lists = [[], [127], [40, 2**32 - 1, 41], [60_000], list(range(100, 300))]
    df = spark.createDataFrame(
        [(None,), *((pack_token_ids(ids),) for ids in id_lists)], "token_ids binary"
    )
    decoded_df = bpe.decode(df, tokenizer_file(name)).withColumn(
        "ids", as_id_array(col("token_ids"))
    )
    reference = load_reference_tokenizer(name)
    assert [(row["ids"], row["decoded"]) for row in collect_records(decoded_df)] == [
        (None, ""),
        *((ids, reference.decode(ids, skip_special_tokens=False)) for ids in id_lists),
    ]


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    path = write_modified_tokenizer(tmp_path, WORD_TOKENIZER, model={"dropout": 0.1})
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_documents_df(spark, []), path)


def test_handles_empty_dataframe_and_null_text(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    for encode in (bpe.encode, with_token_ids):
        assert (
            collect_records(
                bpe.decode(encode(make_documents_df(spark, []), path), path)
            )
            == []
        )
        [row] = collect_records(
            bpe.decode(encode(make_documents_df(spark, [(1, None)]), path), path)
        )
        assert (row["token_ids"], row["decoded"]) == (b"", "")


def test_round_trip_report_matches_reference_on_sample_corpus(
    spark, corpus_dir, corpus_texts
):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = get_reference_token_ids(reference, text)
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(pack_token_ids(ids)).hexdigest(),
                "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
            }
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)
