"""Tokenization with the tokenizers library, caching frequent words to encode them once per task.

Throughout this package, a ``token_ids`` column packs little-endian unsigned 32-bit ids into one
binary value, the format that trainers read. :func:`as_id_array` unpacks it into an array.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    conv,
    lit,
    octet_length,
    substring,
    transform,
)
from tokenizers import Tokenizer

from beaconlake.llm.arrays import (
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    slice_by_bytes,
)
from beaconlake.llm.corpus import SLICE_BYTES, text_or_empty, with_computed_columns
from beaconlake.llm.shingles import WordSpans, word_hashes

ID_TYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
REMEMBERED_CHUNKS = 700_000
REMEMBERED_BYTES = 8 * 1024 * 1024
# Encoding a batch uses several times this much memory per task.
BATCH_BYTES = SLICE_BYTES

_CHUNKS_PER_CALL, _CALLS_PER_BATCH = 256, 256
_SCAN_BYTES = 512 * 1024


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_PUNCTUATION = _byte_lookup_table(b".,;:!?")
# Excludes bytes that can start a UTF-8 whitespace character in any script, or a special token.
_SAFE_BOUNDARY_BYTE = ~_byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<[")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizer.json``, raising an error if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_text("utf-8")


def with_token_ids(
    documents: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text, with ``end_id`` appended if given.

    No special tokens, truncation or padding are applied. Rows are processed independently, so ids,
    duplicate rows and other columns pass through. An existing ``token_ids`` column is replaced.
    """
    encoder = LibraryEncoder(documents.sparkSession, tokenizer_path)
    encoded = with_computed_columns(
        documents,
        text_or_empty(),
        "token_ids binary",
        lambda texts: [encoder(texts)],
        BATCH_BYTES,
    )
    suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
    return encoded.withColumn("token_ids", concat("token_ids", lit(suffix)))


def token_count(token_ids: Column | str) -> Column:
    """Return the number of tokens in a ``token_ids`` value."""
    return (octet_length(token_ids) / ID_TYPE.itemsize).cast("long")


def as_id_array(token_ids: Column) -> Column:
    """Unpack a binary ``token_ids`` value into an ``array<long>``."""

    def unpack_id(_: Column, index: Column) -> Column:
        offset = index * ID_TYPE.itemsize
        big_endian = concat(
            *(substring(token_ids, offset + byte, 1) for byte in (4, 3, 2, 1))
        )
        return conv(F.hex(big_endian), 16, 10).cast("long")

    return transform(
        array_repeat(lit(0), token_count(token_ids).cast("int")), unpack_id
    )


class ChunkTokenCache:
    """Caches token ids for the first word-like chunks a task sees, which include the frequent ones.

    A sorted hash index persists across batches, so small batches are cheap. Hash lookups are
    verified by comparing bytes to guard against collisions.
    """

    def __init__(self):
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __reduce__(self) -> tuple:
        """Pickle as an empty cache, so cached entries are never sent to tasks."""
        return ChunkTokenCache, ()

    def encode(
        self, texts: pa.Array, encode_chunks: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Split ``texts`` into chunks, encode each uncached one once, and reassemble the ids."""
        chunk_arrays, text_offsets = [], []
        for text_slice in slice_by_bytes(texts, _SCAN_BYTES):
            data, offsets = to_raw_bytes(text_slice)
            splits = _cuts(data, offsets)
            # Append an empty chunk to each array, because Arrow drops empty arrays.
            chunk_arrays.append(
                from_raw_bytes(data, np.append(splits, splits[-1]), pa.string())
            )
            text_offsets.append(np.searchsorted(splits, offsets))
        if not chunk_arrays:
            return pa.array([], pa.binary())

        # All encoded arrays share one dictionary.
        chunk_arrays = pa.chunked_array(chunk_arrays).dictionary_encode().chunks
        ids_by_chunk = self._ids_of(chunk_arrays[0].dictionary, encode_chunks)

        encoded = []
        for chunk_array, text_starts in zip(chunk_arrays, text_offsets, strict=True):
            ids, id_offsets = to_raw_bytes(ids_by_chunk.take(chunk_array.indices))
            encoded.append(from_raw_bytes(ids, id_offsets[text_starts], pa.binary()))
        return pa.concat_arrays(encoded)

    def _ids_of(
        self, chunks: pa.Array, encode_chunks: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        data, offsets = to_raw_bytes(chunks)
        offsets = offsets.astype(np.int64)
        hashes = word_hashes(
            WordSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        )
        hits, cache_slots = self._find(chunks, hashes)
        misses = np.delete(np.arange(len(chunks)), hits)
        ids = self._ids.take(cache_slots)
        if len(misses):
            new_chunks = chunks.take(misses)
            new_ids = encode_chunks(new_chunks)
            self._remember(new_chunks, new_ids, hashes[misses])
            ids = pa.concat_arrays([ids, new_ids])
        input_order = np.empty(len(chunks), np.int32)
        input_order[np.append(hits, misses)] = np.arange(len(chunks))
        return ids.take(input_order)

    def _find(
        self, chunks: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of cache hits in ``chunks``, and their cache slots."""
        rows = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[rows])
        in_bounds = positions < len(self._hashes)
        rows = rows[in_bounds]
        cache_slots = self._places[positions[in_bounds]]
        is_hit = np.asarray(pc.equal(chunks.take(rows), self._chunks.take(cache_slots)))
        return rows[is_hit], cache_slots[is_hit]

    def _remember(self, chunks: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        n_cached = len(self._chunks)
        cached_bytes = len(to_raw_bytes(self._chunks)[0])
        end_offsets = to_raw_bytes(chunks[: REMEMBERED_CHUNKS - n_cached])[1][1:]
        n_to_cache = int(
            np.searchsorted(end_offsets, REMEMBERED_BYTES - cached_bytes, "right")
        )
        if not n_to_cache:
            return
        rows = np.argsort(hashes[:n_to_cache])
        positions = np.searchsorted(self._hashes, hashes[rows])
        self._hashes = np.insert(self._hashes, positions, hashes[rows])
        self._places = np.insert(self._places, positions, n_cached + rows)
        self._chunks = pa.concat_arrays([self._chunks, chunks[:n_to_cache]])
        self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])


def uses_default_byte_level_split(config: dict) -> bool:
    """Return whether a tokenizer has no normalizer and uses the default byte-level split regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return config["normalizer"] is None and expected.items() <= pre_tokenizer.items()


def chunking_preserves_added_tokens(config: dict) -> bool:
    """Return whether chunking leaves every added token and its preceding whitespace intact."""
    return all(
        token["content"].startswith(("<", "["))
        and not set(token["content"]) & set(" \n.,;:!?")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where pre-tokenizer patterns split regardless of the wider context.

    Splits fall before a space or around a newline when a safe boundary byte follows, and between a
    letter and punctuation.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    next_is_safe = _SAFE_BOUNDARY_BYTE.take(next_bytes)
    is_safe_newline = (current_bytes == 0x0A) & next_is_safe
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_safe_newline | ((current_bytes == 0x20) & next_is_safe)
    is_split[1:-1] |= is_safe_newline | (
        _LETTER.take(current_bytes) & _PUNCTUATION.take(next_bytes)
    )
    # Ignore the lookahead at a text's last byte, since it reads into the next text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split).astype(np.int32)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


class LibraryEncoder:
    """Encodes texts in a task, using the chunk cache when it is known to produce identical ids."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = read_tokenizer(tokenizer_path)
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = config["model"]
        token_bytes = _token_bytes(tokenizer)
        self.largest_id = len(token_bytes) - 1
        # Broadcast so each worker loads it once. A per-task tokenizer would leak its word cache.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._token_bytes = spark.sparkContext.broadcast(token_bytes)
        self._memory = ChunkTokenCache()
        self._by_chunks = (
            uses_default_byte_level_split(config)
            and chunking_preserves_added_tokens(config)
            and model["type"] == "BPE"
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_chunks:
            return self._memory.encode(texts, self._encode_chunks)
        return pa.array([ids.tobytes() for ids in self._encode(texts)], pa.binary())

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            np.array(encoding.ids, ID_TYPE)
            for start in range(0, len(texts), _CALLS_PER_BATCH)
            for encoding in self._tokenizer.value.encode_batch_fast(
                texts[start : start + _CALLS_PER_BATCH].to_pylist(),
                add_special_tokens=False,
            )
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Merge chunks and encode in bulk. One starting with a space and a word is safe to append."""
        data, offsets = to_raw_bytes(chunks)
        padded = np.append(data, np.zeros(2, np.uint8))
        starts = offsets[:-1]
        can_append = (
            (np.diff(offsets) > 1)
            & (padded[starts] == 0x20)
            & _SAFE_BOUNDARY_BYTE[padded[starts + 1]]
        )
        can_append[::_CHUNKS_PER_CALL] = False
        merged = from_raw_bytes(
            data, np.append(starts[~can_append], offsets[-1]), pa.string()
        )
        ids = np.concatenate([np.zeros(0, ID_TYPE), *self._encode(merged)])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes.value[ids]), offsets
        )
        return from_raw_bytes(ids, token_offsets * ID_TYPE.itemsize, pa.binary())
