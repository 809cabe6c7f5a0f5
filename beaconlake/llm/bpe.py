"""Byte-pair encoding (BPE) using an index of pair occurrences, and the matching decoder.

Each task processes its partition in large batches. It stores a batch's distinct words as linked
lists of symbols in a flat array and indexes every adjacent pair by merge rank. Active ranks are
applied in ascending order, each to all of its positions at once, and only the pairs adjacent to a
merge are reindexed. The cost therefore scales with the merges applied, not words times ranks.

The vocabulary is a ``tokenizer.json`` from the tokenizers library, whose output this reproduces.
The library is used only for normalization and pre-tokenization, which depend on its Unicode tables.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from beaconlake.llm.arrays import (
    run_start_mask,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    slice_by_bytes,
)
from beaconlake.llm.corpus import SLICE_BYTES, text_or_empty, with_computed_columns
from beaconlake.llm.tokenizing import (
    ID_TYPE,
    ChunkTokenCache,
    chunking_preserves_added_tokens,
    read_tokenizer,
    uses_default_byte_level_split,
)

BATCH_BYTES = 12 * 1024 * 1024

_NONE = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("normalized", "single_word", "lstrip", "rstrip")

# Normalizers and pre-tokenizers commonly used by vocabularies with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` for each full text, without special tokens, truncation or padding.

    Added tokens that appear in a text map to their ids. Rows are encoded independently, so ids,
    duplicate rows and other columns pass through; an existing ``token_ids`` column is replaced.
    Raises ``ValueError`` if the tokenizer uses unsupported options.
    """
    encoder = _Encoder(_broadcast_tokenizer(documents, tokenizer_path))
    return with_computed_columns(
        documents,
        text_or_empty(),
        "token_ids binary",
        lambda texts: [encoder(texts)],
        BATCH_BYTES,
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, including special tokens.

    Null is treated as an empty sequence, and out-of-vocabulary ids are skipped. Other columns pass
    through; an existing ``decoded`` column is replaced.
    """
    decoder = _Decoder(_broadcast_tokenizer(df, tokenizer_path))
    ids = coalesce("token_ids", lit(b""))
    return with_computed_columns(
        df, ids, "decoded string", lambda values: [decoder(values)]
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one Python worker per task instead of two."""
    source = _broadcast_tokenizer(documents, tokenizer_path)
    encoder = _Encoder(source)
    decoder = _Decoder(source)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = encoder(texts)
        return [
            ids,
            pa.concat_arrays(
                [decoder(chunk) for chunk in slice_by_bytes(ids, SLICE_BYTES)]
            ),
        ]

    schema = "token_ids binary, decoded string"
    return with_computed_columns(
        documents, text_or_empty(), schema, encode_and_decode, BATCH_BYTES
    )


class MergeTable:
    """Lookup table from a pair of token ids to its merge rank and merged token id."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.left, self.right, self.result = np.array(ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(pairs), dtype=np.int32)
        creation_rank = np.full(max(vocabulary.values()) + 1, _NONE)
        np.maximum.at(creation_rank, self.result, ranks)
        if (
            np.maximum(creation_rank[self.left], creation_rank[self.right]) >= ranks
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = self.left << 32 | self.right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], _NONE).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)


class PairIndex:
    """Words as doubly linked lists of symbols, with mergeable pair positions indexed by rank."""

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, merges: MergeTable
    ):
        self.symbols = symbols
        self._merges = merges
        # An extra sentinel slot absorbs writes to index -1 (no neighbour).
        self._next = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[word_offsets - 1] = _NONE
        self._previous[word_offsets] = _NONE
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(np.arange(len(symbols), dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 for those merged into a neighbour."""
        while self._active:
            rank = heapq.heappop(self._active)
            left_pos = self._occurrences(rank)
            right_pos = self._next[left_pos]
            next_pos = self._next[right_pos]
            self.symbols[left_pos], self.symbols[right_pos] = (
                self._merges.result[rank],
                _NONE,
            )
            self._rank_at[left_pos] = self._rank_at[right_pos] = _NONE
            self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
            prev_pos = self._previous[left_pos]
            self._index(np.concatenate([prev_pos[prev_pos != _NONE], left_pos]))
        return self.symbols

    def _occurrences(self, rank: int) -> np.ndarray:
        """Pop the pair's still-valid positions, resolving overlaps like ``aaa`` left to right."""
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(positions[self._rank_at[positions] == rank])
        positions = positions[run_start_mask(positions)]
        if self._merges.left[rank] != self._merges.right[rank]:
            return positions
        indices = np.arange(len(positions))
        overlaps = self._previous[positions] == np.roll(positions, 1)
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at ``positions``. Stale entries are skipped on lookup."""
        positions = positions[self._next[positions] != _NONE]
        ranks = self._merges.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), bounds):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])


class _Vocabulary:
    """The tokenizer lookup tables and preprocessing steps that a task needs for encoding."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.merges = MergeTable(model)
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.inner_ids = self._ids_by_character(model, "")
        self.final_ids = self._ids_by_character(
            model, model.get("end_of_word_suffix") or ""
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(definition | empty_model))
        normalizer = preprocessor.normalizer
        pre_tokenizer = preprocessor.pre_tokenizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.split = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )

    @staticmethod
    def _ids_by_character(model: dict, suffix: str) -> np.ndarray:
        """Build a table of token ids by code point. The last entry covers all higher code points."""
        ids = {
            ord(token[0]): i
            for token, i in model["vocab"].items()
            if token[1:] == suffix
        }
        unk_id = model["vocab"].get(model.get("unk_token"), _NONE)
        table = np.full(max(ids, default=0) + 2, unk_id, np.int32)
        table[list(ids)] = list(ids.values())
        return table


class _Encoder:
    """Encodes a task's texts into token ids."""

    def __init__(self, source: Broadcast):
        definition = json.loads(source.value)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_TOKEN_FLAGS
            if any(t[flag] for t in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"cannot encode with a {model['type']} model with {unsupported}"
            )
        self._source = source
        self._memory = ChunkTokenCache()
        self._by_chunks = chunking_preserves_added_tokens(definition) and (
            uses_default_byte_level_split(definition) or _splits_into_words(definition)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._memory.encode(texts, self._encode)
            if self._by_chunks
            else self._encode(texts)
        )

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(json.loads(self._source.value))

    def _encode(self, texts: pa.Array) -> pa.Array:
        symbols, word_offsets, text_offsets = self._symbols(texts)
        compacted_offsets = lengths_to_offsets(symbols != _NONE)
        index = PairIndex(
            symbols[symbols != _NONE],
            compacted_offsets[word_offsets],
            self._vocabulary.merges,
        )
        merged = index.merge_all()
        offsets = (
            lengths_to_offsets(merged != _NONE)[compacted_offsets[text_offsets]]
            * ID_TYPE.itemsize
        )
        return from_raw_bytes(
            merged[merged != _NONE].astype(ID_TYPE), offsets, pa.binary()
        )

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize the texts and return per-character ids, word offsets and text offsets."""
        vocabulary = self._vocabulary
        words, first_word_indices, added_ids = [], [0], {}
        for text in texts.to_pylist():
            for i, segment in enumerate(vocabulary.added_pattern.split(text)):
                if i % 2:
                    added_ids[len(words)] = vocabulary.added[segment]
                    words.append(segment[0])
                elif segment := vocabulary.normalize(segment):
                    words += [word for word, _ in vocabulary.split(segment)]
            first_word_indices.append(len(words))

        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = vocabulary.inner_ids.take(code_points, mode="clip")
        word_ends = offsets[1:] - 1
        symbols[word_ends] = vocabulary.final_ids.take(
            code_points[word_ends], mode="clip"
        )
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        return symbols, offsets, offsets[first_word_indices]


class _Decoder:
    """Decodes a task's token ids: byte-level if configured, otherwise as space-joined tokens."""

    def __init__(self, source: Broadcast):
        decoder = json.loads(source.value)["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"cannot decode with a {decoder['type']} decoder")
        self._source = source
        self._to_bytes = bool(decoder)

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        data, offsets = to_raw_bytes(token_ids)
        tokens = self._tokens.take(
            np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        )
        offsets = offsets // ID_TYPE.itemsize
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if not self._to_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null for out-of-vocabulary ids."""
        definition = json.loads(self._source.value)
        tokens = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        alphabet = _byte_alphabet() if self._to_bytes else {}
        bytes_by_id = {
            i: (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
            for i, token in tokens.items()
        }
        return pa.array(map(bytes_by_id.get, range(max(tokens) + 2)), pa.binary())


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))


def _splits_into_words(definition: dict) -> bool:
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers")
    return normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_SPLITTERS


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes.

    Printable bytes other than space represent themselves; the rest use code points from U+0100 on.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
