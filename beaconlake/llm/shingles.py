"""Vectorized 64-bit hashing of words and shingles over batches of texts.

Words are delimited by ASCII whitespace: the space and the controls from tab to carriage return.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beaconlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    to_raw_bytes,
    run_sums,
    slice_by_bytes,
)
from beaconlake.llm.corpus import SLICE_BYTES

# SplitMix64 finalizer multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``data``; ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Hashes(NamedTuple):
    """A flat array of hash ``keys``, grouped by text through ``offsets``."""

    keys: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Return the keys of the text at index ``row``."""
        return self.keys[self.offsets[row] : self.offsets[row + 1]]


def find_words(texts: pa.Array) -> WordSpans:
    """Return the byte ranges of all words in ``texts``."""
    data, byte_offsets = to_raw_bytes(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, byte_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def word_hashes(words: WordSpans, seed: int = 0) -> np.ndarray:
    """Hash all words in vectorized eight-byte steps. Different seeds give independent hashes."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = mix64((lengths + (seed << 32)).astype(np.uint64) * _GOLDEN_RATIO_64)
    hashes = mix64(
        hashes ^ (uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_index in pending:
        word_bytes = words.data[words.starts[word_index] : words.ends[word_index]]
        hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
    return hashes


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, ignoring text boundaries."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * _GOLDEN_RATIO_64 + right)
    )


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's sorted, distinct ``width``-word shingle hashes, ignoring ASCII case.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    chunks = [
        _shingle_sets(chunk, width) for chunk in slice_by_bytes(texts, SLICE_BYTES)
    ]
    keys = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in chunks)])
    sizes = np.concatenate([np.zeros(0, np.int64), *(sizes for _, sizes in chunks)])
    return Hashes(keys, lengths_to_offsets(sizes))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    text_starts = words.offsets[:-1]
    n_words = np.diff(words.offsets)
    shingle_hashes = np.zeros(len(hashes), np.uint64)
    full_width_hashes = rolling_hashes(hashes, width)
    shingle_hashes[: len(full_width_hashes)] = full_width_hashes
    for count in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        short_starts = text_starts[n_words == count]
        short_text_hashes = hashes[
            concat_ranges(short_starts, np.full(len(short_starts), count))
        ]
        shingle_hashes[short_starts] = rolling_hashes(short_text_hashes, count)[::count]

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    keys = shingle_hashes[concat_ranges(text_starts, n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        keys[start:stop].sort()
    distinct_mask = run_start_mask(keys, offsets_to_run_ids(offsets))
    return keys[distinct_mask], run_sums(distinct_mask, offsets)
