"""Remove passages duplicated from an earlier document, using a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its windows; the sketches are merged (``count_min``).
2. Only windows that the merged sketch flags as possible duplicates are shuffled and grouped by
   128-bit fingerprint, to find each window's first document.
3. Later occurrences are sent back to their blocks, where their words are removed.

A window's sketch key is its *anchor* (minimizer): the minimum hash among its half-length shingles.
Identical windows have the same anchor, so an estimate is never below the number of documents that
contain the window, and there are no false negatives. Adjacent windows usually share an anchor and
are counted together, which makes the sketch about 13 times smaller.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from beaconlake.llm.arrays import (
    run_start_mask,
    from_raw_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_raw_bytes,
    run_sums,
)
from beaconlake.llm.count_min import Block, BlockedCorpus
from beaconlake.llm.shingles import (
    WordSpans,
    find_words,
    mix64,
    rolling_hashes,
    sliding_reduce,
    word_hashes,
)

WINDOW_WORDS = 50

_CANDIDATE_SCHEMA = "high long, low long, doc_id long, block int, first_word int"
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed array<struct<first_word:long, n_words:long>>, text string"""


class _Anchors(NamedTuple):
    """Runs of ``lengths`` consecutive windows sharing a key, starting at word index ``firsts``."""

    keys: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    words: WordSpans


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans,
    and the remaining ``text``. Words are compared without normalization, and windows are matched
    against the original input. A span is removed from its first to its last character; all other
    whitespace is preserved.

    Duplicates within one document, or among rows with the same id, are kept. Rows with a null id
    are left unchanged and excluded from matching. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = BlockedCorpus(documents)
    candidates = corpus.with_counts(
        partial(_find_anchors, window=window),
        partial(_find_candidate_windows, window=window),
        _CANDIDATE_SCHEMA,
        bytes_per_key=window + 4,
    )
    # Duplicates confirmed within a block have a null fingerprint; salt by position to avoid skew.
    is_local_duplicate = isnull("high")
    by_fingerprint = Window.partitionBy(
        "high", "low", when(is_local_duplicate, F.hash("block", "first_word"))
    )
    repeats = (
        candidates.withColumn("first_doc", F.min("doc_id").over(by_fingerprint))
        .filter(is_local_duplicate | (col("doc_id") > col("first_doc")))
        .select("block", "first_word")
    )
    return corpus.with_notes(
        repeats, partial(_remove_repeats, window=window), _RESULT_SCHEMA
    )


def _find_anchors(block: Block, window: int) -> _Anchors:
    words = find_words(block.texts)
    anchor_width = (window + 1) // 2
    shingle_hashes = rolling_hashes(word_hashes(words), anchor_width)
    anchors = sliding_reduce(shingle_hashes, window - anchor_width + 1, np.minimum)

    has_id = block.ids.is_valid().to_numpy(zero_copy_only=False)
    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0) * has_id
    starts = concat_ranges(words.offsets[:-1], n_windows)
    is_run_start = run_start_mask(anchors[starts])
    is_run_start[lengths_to_offsets(n_windows[n_windows > 0])[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    first_words = starts[run_starts]
    # Minimum hashes skew small, so rehash them to distribute keys across all shards.
    return _Anchors(
        mix64(anchors[first_words]),
        first_words,
        np.diff(run_starts, append=len(starts)),
        words,
    )


def _find_candidate_windows(
    block: Block, anchors: _Anchors, counts: np.ndarray, window: int
) -> list:
    """Return the windows that the sketch flags as possible duplicates.

    Among identical windows, only those from the block's first document need a global comparison.
    Those with a larger id are confirmed duplicates and get a null fingerprint and id.
    """
    words, is_candidate = anchors.words, counts > 1
    starts = concat_ranges(anchors.firsts[is_candidate], anchors.lengths[is_candidate])
    covered = np.flatnonzero(_coverage_mask(starts, window, len(words.starts)))
    covered_words = words._replace(
        starts=words.starts[covered], ends=words.ends[covered]
    )
    positions = np.searchsorted(covered, starts)
    high, low = (
        rolling_hashes(word_hashes(covered_words, seed), window)[positions].view(
            np.int64
        )
        for seed in (1, 2)
    )
    ids = block.ids.fill_null(0).to_numpy()[
        np.searchsorted(words.offsets, starts, "right") - 1
    ]

    _, first_index, group = np.unique(high, return_index=True, return_inverse=True)
    is_local_duplicate = (low[first_index[group]] == low) & (
        ids[first_index[group]] < ids
    )
    masked_columns = [
        pa.array(values, mask=is_local_duplicate) for values in (high, low, ids)
    ]
    return [
        *masked_columns,
        np.full(len(starts), block.number, np.int32),
        starts.astype(np.int32),
    ]


def _coverage_mask(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by at least one window."""
    is_window_start = np.zeros(n_words + window - 1, bool)
    is_window_start[starts + window - 1] = True
    return sliding_reduce(is_window_start, window, np.logical_or)


def _remove_repeats(block: Block, repeats: pa.Table, window: int) -> list:
    words = find_words(block.texts)
    is_removed = _coverage_mask(
        repeats["first_word"].to_numpy(), window, len(words.starts)
    )
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(is_removed & ~continues_span[:-1])
    last_words = np.flatnonzero(is_removed & ~continues_span[1:])

    span_offsets = np.searchsorted(first_words, words.offsets)
    relative_starts = first_words - np.repeat(words.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [relative_starts, last_words - first_words + 1], ["first_word", "n_words"]
    )

    data, byte_offsets = to_raw_bytes(block.texts)
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(words.starts[first_words], words.ends[last_words]):
        keep_mask[start:end] = False
    bytes_removed_before = lengths_to_offsets(
        words.ends[last_words] - words.starts[first_words]
    )[span_offsets]
    return [
        block.ids,
        np.diff(words.offsets),
        run_sums(is_removed, words.offsets),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        from_raw_bytes(
            data[keep_mask], byte_offsets - bytes_removed_before, pa.string()
        ),
    ]
