"""Bottom-k sketches, which summarize a text by its k smallest shingle hashes.

A sketch is an ascending ``array<long>`` of at most ``k`` non-negative hashes. A shorter sketch
contains the entire set, and estimates from complete sets are exact. Sketches must be built with the
same parameters to be merged or compared. The estimators are from Broder, "On the Resemblance and
Containment of Documents" (1997), and Beyer et al., "On Synopses for Distinct-Value Estimation Under
Multiset Operations" (2007).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from beaconlake.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_bytes
from beaconlake.llm.corpus import SLICE_BYTES, text_or_empty
from beaconlake.llm.shingles import shingle_sets

SKETCH_SIZE, SHINGLE_WORDS = 64, 5

_HASH_RANGE = 2**63


def compute_sketch(
    text_col: str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full text in ``text_col``.

    ASCII letters are case-insensitive. A text shorter than ``shingle_words`` words forms a single
    shingle, and a null text or one with no words yields an empty sketch. The result is a column
    expression, so ids, duplicate rows and other columns are unaffected.
    """

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        lengths = np.minimum(np.diff(sets.offsets), k)
        hashes = (sets.keys[concat_ranges(sets.offsets[:-1], lengths)] >> 1).view(
            np.int64
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), hashes
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(chunk) for chunk in slice_by_bytes(texts, SLICE_BYTES)]
        )

    return arrow_udf(sketch_batch, "array<long>")(text_or_empty(text_col))


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets.

    Merging chunks of a text gives exactly its sketch if they overlap by ``shingle_words - 1`` words.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(df: DataFrame, *keys: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, e.g. to get one sketch per source.

    Each task shuffles only its smallest hashes per group, so groups can be arbitrarily large. Null
    is a valid grouping key, and null sketches are treated as empty.
    """
    hash_order = col("sketch").asc_nulls_last()
    rank = row_number().over(Window.partitionBy(*keys).orderBy(hash_order))
    hashes = df.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
    bottom_k = hashes.withColumn("sketch rank", rank).filter(col("sketch rank") <= k)
    return bottom_k.groupBy(*keys).agg(
        sort_array(collect_list("sketch")).alias("sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Two empty sets have similarity 1."""
    union = union_sketches(left, right, k)
    intersection = array_intersect(array_intersect(left, right), union)
    return _safe_ratio(size(intersection), size(union), size(left) + size(right) == 0)


def estimate_containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``target``; 1 if ``query`` is empty.

    Only hashes within the range covered by the ``target`` sketch are compared. The result is null
    if ``query`` has no hash in that range, which can happen when its set is much smaller.
    """
    max_hash = coalesce(get(target, k - 1), lit(_HASH_RANGE - 1))
    comparable = F.filter(query, lambda value: value <= max_hash)
    return _safe_ratio(
        size(array_intersect(query, target)), size(comparable), size(query) == 0
    )


def estimate_cardinality(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the set's cardinality from its k-th smallest hash (the KMV estimator)."""
    estimate = (k - 1) * float(_HASH_RANGE) / (get(sketch, k - 1) + 1.0)
    return coalesce(estimate, size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _safe_ratio(numerator: Column, denominator: Column, is_empty: Column) -> Column:
    return when(is_empty, 1.0).otherwise(try_divide(numerator, denominator))
