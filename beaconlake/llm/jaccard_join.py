"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: a corpus-wide sketch (``count_min``) estimates each shingle's posting list
   length. Similar sets must overlap in their *prefixes*, the few rarest shingles of each, so a
   document whose prefix shingles are all unique is pruned. Documents of equal size that differ only
   in unique shingles, such as exact duplicates or templates with serial numbers, have the same
   matches and are collapsed into one *equivalence class*.
2. Bucketing: sets that share prefix shingles are assigned to a *home* group of bounded size. Large
   clusters are split across several home groups.
3. Tiling: home groups that share a prefix shingle are co-located in *tiles*, also of bounded size.
   Each tile indexes one group (the host) and probes it with a T-occurrence search (``divide_skip``)
   for each set in the guest groups.
4. Clustering: rather than pairs, a tile emits one row per matched set, with its match count and
   smallest reachable id. Connected components then merges these results across tiles.

Each candidate pair is evaluated in exactly one tile. Shingles are compared by 64-bit hash. Exact
match counts require a number of tiles quadratic in the number of equivalence classes in a cluster.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from beaconlake.llm.arrays import run_sums
from beaconlake.llm.count_min import Block, BlockedCorpus
from beaconlake.llm.divide_skip import InvertedIndex
from beaconlake.llm.masks import listed_in, not_listed_in
from beaconlake.llm.shingles import Hashes, shingle_sets
from beaconlake.operators.components import connected_components
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.sizing import shuffle_partitions
from beaconlake.sources.files import materialize

SHINGLE_WORDS, SIMILARITY = 5, 0.8
SETS_PER_HOME, SHINGLES_PER_HOME = 256, 1_000_000

_BYTES_PER_WORD = 6
_PROFILE_SCHEMA = """doc_id long, size long, digest binary,
    set_id long, unshared int, prefix array<long>, text string"""


def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of other rows it matches directly).

    ASCII letters are case-insensitive. A text shorter than ``shingle_words`` words forms a single
    shingle, and a text with no words matches nothing. Duplicate rows match each other, and matched
    rows with the same id share a component. A row with a null id matches nothing and has no
    component. Other columns are ignored.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    profiles = materialize(
        BlockedCorpus(documents).with_counts(
            lambda block: shingle_sets(block.texts, shingle_words),
            partial(_build_profiles, least=threshold),
            _PROFILE_SCHEMA,
            _BYTES_PER_WORD,
        )
    )
    candidates = profiles.filter(isnotnull("digest"))
    overlap = col("size") - col("unshared")
    classes = materialize(
        candidates.groupBy("digest").agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            F.min(_meets_threshold(overlap, 2 * col("size"), threshold)).alias(
                "copies_link"
            ),
        )
    )
    sets = profiles.select("set_id", "size", "unshared", "prefix", "text").join(
        classes, "set_id"
    )
    matches = materialize(_search_tiles(sets, shingle_words, threshold))

    match_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = connected_components(
        matches.filter("parent < node").select("node", "parent")
    )
    class_results = (
        classes.join(match_counts, "set_id", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            coalesce("parent", "node").alias("root"),
            (expr("if(copies_link, copies - 1, 0)") + zeroifnull("links")).alias(
                "n_links"
            ),
        )
    )
    size = col("size").alias("n_shingles")
    component = expr("if(n_links > 0, root, doc_id)").alias("component_id")
    clustered = candidates.join(class_results, "digest").select(
        "doc_id", size, component, "n_links"
    )
    singletons = profiles.filter(isnull("digest")).select(
        "doc_id", size, "doc_id", lit(0)
    )
    return clustered.union(singletons)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_similar_documents`.

    All columns are preserved, as are rows with a null id or no words. An id with multiple rows is
    retained if any of them is, and its rows are then deduplicated by text.
    """
    components = find_similar_documents(documents, shingle_words, similarity)
    affected_ids = materialize(
        components.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n_rows")
        )
        .filter("NOT stays OR n_rows > 1")
    )
    duplicate_id_rows = listed_in(
        documents, materialize(affected_ids.filter("stays")), "doc_id"
    )
    unaffected_rows = not_listed_in(documents, affected_ids, "doc_id")
    return unaffected_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"]))


def _build_profiles(
    block: Block, sets: Hashes, list_lengths: np.ndarray, least: Fraction
) -> list:
    """Build one profile per document, with an equivalence class ``digest`` for match candidates.

    Only the first document of each class in the block gets a ``set_id``, ``prefix`` and ``text``.
    """
    sizes = np.diff(sets.offsets)
    prefix_sizes = (
        sizes * (least.denominator - least.numerator) // least.denominator + 1
    )
    n_unshared = run_sums(list_lengths == 1, sets.offsets)
    has_id = block.ids.is_valid().to_numpy(zero_copy_only=False)

    digests = [None] * len(sizes)
    prefixes = [None] * len(sizes)
    seen = set()
    for row in np.flatnonzero(has_id & (sizes > 0) & (n_unshared < prefix_sizes)):
        doc_freqs = list_lengths[sets.offsets[row] : sets.offsets[row + 1]]
        digests[row] = xxhash.xxh3_128_digest(
            sets.of(row)[doc_freqs > 1], int(sizes[row])
        )
        if digests[row] not in seen:
            seen.add(digests[row])
            prefix_indices = np.argsort(doc_freqs, kind="stable")[
                n_unshared[row] : prefix_sizes[row]
            ]
            prefixes[row] = sets.of(row)[prefix_indices].view(np.int64)

    row_indices = np.arange(len(sizes))
    null_mask = np.array([prefix is None for prefix in prefixes])
    set_ids = pa.array(row_indices + (block.number << 32), mask=null_mask)
    texts = block.texts.take(pa.array(row_indices, mask=null_mask))
    return [
        block.ids,
        sizes,
        digests,
        set_ids,
        n_unshared.astype(np.int32),
        prefixes,
        texts,
    ]


def _meets_threshold(overlap: Column, size_sum: Column, least: Fraction) -> Column:
    """Check whether two sets reach Jaccard similarity ``least``, given their overlap and sizes."""
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator


def _search_tiles(sets: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    postings = sets.select(
        "set_id", "size", "unshared", posexplode("prefix").alias("position", "shingle")
    ).select(
        "set_id",
        "size",
        "shingle",
        expr("size - unshared - position").alias("remaining"),
    )
    home_groups = materialize(_assign_home_groups(postings))
    tiles = _assign_tiles(postings.join(home_groups, "set_id"), least)
    tile_members = sets.select("set_id", "node", "copies", "text").join(
        home_groups.select("set_id", "home").join(tiles, "home"), "set_id"
    )
    # The search is expensive relative to its input size, so fix the partition count to prevent
    # AQE from coalescing.
    return (
        tile_members.repartition(shuffle_partitions(sets.sparkSession), "host", "wave")
        .groupBy("host", "wave")
        .applyInArrow(
            lambda tile: _search_tile(tile, shingle_words, least),
            "set_id long, node long, parent long, links long",
        )
    )


def _assign_home_groups(postings: DataFrame) -> DataFrame:
    """Return ``set_id``, ``home`` and the group's ``load`` for sets that share a prefix shingle.

    The load is at most about 1. Sets are grouped by the smallest set id in any of their posting
    lists. This only improves locality: any assignment gives the same result.
    """
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("leader"), count("*").alias("length"))
        .filter("length > 1")
    )
    weight = greatest(lit(1 / SETS_PER_HOME), F.max("size") / SHINGLES_PER_HOME)
    weighted_sets = materialize(
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("set_id")
        .agg(
            F.min("leader").alias("leader"),
            weight.cast("decimal(18,9)").alias("weight"),
        )
    )
    group_weights = weighted_sets.groupBy("leader").agg(F.sum("weight").alias("total"))
    n_splits = ceil("total").cast("long")
    return weighted_sets.join(broadcast_if_small(group_weights), "leader").select(
        "set_id",
        xxhash64("leader", pmod(xxhash64("set_id"), n_splits)).alias("home"),
        (col("total") / n_splits).cast("double").alias("load"),
    )


def _assign_tiles(postings: DataFrame, least: Fraction) -> DataFrame:
    """Assign home groups to tiles keyed by ``(host, wave)``; ``searches`` marks the probe side."""
    group_postings = postings.groupBy("shingle", "home", "load").agg(
        F.min("size").alias("size"), F.max("remaining").alias("remaining")
    )
    # Positional filter: from their first shared shingle, both sets need enough shingles left to
    # reach the required overlap.
    max_overlap = F.least("guest.remaining", "host.remaining")
    group_pairs = (
        group_postings.alias("guest")
        .join(group_postings.alias("host"), "shingle")
        .filter("(guest.load, guest.home) <= (host.load, host.home)")
        .filter(
            _meets_threshold(max_overlap, col("guest.size") + col("host.size"), least)
        )
        .select(col("host.home").alias("host"), "guest.home", "guest.load")
        .distinct()
    )
    preceding = (
        Window.partitionBy("host")
        .orderBy("home")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tile_index = floor(zeroifnull(F.sum("load").over(preceding)))
    exploded_pair = posexplode(array("host", "home")).alias("is_guest", "home")
    return (
        group_pairs.withColumn("wave", tile_index)
        .select("host", "wave", exploded_pair)
        .groupBy("host", "wave", "home")
        .agg((F.max("is_guest") == 1).alias("searches"))
    )


def _search_tile(tile: pa.Table, shingle_words: int, least: Fraction) -> pa.Table:
    is_probe_only = tile["home"].to_numpy() != tile["host"].to_numpy()
    tile = tile.take(np.argsort(is_probe_only, kind="stable"))
    n_indexed = np.count_nonzero(~is_probe_only)
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    index = InvertedIndex(
        Hashes(sets.keys[: sets.offsets[n_indexed]], sets.offsets[: n_indexed + 1])
    )

    class_sizes = tile["copies"].to_numpy()
    parents = tile["node"].to_numpy().copy()
    match_counts = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(tile["searches"].to_numpy()):
        # An indexed set probes only the sets before it, so each pair is counted once.
        query, sizes = sets.of(row), index.sizes[:row]
        min_overlaps = -(
            (sizes + len(query)) * -least.numerator // sum(least.as_integer_ratio())
        )
        matches = index.search(query, min_overlaps)
        match_counts[row] += class_sizes[matches].sum()
        match_counts[matches] += class_sizes[row]
        roots = np.append(parents[matches], parents[row])
        if roots.min() < roots.max():
            parents[np.isin(parents, roots)] = roots.min()
    result = {
        "set_id": tile["set_id"],
        "node": tile["node"],
        "parent": parents,
        "links": match_counts,
    }
    return pa.table(result).filter(match_counts > 0)
