"""A distributed count-min sketch over an entire corpus.

The corpus is hash-partitioned into blocks of bounded size. Each block builds a sparse sketch of its
keys and shards it by key. One task per shard merges the block sketches and returns the estimates
for each block's keys. The number of shards scales with the corpus, so accuracy is independent of
corpus size, and nothing is broadcast or collected. Counts are pre-aggregated within each block, so
a hot key does not skew its shard.

See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from beaconlake.llm.arrays import run_start_mask, from_raw_bytes, to_raw_bytes
from beaconlake.llm.corpus import arrow_schema, select_id_and_text
from beaconlake.llm.shingles import mix64

BLOCK_BYTES = 8 * 1024 * 1024
KEYS_PER_SHARD = 1_500_000
# With these dimensions, about 1 in 2,000 unique keys is falsely reported as a duplicate.
DEPTH, COUNTERS_PER_KEY = 4, 6

_ROW_OVERHEAD_BYTES = 64
_MAX_COUNT = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Block:
    """The documents in one block, sorted by id and then text so every pass sees the same order."""

    number: int
    ids: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        """Build a sorted block from an Arrow table."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = rows["doc_id"].combine_chunks()
        texts = rows["text"].combine_chunks()
        return cls(rows["block"][0].as_py(), ids, texts)


class BlockedCorpus:
    """Documents hash-partitioned into blocks. All passes in a query reuse one text shuffle."""

    def __init__(self, documents: DataFrame):
        texts = select_id_and_text(documents)
        total_bytes = F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        self._bytes = texts.agg(total_bytes).first()[0] or 0
        self._cores = documents.sparkSession.sparkContext.defaultParallelism
        block_id = pmod(xxhash64("doc_id", "text"), lit(self._parts(BLOCK_BYTES))).cast(
            "int"
        )
        self._rows = texts.withColumn("block", block_id)

    def with_counts(
        self,
        extract_keys: Callable[[Block], Any],
        process_block: Callable[[Block, Any, np.ndarray], list],
        schema: str,
        bytes_per_key: int,
    ) -> DataFrame:
        """Estimate corpus-wide key counts in one pass, then process each block with those counts.

        ``extract_keys`` returns an object whose ``keys`` are the 64-bit hashes to count, about one
        per ``bytes_per_key`` of text. ``process_block`` receives the block, that object and an
        estimate for each key, and returns the columns of ``schema``. Equal keys get equal
        estimates. Estimates saturate at 65,535 and otherwise never undercount.
        """
        n_shards = self._parts(KEYS_PER_SHARD * bytes_per_key)

        def sketch_block(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            return _build_sparse_sketch(
                block.number, _keys_to_cells(extract_keys(block).keys, n_shards)
            )

        def apply_estimates(block: Block, estimates: pa.Table) -> list:
            extracted = extract_keys(block)
            packed_counts, _ = to_raw_bytes(
                estimates.sort_by("shard")["counts"].combine_chunks()
            )
            _, cell_indices = np.unique(
                _keys_to_cells(extracted.keys, n_shards), return_inverse=True
            )
            return process_block(
                block, extracted, packed_counts.view(np.uint16)[cell_indices]
            )

        estimates = (
            self._blocks()
            .applyInArrow(
                sketch_block, "shard int, block int, tags binary, counts binary"
            )
            .groupBy("shard")
            .applyInArrow(_merge_shard, "shard int, block int, counts binary")
        )
        return self.with_notes(estimates, apply_estimates, schema)

    def with_notes(
        self,
        side_input: DataFrame,
        process_block: Callable[[Block, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``side_input`` by ``block`` and apply ``process_block``."""
        output_schema = arrow_schema(schema)

        def process_cogroup(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return pa.table(
                process_block(Block.of(rows), side_rows), schema=output_schema
            )

        return (
            self._blocks()
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def _blocks(self) -> GroupedData:
        return self._rows.toDF(*self._rows.columns).groupBy("block")

    def _parts(self, bytes_per_partition: int) -> int:
        return max(self._cores, -(-self._bytes // bytes_per_partition))


def _keys_to_cells(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Encode each key as its shard (high 32 bits) and a tag selecting its counters (low 32)."""
    return (keys >> 32) * np.uint64(n_shards) >> 32 << 32 | keys & 0xFFFFFFFF


def _build_sparse_sketch(block_id: int, cells: np.ndarray) -> pa.Table:
    cells, counts = np.unique(cells, return_counts=True)
    shard_ids = (cells >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(shard_starts, len(cells))
    return pa.table(
        {
            "shard": shard_ids[shard_starts],
            "block": np.full(len(shard_starts), block_id, np.int32),
            "tags": from_raw_bytes(cells.astype(np.uint32), 4 * offsets, pa.binary()),
            "counts": _pack_counts(counts, offsets),
        }
    )


def _merge_shard(sketches: pa.Table) -> pa.Table:
    tags, offsets = to_raw_bytes(sketches["tags"].combine_chunks())
    counts, _ = to_raw_bytes(sketches["counts"].combine_chunks())
    tags = tags.view(np.uint32)
    counts = counts.view(np.uint16).astype(np.float32)
    width = COUNTERS_PER_KEY * len(tags)
    estimates = np.full(len(tags), np.inf, np.float32)
    for row in range(DEPTH):
        columns = (
            (mix64(tags + np.uint64(row << 32)) >> 32) * np.uint64(width) >> 32
        ).view(np.int64)
        # float32 counters are exact far beyond _MAX_COUNT and, unlike integers, never wrap around.
        counters = np.zeros(width, np.float32)
        np.add.at(counters, columns, counts)
        np.minimum(estimates, counters[columns], out=estimates)
    packed_estimates = _pack_counts(estimates, offsets // 4)
    return sketches.select(["shard", "block"]).append_column("counts", packed_estimates)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    saturated = np.minimum(counts, _MAX_COUNT).astype(np.uint16)
    return from_raw_bytes(saturated, 2 * offsets, pa.binary())
