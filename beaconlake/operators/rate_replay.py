"""Executor-side steps of the rate limiter: packing requests and replaying them.

A block is a row that stores consecutive requests for one address and minute as binary arrays,
which are cheap to shuffle and search.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from beaconlake.functions.times import MICROS_PER_MINUTE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_COLUMNS = ("address", "_stretch", "_minute", "_at", "access_id", "rate_limit")
BLOCK_SCHEMA = (
    "address string, _stretch bigint, _minute bigint, _at bigint, access_id bigint,"
    " size bigint, offsets binary, ids binary, limits binary"
)
ADMISSIONS_SCHEMA = "address string, _stretch bigint, _minute bigint, _ids array<bigint>, _times array<bigint>"

_ARROW_ADMISSIONS = pa.schema(
    {
        "address": pa.string(),
        "_stretch": pa.int64(),
        "_minute": pa.int64(),
        "_ids": pa.list_(pa.int64()),
        "_times": pa.list_(pa.int64()),
    }
)
_ARRAY_TYPES = {"offsets": "<i4", "ids": "<i8", "limits": "<i4"}
_MINUTES_PER_BATCH = 1000


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted requests into blocks keyed by their first request. Blocks never span batches."""
    for batch in batches:
        addresses = (
            batch["address"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        minutes = batch["_minute"].to_numpy()
        boundaries = np.flatnonzero(np.diff(addresses) | np.diff(minutes)) + 1
        starts = np.r_[0, boundaries]
        arrays = {
            "offsets": batch["_at"].to_numpy() - minutes,
            "ids": batch["access_id"].to_numpy(),
            "limits": batch["rate_limit"].to_numpy(),
        }
        blocks = batch.drop_columns("rate_limit").take(starts)
        blocks = blocks.append_column(
            "size", pa.array(np.diff(starts, append=len(batch)))
        )
        for name, values in arrays.items():
            parts = np.split(values.astype(_ARRAY_TYPES[name]), boundaries)
            blocks = blocks.append_column(
                name, pa.array([part.tobytes() for part in parts])
            )
        yield blocks


def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay the sorted blocks of complete segments, producing one admissions row per minute.

    Each block must also have a ``history``: the admission times that initialize its segment.
    """
    blocks = (block for batch in batches for block in batch.to_pylist())
    admissions = (
        {"address": address, "_stretch": segment_id, **row}
        for (address, segment_id), group in groupby(
            blocks, key=itemgetter("address", "_stretch")
        )
        for row in replay_segment(group)
    )
    while rows := list(islice(admissions, _MINUTES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _ARROW_ADMISSIONS)


def replay_segment(blocks: Iterable[dict]) -> Iterator[dict]:
    """Yield each minute's admitted ids and the admission times that count toward its quota."""
    blocks = iter(blocks)
    first_block = next(blocks)
    history = deque(first_block["history"] or ())
    for minute, group in groupby(
        chain([first_block], blocks), key=itemgetter("_minute")
    ):
        prior_ts = [ts for ts in history if ts >= minute - MICROS_PER_MINUTE]
        admitted = dict(
            chain.from_iterable(
                _iter_admitted_requests(block, history) for block in group
            )
        )
        yield {
            "_minute": minute,
            "_ids": list(admitted),
            "_times": [*prior_ts, *admitted.values()],
        }


def _iter_admitted_requests(
    block: dict, history: deque[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, timestamp)`` for a block's admitted requests, updating ``history`` in place."""
    offsets, ids, limits = (
        np.frombuffer(block[key], dtype) for key, dtype in _ARRAY_TYPES.items()
    )
    minute, index = block["_minute"], 0
    while index < len(offsets):
        ts = minute + int(offsets[index])
        while history and history[0] < ts - MICROS_PER_MINUTE:
            history.popleft()
        if len(history) < limits[index]:
            history.append(ts)
            yield int(ids[index]), ts
            index += 1
        else:
            # Until the oldest admission expires, only requests with a higher limit can be admitted.
            expiry_offset = np.int32(history[0] + MICROS_PER_MINUTE - minute)
            expiry_index = offsets.searchsorted(expiry_offset, side="right")
            admissible = np.flatnonzero(limits[index:expiry_index] > len(history))
            index = index + admissible[0] if admissible.size else expiry_index
