"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright

from beaconlake.operators.sizing import estimated_bytes
from beaconlake.sources.files import materialize

# Measured as compressed Parquet; the in-memory size is several times larger.
MAX_BROADCAST_BYTES = 10 * 1024 * 1024

_MAX_RANGES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the smaller side of a join only if it is known to fit the broadcast threshold.

    Spark's size estimate is a loose upper bound after filters, joins and aggregates, so a DataFrame
    that appears too large is materialized and measured. If it is still too large, the join shuffles
    two plain inputs, the plan shape that lets adaptive query execution split skewed partitions.
    """
    if not fits_broadcast(df):
        df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the join keys from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that covers all values of ``column`` in ``df`` with a few tight ranges.

    The predicate enables data skipping when scanning a large table. Unlike a single range, it stays
    selective when a few late-arriving ids are far from the rest.
    """
    id_col = col(column)
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(id_col, ((max_id - min_id) // _MAX_RANGES).bit_length())
    ranges = df.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    return reduce(or_, (id_col.between(low, high) for _, low, high in ranges))
