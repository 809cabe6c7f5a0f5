"""Window functions for skewed groups that are too large for a single task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one tenant, session or address
can account for much of a table. This module splits such groups into contiguous slices. Windows run
per slice, and one summary row per slice propagates totals and last values to subsequent slices.

Sampling only determines the slice boundaries. Every row is processed and the results are exact. The
sample, boundaries and summaries scale with the number of shuffle partitions, not with data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from beaconlake.operators.joins import join_null_safe
from beaconlake.operators.sizing import shuffle_partitions

SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLES_PER_SLICE = 16

Order = Sequence[Column | str]


def oldest_first() -> Order:
    """Return sort columns that order log rows by ingest time, nulls last, breaking ties by id."""
    return [isnull("created_at"), "created_at", "id"]


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    preceding: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``running`` columns are cumulative sums including the current row, ``overall`` columns are group
    totals, and ``preceding`` columns hold the last non-null value before the current row.

    ``order_by`` must be unique within a group. ``df`` is scanned several times, mostly for just its
    key and sort columns, so materialize it first if it is expensive to compute.
    """
    running = running or {}
    overall = overall or {}
    preceding = preceding or {}
    sliced = with_slice(df, keys, order_by)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = (Window.unboundedPreceding, -1)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    slice_aggs, carry_exprs, output_exprs = [], [], {}
    for name, value in {**running, **overall, **preceding}.items():
        carry_col = f"_carried_{name}"
        if name in preceding:
            slice_agg = max_by(value, when(value.isNotNull(), _sort_key(order_by)))
            carry_expr = last(carry_col, ignorenulls=True).over(
                group_window.rowsBetween(*preceding_frame)
            )
            previous_in_slice = last(value, ignorenulls=True).over(
                slice_window.rowsBetween(*preceding_frame)
            )
            output_exprs[name] = coalesce(previous_in_slice, carry_col)
        else:
            frame = running_frame if name in running else full_frame
            slice_agg = F.sum(value)
            carry_expr = F.sum(carry_col).over(group_window.rowsBetween(*frame)) - col(
                carry_col
            )
            output_exprs[name] = F.sum(value).over(
                slice_window.rowsBetween(*frame)
            ) + zeroifnull(carry_col)
        slice_aggs.append(slice_agg.alias(carry_col))
        carry_exprs.append(carry_expr.alias(carry_col))

    carry_values = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*slice_aggs)
        .select(*keys, "_slice", *carry_exprs)
    )
    joined = join_null_safe(sliced, broadcast(carry_values), [*keys, "_slice"], "left")
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in output_exprs.items())
    )


def with_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_window_columns(df, keys, order_by, running={"position": lit(1)})


def value_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Compute an exact weighted quantile per group, returning ``keys`` and ``quantile``.

    The first column of ``order_by`` is the measured value and the others break ties. Each row
    represents ``weight`` occurrences of its value. ``rank_fn`` maps a group's total weight to the
    1-based target rank; fractional ranks are interpolated linearly.
    """
    ranked = with_window_columns(
        df, keys, order_by, running={"_last_rank": weight}, overall={"_size": weight}
    ).withColumn("_rank", rank_fn(col("_size")))

    def get_value_at(rank: Column) -> Column:
        contains_rank = rank.between(col("_last_rank") - weight + 1, col("_last_rank"))
        return F.max(when(contains_rank, col(order_by[0]).cast("double")))

    low = get_value_at(floor("_rank"))
    high = get_value_at(ceil("_rank"))
    fraction = F.max(col("_rank") - floor("_rank"))
    return ranked.groupBy(*keys).agg((low + fraction * (high - low)).alias("quantile"))


def _sort_key(order_by: Order) -> Column:
    columns = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))


def with_slice(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``_slice``, non-decreasing along ``order_by``, and flag split groups with ``_is_cut``."""
    num_slices = SLICES_PER_SHUFFLE_PARTITION * shuffle_partitions(df.sparkSession)

    # Hash-based sampling keeps the boundaries deterministic across plan branches and retries.
    normalized_hash = xxhash64(*keys, *order_by) / 2.0**64 + 0.5
    sample = df.filter(
        normalized_hash < num_slices * SAMPLES_PER_SLICE / max(df.count(), 1)
    )
    sampled_keys = sort_array(collect_list(_sort_key(order_by)))
    boundary_keys = F.filter(
        sampled_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        sample.groupBy(*keys)
        .agg(boundary_keys.alias("_cuts"))
        .filter(size("_cuts") > 0)
    )
    if keys:
        sliced = join_null_safe(df, broadcast(boundaries), keys, "left")
    else:
        sliced = df.withColumn("_cuts", boundaries.scalar())

    # Unroll the binary search into one projection per step to stay within whole-stage codegen.
    sliced = sliced.withColumns({"_sort_key": _sort_key(order_by), "_slice": lit(0)})
    for bit in reversed(range(num_slices.bit_length())):
        candidate = f"_slice + {1 << bit}"
        step_sql = f"if(get(_cuts, {candidate} - 1) <= _sort_key, {candidate}, _slice)"
        sliced = sliced.withColumn("_slice", expr(step_sql))
    return sliced.select(*df.columns, "_slice", isnotnull("_cuts").alias("_is_cut"))
