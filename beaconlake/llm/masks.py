"""Bitmask semi joins and anti joins that filter documents by id without shuffling their text.

An id list covering a third of the corpus quickly becomes too large to broadcast, and joining on it
would then shuffle every text. Bitmasks take one bit per document regardless of how many are
selected, so they can be broadcast for tens of millions of consecutive ids. Larger masks fall back
to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, getbit, lit, pmod, shiftright

from beaconlake.operators.joins import broadcast_if_small

_BIT_INDEX_WIDTH = 6


def listed_in(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose ``keys`` appear in ``listed`` (semi join), preserving all columns.

    The last key must be an integer. Null keys never match, and duplicates in ``listed`` count once.
    """
    return _join_masks(rows, listed, keys, "left_semi")


def not_listed_in(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` that :func:`listed_in` excludes (anti join)."""
    return _join_masks(rows, listed, keys, "left_anti")


def _join_masks(
    rows: DataFrame, listed: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    mask_keys, bit_index = _mask_keys_and_bit_index(listed, keys)
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    key_names = [f"key_{i}" for i in range(len(keys))]
    masks = broadcast_if_small(
        listed.groupBy(*mask_keys).agg(bit_or(bit)).toDF(*key_names, "mask")
    )

    mask_keys, bit_index = _mask_keys_and_bit_index(rows, keys)
    join_conditions = [key == masks[name] for key, name in zip(mask_keys, key_names)]
    return rows.join(
        masks, [*join_conditions, getbit(masks["mask"], bit_index) == 1], how
    )


def _mask_keys_and_bit_index(
    rows: DataFrame, keys: tuple[str, ...]
) -> tuple[list[Column], Column]:
    *leading_keys, id_col = (rows[key] for key in keys)
    id_col = id_col.cast("long")
    return [*leading_keys, shiftright(id_col, _BIT_INDEX_WIDTH)], pmod(
        id_col, 2**_BIT_INDEX_WIDTH
    ).cast("int")
