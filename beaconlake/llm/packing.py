"""Pack documents into as few fixed-size training sequences as possible, splitting only long ones.

Spark computes a histogram of piece lengths, with at most ``capacity`` rows, which is the only data
passed to the linear program (``configuration_lp``). The resulting plan becomes a table of slots.
Pieces of each length are numbered across the cluster and joined to the slots for that length.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from beaconlake.llm.configuration_lp import Configuration, plan_sequences
from beaconlake.llm.corpus import arrow_schema, columns_except, select_id_and_text
from beaconlake.llm.tokenizing import ID_TYPE, token_count, with_token_ids
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.ordering import with_position
from beaconlake.sources.files import materialize

CAPACITY = 1024

_SLOT_SCHEMA = """length long, stride long, stretch long,
    first_position long, last_position long, first_sequence long, offset long"""


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``. Every document ends with ``eos_token_id``,
    so an empty one yields a one-token piece. Only a document's first piece can be shorter than
    ``capacity``. Each input row is treated as a document, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    tokenized = with_token_ids(
        select_id_and_text(documents), tokenizer_path, eos_token_id
    )
    last_token_index = token_count("token_ids") - 1
    piece_indices = sequence(lit(0), floor(last_token_index / capacity).cast("int"))
    end = last_token_index % capacity + 1 + col("piece").cast("long") * capacity
    start = greatest(end - capacity, lit(0))
    ids = substring(
        "token_ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
    )
    return tokenized.select(
        "doc_id", "token_ids", explode_outer(piece_indices).alias("piece")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("token_ids"),
    )


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Pieces of equal
    length are assigned in id order. Existing ``sequence_id`` and ``offset`` columns are replaced;
    other columns pass through.
    """
    materialized = materialize(
        pieces.select(
            "length",
            "doc_id",
            "piece",
            monotonically_increasing_id().alias("tie_break"),
            struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = _build_slots(pieces.sparkSession, plan_sequences(histogram, capacity))
    numbered_pieces = with_position(
        materialized, ["length"], ["doc_id", "piece", "tie_break"]
    )
    return (
        _join_candidate_slots(numbered_pieces, slots)
        .filter("position BETWEEN first_position AND last_position")
        .selectExpr(
            "row.*",
            "first_sequence + position - first_position AS sequence_id",
            "offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``.

    The capacity bounds the number of pieces collected per sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _join_candidate_slots(numbered_pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each piece to the slots in its position bucket (``stretch``), at most two on average."""
    strides = slots.select("length", "stride").distinct()
    return (
        numbered_pieces.join(broadcast_if_small(strides), "length")
        .withColumn("stretch", expr("(position - 1) div stride"))
        .join(broadcast_if_small(slots.drop("stride")), ["length", "stretch"])
    )


def _build_slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Map each slot in a configuration to the range of piece positions that fills its copies.

    A short, frequent length has thousands of slots. To limit join fan-out, its positions are split
    into about as many buckets (``stretch``) of ``stride`` positions each, and a slot gets one row
    for every bucket it overlaps.
    """
    n_slots, n_pieces = Counter(), Counter()
    for lengths, copies in plan.items():
        for length in lengths:
            n_slots[length] += 1
            n_pieces[length] += copies

    slots, n_assigned, first_sequence = [], Counter(), 0
    for lengths, copies in sorted(plan.items()):
        offset = 0
        for length in lengths:
            start, stride = n_assigned[length], n_pieces[length] // n_slots[length]
            slots += [
                (
                    length,
                    stride,
                    bucket,
                    start + 1,
                    start + copies,
                    first_sequence,
                    offset,
                )
                for bucket in range(start // stride, (start + copies - 1) // stride + 1)
            ]
            n_assigned[length] += copies
            offset += length
        first_sequence += copies
    schema = arrow_schema(_SLOT_SCHEMA)
    rows = [dict(zip(schema.names, slot)) for slot in slots]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
