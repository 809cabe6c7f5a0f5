"""Token id storage with one zstandard frame per document and a shared trained dictionary.

Per-document frames allow any document to be fetched with one small range read. The shared
dictionary improves compression of documents that are too short to compress well on their own.
A store is a folder containing:

``store.json``
    The id dtype, the base64-encoded dictionary and its SHA-256. Written last.
``shards/*.zst``
    A skippable frame with the dictionary's SHA-256, then one frame per document in id order. Each
    frame holds little-endian ids (16-bit if the vocabulary fits, otherwise 32-bit) and a checksum.
``index/``
    Parquet with ``doc_id``, ``start``, ``n_tokens``, and the frame's ``shard``, ``offset`` and
    ``size``. Only shards referenced by the index belong to the store, so task retries are safe.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length

from beaconlake.llm import shared_files
from beaconlake.llm.arrays import rebatch
from beaconlake.llm.corpus import bounded_sample, select_id_and_text
from beaconlake.llm.tokenizing import BATCH_BYTES, ID_TYPE, LibraryEncoder
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.sizing import shuffle_partitions
from beaconlake.sources import files

DICTIONARY_BYTES = 112 * 1024
DICTIONARY_DOCUMENTS = 2000
SHORT_DOCUMENT_BYTES = 8 * 1024
COMPRESSION_LEVEL = 3

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, size long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, token_ids binary"


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_sample_size: int = DICTIONARY_DOCUMENTS,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write a new store to ``folder``.

    The dictionary is trained on at most ``dictionary_sample_size`` short documents and only affects
    the store's size. Each row is one document; duplicates are kept. Rows are sorted by id (nulls
    first), with ties broken by text. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds a token store")
    encoder = LibraryEncoder(spark, tokenizer_path)
    id_type = "<u2" if max(end_id, encoder.largest_id) < 2**16 else "<u4"
    serialize = partial(_encode_and_serialize, encoder, end_id, id_type)

    short_texts = texts.filter(octet_length("text") <= SHORT_DOCUMENT_BYTES)
    sample = bounded_sample(short_texts, dictionary_sample_size, "doc_id", "text")
    sample_token_ids = serialize(sample.toArrow()["text"].combine_chunks())
    dictionary = _train_dictionary([ids.tobytes() for ids in sample_token_ids])

    # Shuffle and sort before tokenizing, since text is smaller than its token ids.
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_shard = partial(_write_shard, folder, serialize, dictionary)
    index = files.materialize(sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA))
    _with_global_starts(index).write.parquet(f"{folder}/index")
    metadata = {
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "dictionary": base64.b64encode(dictionary).decode(),
    }
    files.create_text(spark, f"{folder}/store.json", json.dumps(metadata, indent=1))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the ``doc_id``, ``start`` (global token offset) and ``token_ids`` of stored documents.

    ``where`` filters the index, so only matching frames are read. Raises an error if a frame is
    corrupt or the dictionary does not match the hash in the metadata or a shard header.
    """
    folder = files.qualify_path(spark, folder)
    metadata = json.loads(files.read_text(spark, f"{folder}/store.json"))
    dictionary = base64.b64decode(metadata["dictionary"])
    if hashlib.sha256(dictionary).hexdigest() != metadata["dictionary_sha256"]:
        raise ValueError(f"the dictionary of {folder} does not match its hash")
    # Repartition for parallelism: the index is much smaller than the shards and has too few splits.
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .filter(where)
        .repartitionByRange(shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
        .withColumn("file", concat(lit(f"{folder}/shards/"), "shard"))
        .mapInArrow(
            partial(_read_frames, dictionary, metadata["id_type"]), _DOCUMENT_SCHEMA
        )
    )


def _encode_and_serialize(
    encoder: LibraryEncoder, end_id: int, id_type: str, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each text's token ids in storage format. Encoding runs in the task that writes them."""
    for ids in encoder(texts):
        yield np.append(np.frombuffer(ids.as_buffer(), ID_TYPE), end_id).astype(id_type)


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary, falling back to a raw-content one if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _write_shard(
    folder: str,
    serialize: Callable,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shard and yield its index entries, with a shard-relative ``start``."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    with shared_files.open_output(f"{folder}/shards/{shard}") as file:
        start, offset = 0, file.write(_shard_header(dictionary))
        for batch in rebatch(chain([first_batch], batches), BATCH_BYTES):
            entries = []
            for ids in serialize(batch["text"]):
                size = file.write(compressor.compress(ids.tobytes()))
                entries.append((start, len(ids), shard, offset, size))
                start, offset = start + len(ids), offset + size
            column_names = ["doc_id", "start", "n_tokens", "shard", "offset", "size"]
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, zip(*entries))], column_names
            )


def _with_global_starts(index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The window only processes one row per shard."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    offsets = broadcast_if_small(
        totals.select("shard", preceding_tokens.alias("earlier"))
    )
    rebased = index.join(offsets, "shard").withColumn(
        "start", col("start") + col("earlier")
    )
    return rebased.select(*index.columns)


def _read_frames(
    dictionary: bytes, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    expected_header = _shard_header(dictionary)
    for index_batch in batches:
        for uri in index_batch["file"].unique().to_pylist():
            with shared_files.open_input(uri) as file:
                if file.read(len(expected_header)) != expected_header:
                    raise ValueError(f"{uri} was written with another dictionary")
        for entries in shared_files.portions(index_batch):
            ids = [
                np.frombuffer(decompressor.decompress(frame), id_type)
                .astype(ID_TYPE)
                .tobytes()
                for frame in shared_files.read_ranges(entries)
            ]
            yield entries.select(["doc_id", "start"]).append_column(
                "token_ids", pa.array(ids)
            )
