"""Streaming exact deduplication of Parquet files, with on-disk state that never expires.

For each digest, the RocksDB state store holds the id and locator (file and row index) of the
first-seen document. Texts are not stored, which keeps entries small. The state is an aggregate, so
partial aggregation reduces each task's duplicates to one row before the shuffle.

A later document with a known digest is a candidate duplicate. To rule out hash collisions, both
texts are fetched by locator, reading only the relevant files, and compared in full. Each document's
result is appended to a ledger exactly once. Input files are reread, so they must not be moved or
modified.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from beaconlake.llm.corpus import text_or_empty
from beaconlake.llm.masks import listed_in, not_listed_in
from beaconlake.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    id_range_filter,
)
from beaconlake.operators.sizing import estimated_bytes
from beaconlake.session import temporary_settings
from beaconlake.sources.files import materialize, new_scratch_dir
from beaconlake.sources.lake import Change, Lake, Table
from beaconlake.streaming.sink import build_lake_writer

# ``other_text`` is null unless the text differs from the first-seen text with the same digest.
LEDGER = Table(
    "seen_documents",
    """doc_id long, locator struct<file:string, row:long>, digest string, first_id long,
    is_first boolean, other_text string""",
)

# Each micro-batch rereads earlier files, so the number of parts is fixed to keep total I/O linear.
TABLE_PARTS = 3

_INPUT_SCHEMA = "doc_id long, text string"
_LOCATOR_FIELDS = ("locator.file", "locator.row")
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def sha256(text: Column) -> Column:
    """Return the default digest: SHA-256 of the UTF-8 bytes, as lowercase hex."""
    return sha2(text, 256)


def start_deduplication(
    lake: Lake,
    inbox: str,
    digest_fn: Callable[[Column], Column] = sha256,
    max_batch_bytes: int | None = None,
    **trigger: str,
) -> StreamingQuery:
    """Stream documents from the Parquet file or directory ``inbox`` into the ledger in ``lake``.

    Without a ``trigger``, the query processes the files added since its last run and stops. It uses
    a single micro-batch unless ``max_batch_bytes`` is set, because each batch rereads the files
    containing the originals of its candidate duplicates.
    """
    spark = lake.spark
    parent, slash, name = inbox.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(_INPUT_SCHEMA)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # A streaming source accepts a single file only if the path is a glob pattern.
    texts = _select_with_locator(reader.parquet(f"{parent}{slash}{{{name}}}"))
    incoming = texts.select("doc_id", "locator", digest_fn(col("text")).alias("digest"))

    # In a streaming query this is the batch timestamp, so it is deterministic on replay.
    timestamped = incoming.withColumn("seen_at", current_timestamp())
    first_seen = timestamped.groupBy("digest").agg(
        F.min(struct("seen_at", "doc_id", "locator")).alias("first")
    )
    combined = incoming.unionByName(first_seen, allowMissingColumns=True)
    writer = build_lake_writer(combined, lake, LEDGER.name, partial(_verdicts, lake))
    with temporary_settings(
        spark, _get_state_store_settings(spark, runs_once=not trigger)
    ):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def get_duplicate_groups(lake: Lake) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest, locator`` for each ledger document.

    Texts are compared byte for byte, with null treated as the empty string. Exactly one row per
    group is ``kept``: the one with the largest id. Null ids sort lowest, and ties go to the last
    row. Input columns other than ``doc_id`` and ``text`` are never read.
    """
    ledger = lake.read(LEDGER)
    group_keys = ["digest", "other_text"]
    row_key = struct("doc_id", "locator")
    groups = (
        ledger.groupBy(*group_keys)
        .agg(F.max(row_key).alias("keeper"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    canonical = coalesce("keeper", row_key)
    return join_null_safe(
        ledger, broadcast_if_small(groups), group_keys, "left"
    ).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["locator"] == col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def find_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Return :func:`get_duplicate_groups` for the Parquet table at ``path``, using fresh state.

    Each micro-batch reads whole files, at least one, up to ``1 / TABLE_PARTS`` of the table size.
    Any two consecutive batches exceed that limit, so fewer than ``2 * TABLE_PARTS`` batches run.
    """
    lake = Lake(spark)
    batch_bytes = math.ceil(
        estimated_bytes(spark.read.schema(_INPUT_SCHEMA).parquet(path)) / TABLE_PARTS
    )
    start_deduplication(lake, path, max_batch_bytes=batch_bytes).awaitTermination()
    return get_duplicate_groups(lake)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`get_duplicate_groups` marks as kept, preserving all columns.

    The streaming query locates texts by file, so the input is first staged in shared storage.
    """
    spark = documents.sparkSession
    staging_dir = new_scratch_dir(spark, "documents")
    # Give the other columns placeholder names so that none can shadow Spark's ``_metadata``.
    staging_cols = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    renamed = documents.toDF(*staging_cols)
    renamed.write.parquet(staging_dir)
    duplicates = (
        find_duplicates(spark, staging_dir).filter("NOT kept").select("locator")
    )
    staged = (
        spark.read.schema(renamed.schema)
        .parquet(staging_dir)
        .withColumn("locator", _locator())
    )
    deduplicated = not_listed_in(staged, duplicates, *_LOCATOR_FIELDS)
    return deduplicated.select(*staging_cols).toDF(*documents.columns)


def _get_state_store_settings(spark: SparkSession, runs_once: bool) -> dict[str, str]:
    """Return the state store settings. Session values override the tuning defaults."""
    defaults = {
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
        # Stop each partition's store from preallocating megabytes of disk even when nearly empty.
        f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
        # For one-off runs, release the stores' native memory so that later jobs can use it.
        f"{_STATE_STORE_PREFIX}.unloadOnCommit": str(runs_once).lower(),
    }
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    return settings | {f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER}


def _locator() -> Column:
    # Normalize the URI: streaming and batch reads format an empty host differently.
    file_uri = replace(col("_metadata.file_path"), lit(":///"), lit(":/"))
    return struct(file_uri.alias("file"), col("_metadata.row_index").alias("row"))


def _select_with_locator(scan: DataFrame) -> DataFrame:
    return scan.select(
        "doc_id", _locator().alias("locator"), text_or_empty().alias("text")
    )


def _verdicts(lake: Lake, batch: DataFrame) -> list[Change]:
    """Build ledger rows by joining a micro-batch's documents to their state entries on digest."""
    # Stateful streaming sessions disable AQE, so reload the batch in the main session to let AQE
    # split skewed digests.
    path = new_scratch_dir(lake.spark, "batch")
    batch.write.parquet(path)
    batch = lake.spark.read.schema(batch.schema).parquet(path)

    first_seen = batch.filter(isnotnull("first")).select("digest", "first")
    incoming = materialize(
        batch.filter(isnull("first")).drop("first").join(first_seen, "digest")
    )
    is_first = col("locator") == col("first.locator")
    collisions = broadcast_if_small(_find_hash_collisions(incoming.filter(~is_first)))
    ledger_rows = incoming.join(collisions, "locator", "left").withColumns(
        {"first_id": col("first.doc_id"), "is_first": is_first}
    )
    return [lake.append(LEDGER, ledger_rows, regroup=False)]


def _find_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Return ``locator`` and ``other_text`` for candidates whose text differs from the original."""
    originals = candidates.select("first.doc_id", "first.locator").distinct()
    lookup_keys = materialize(candidates.select("doc_id", "locator").union(originals))
    uris = [uri for (uri,) in lookup_keys.select("locator.file").distinct().collect()]
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    # With few candidates, pushing down the id filter prunes most row groups in these files.
    id_filter = id_range_filter(lookup_keys.dropna(subset="doc_id"), "doc_id") | isnull(
        "doc_id"
    )
    source = _select_with_locator(
        candidates.sparkSession.read.schema(_INPUT_SCHEMA).parquet(*paths)
    ).filter(id_filter)
    texts = materialize(
        listed_in(source, lookup_keys, *_LOCATOR_FIELDS).select("locator", "text")
    )
    return (
        candidates.select("locator", col("first.locator").alias("original"))
        .join(texts.toDF("locator", "other_text"), "locator")
        .join(texts.toDF("original", "text"), "original")
        .filter(col("other_text") != col("text"))
        .select("locator", "other_text")
    )
