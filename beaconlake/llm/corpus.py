"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beaconlake.llm.arrays import rebatch
from beaconlake.session import configure

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2 * 1024 * 1024

# The JVM holds several off-heap copies of each batch while sending it to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_ROWS_PER_RESULT = 1000

# Each task buffers a full input row group, a full output row group and a batch of decoded rows.
# Spark's defaults (128 MB and 4,096 rows) suit small rows rather than full documents.
_PARQUET_BUFFERS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet file or directory path for ``documents``, ``labels`` or ``pages``."""
    return f"{data_dir}/{table}.parquet"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return configure(spark).read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return configure_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless already configured, and return ``df``."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def get_parquet_buffer_settings(spark: SparkSession) -> dict[str, str]:
    """Return low-memory Parquet read and write settings, excluding any already configured."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return {
        name: value
        for name, value in _PARQUET_BUFFERS.items()
        if spark.conf.get(name, None) is None and hadoop_conf.get(name) is None
    }


def configure_parquet_buffers(df: DataFrame) -> DataFrame:
    """Apply :func:`get_parquet_buffer_settings` to the session and return ``df``."""
    for name, value in get_parquet_buffer_settings(df.sparkSession).items():
        df.sparkSession.conf.set(name, value)
    return df


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema, for tasks that build their own batches."""
    return to_arrow_schema(StructType.fromDDL(schema))


def columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], list],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``compute`` receives the non-null strings or bytes of ``input_col`` in chunks of about
    ``slice_bytes`` and returns the values of each new column. No other column leaves the JVM.
    """
    output_schema = arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in rebatch(batches, slice_bytes):
            result = pa.record_batch(
                compute(chunk), schema=output_schema
            ).to_struct_array()
            for start in range(0, len(result), _ROWS_PER_RESULT):
                yield result[start : start + _ROWS_PER_RESULT]
            del chunk, result

    result_struct = arrow_udf(compute_batches, schema)(input_col)
    # Wrapping the UDF in a generator stops the optimizer from duplicating it in downstream filters.
    output_cols = inline(array(result_struct))
    return configure_arrow_batch_size(df).select(
        *columns_except(df, output_schema.names), output_cols
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``keys``.

    A prefilter keeps about twice that many rows, so the final sort stays small regardless of the
    number of partitions.
    """
    unit_hash = xxhash64(*keys) / 2.0**64 + 0.5
    return (
        df.where(unit_hash <= 2 * max_rows / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(max_rows)
    )
