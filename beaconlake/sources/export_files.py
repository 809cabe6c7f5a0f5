"""Lossless readers and writers for JSON Lines, CSV and Parquet export files."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    length,
    lit,
    replace,
    struct,
    substring,
    substring_index,
    to_json,
)

from beaconlake.sources import files
from beaconlake.sources.formats import read_options, write_options
from beaconlake.sources.lake import empty_dataframe

PAYLOAD_COLUMN = "raw_event_data"

# Spark's text writer always uses the .txt extension. The CSV writer allows .json, and writes each
# line verbatim as long as its delimiter, quote and escape characters never occur in JSON text.
_RAW_LINE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
}


def write_records(
    df: DataFrame, root: str, file_format: str, partition_cols: Sequence[str] = ()
) -> None:
    """Append ``df`` to the dataset under ``root``.

    In JSON output the payload is nested JSON, not a quoted string. It is spliced into the line
    without parsing, so values are preserved and there is no limit on nesting depth.
    """
    options = write_options(file_format)
    if file_format == "json":
        fields = [name for name in df.columns if name not in partition_cols]
        df = df.select(_to_json_line(fields).alias("line"), *partition_cols)
        file_format, options = "csv", _RAW_LINE_OPTIONS
    (
        df.write.format(file_format)
        .options(**options)
        # With the default attempt ID, the commit would include partial output from a killed job.
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        .partitionBy(*partition_cols)
        .mode("append")
        .save(root)
    )


def read_records(
    spark: SparkSession,
    roots: Sequence[str],
    file_format: str,
    columns: Mapping[str, str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Read any records written under ``roots`` using :func:`read_files`."""
    existing_roots = [
        root
        for root in roots
        if files.exists(spark, f"{root}/*=*" if partition_cols else root)
    ]
    return read_files(spark, existing_roots, file_format, columns, partition_cols)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    columns: Mapping[str, str],
    partition_cols: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read ``paths`` with ``columns`` as the schema, adding ``file_path`` and ``file_size``."""
    if not paths:
        return empty_dataframe(
            spark,
            _to_ddl_schema({**columns, "file_path": "string", "file_size": "bigint"}),
        )
    reader = spark.read.options(**(read_options(file_format) | options))
    if file_format == "json":
        partition_fields = {name: columns[name] for name in partition_cols}
        data_fields = {
            name: data_type
            for name, data_type in columns.items()
            if name not in partition_fields
        }
        lines_df = reader.schema(
            _to_ddl_schema({"value": "string", **partition_fields})
        ).text(paths)
        df = lines_df.withColumns(_parse_json_fields(col("value"), data_fields))
    else:
        df = reader.load(paths, file_format, _to_ddl_schema(columns))
    return df.select(*columns, "_metadata.file_path", "_metadata.file_size")


def _to_json_line(fields: list[str]) -> Column:
    """Serialize ``fields`` to a JSON line, substituting the raw payload for a placeholder.

    Quotes inside values are escaped, so the payload key cannot match within a value.
    """
    placeholder_fields = (
        lit(0).alias(name) if name == PAYLOAD_COLUMN else name for name in fields
    )
    line = to_json(struct(*placeholder_fields), write_options("json"))
    space = lit(" ")
    single_line_payload = replace(
        replace(PAYLOAD_COLUMN, lit("\n"), space), lit("\r"), space
    )
    return replace(
        line,
        lit(f"{_json_key_marker(PAYLOAD_COLUMN)}0"),
        concat(lit(_json_key_marker(PAYLOAD_COLUMN)), single_line_payload),
    )


def _parse_json_fields(line: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    """Parse a JSON line into columns, extracting the payload as raw text.

    The payload lies between the first occurrence of its key and the last occurrence of the next
    field's key.
    """
    other_fields = {
        name: data_type for name, data_type in fields.items() if name != PAYLOAD_COLUMN
    }
    prefix = substring_index(line, _json_key_marker(PAYLOAD_COLUMN), 1)
    suffix = lit("}")
    if trailing_fields := list(other_fields)[list(fields).index(PAYLOAD_COLUMN) :]:
        suffix = concat(
            lit(_json_key_marker(trailing_fields[0])),
            substring_index(line, _json_key_marker(trailing_fields[0]), -1),
        )
    payload_offset = length(prefix) + len(_json_key_marker(PAYLOAD_COLUMN))
    payload = substring(
        line, payload_offset + 1, length(line) - payload_offset - length(suffix)
    )
    record = from_json(
        concat(prefix, suffix), _to_ddl_schema(other_fields), read_options("json")
    )
    return {PAYLOAD_COLUMN: payload, **{name: record[name] for name in other_fields}}


def _json_key_marker(name: str) -> str:
    return f',"{name}":'


def _to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
