"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconlake.session import configure
from beaconlake.sources import files
from beaconlake.sources.formats import FILE_FORMATS, read_options

# Micro-batches are cached during processing, so cap their Parquet input size per core.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024

# Tables whose micro-batches must arrive in event-time order, such as the rate limiter's input.
TIME_ORDERED_TABLES = {"access_log"}

_REQUEST_SCHEMA = """
    request_id bigint, received_at timestamp, host string, content_type string,
    content_length string, user_agent string, x_forwarded_for string, peer_ip string, body string"""

SCHEMAS = {
    "events_log": """
        id bigint, event_id string, event_type string, session_id string, visitor_id string,
        site_id string, event_ts timestamp, url string, path string, user_agent string,
        ip_address string, raw_event_data string, created_at timestamp, processed_at timestamp,
        client_id string, batch_id string, export_status string""",
    "collect_requests": _REQUEST_SCHEMA,
    "consent_requests": _REQUEST_SCHEMA,
    "access_log": """
        access_id bigint, received_at timestamp, http_method string, path string, origin string,
        content_type string, content_length string, x_forwarded_for string, x_real_ip string,
        peer_ip string""",
    "service_logs": "collector string, logged_at timestamp, message string",
    "export_receipts": """
        export_id string, log_id bigint, upload_type string, success boolean,
        uploaded_at timestamp""",
    "subject_requests": """
        ticket_id bigint, kind string, client_id string, visitor_id string,
        requested_at timestamp""",
    "load_steps": """
        step_id bigint, run_id bigint, test_kind string, target_eps int, started_at timestamp,
        duration_seconds double, cpu_percent double, memory_percent double""",
    "load_requests": """
        step_id bigint, worker int, sent_at timestamp, batch_size int, response_ms double,
        http_status int""",
    "monitor_snapshots": """
        snapshot_id bigint, monitor_id bigint, taken_at timestamp,
        api_health struct<status:string, response_time_ms:double>, total_events bigint,
        containers array<struct<name:string, cpu_percent:string, memory_usage:string>>""",
    "domain_registry": "domain string, http_status int, client_id string",
    "registry_changes": """
        change_id bigint, domain string, changed_at timestamp, removed boolean, http_status int,
        client_id string""",
    "tenant_configs": """
        client_id string, privacy_level string,
        ip_collection struct<enabled:boolean, hash_required:boolean, salt:string>,
        consent struct<required:boolean, default_behavior:string>, export_format string,
        export_schedule string, client_bucket string, backup_bucket string""",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.<format>`` with the table's declared schema.

    Supports Parquet, JSON Lines and CSV. CSV files need a header and columns in schema order.
    """
    for file_format in FILE_FORMATS:
        path = f"{data_dir}/{table}.{file_format}"
        if files.exists(spark, path):
            reader = configure(spark).read.options(**read_options(file_format))
            return reader.load(path, file_format, SCHEMAS[table])
    raise FileNotFoundError(f"{data_dir} has no table {table} in any of {FILE_FORMATS}")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_input_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the rows of ``table`` from the files that arrive in ``inbox``.

    ``options`` are passed to Spark's file source. By default, ``maxBytesPerTrigger`` limits the
    micro-batch size. That limit selects files by modification time rather than event time, so
    tables in ``TIME_ORDERED_TABLES`` read all new files in a single micro-batch instead.
    """
    if "maxFilesPerTrigger" not in options and table not in TIME_ORDERED_TABLES:
        options.setdefault("maxBytesPerTrigger", str(get_max_batch_bytes(spark)))
    reader = configure(spark).readStream.options(
        **(read_options(file_format) | options)
    )
    return reader.load(inbox, file_format, SCHEMAS[table])
