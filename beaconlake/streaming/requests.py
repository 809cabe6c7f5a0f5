"""Streaming jobs for collection requests.

Duplicate requests can arrive arbitrarily late, so no watermark could bound ``dropDuplicates``
state. These streams deduplicate against lake tables instead, reading only the affected days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, sha2, struct, to_date, to_json
from pyspark.sql.streaming import DataStreamWriter

from beaconlake.jobs.ingest import ingest, filter_new_requests
from beaconlake.operators.attribution import attribute_as_of
from beaconlake.operators.envelopes import deduplicate_requests
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.session import temporary_settings
from beaconlake.sources.lake import Change, Lake
from beaconlake.sources.stored import (
    ATTRIBUTED_REQUESTS,
    SUBMISSION_SIGHTINGS,
    SUBMISSIONS,
)
from beaconlake.streaming.sink import build_lake_writer

Loader = Callable[[], DataFrame]

# Inferring filters from the large parsing expressions would add planning time to every micro-batch.
_FAST_PLANNING_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}


def ingest_stream(
    requests: DataFrame, lake: Lake, registry: Loader
) -> DataStreamWriter:
    """Ingest requests with the batch job's logic, reloading the registry for each micro-batch."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        with temporary_settings(batch_df.sparkSession, _FAST_PLANNING_SETTINGS):
            return ingest(lake, batch_df, registry())

    return build_lake_writer(requests, lake, "ingest", build_changes)


def attribution_stream(
    requests: DataFrame, lake: Lake, registry: Loader, registry_changes: Loader
) -> DataStreamWriter:
    """Attribute requests to clients, reloading the registry and its changes per micro-batch."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        headers = batch_df.select("request_id", "received_at", "host")
        new_requests = filter_new_requests(
            lake, headers, ATTRIBUTED_REQUESTS
        ).distinct()
        attributed_requests = attribute_as_of(
            new_requests, registry(), registry_changes()
        )
        return [lake.append(ATTRIBUTED_REQUESTS, attributed_requests)]

    return build_lake_writer(requests, lake, "attribution", build_changes)


def resend_stream(requests: DataFrame, lake: Lake) -> DataStreamWriter:
    """Deduplicate requests by submission (day, host and body), keeping the earliest.

    Every request is recorded as a narrow row in ``SUBMISSION_SIGHTINGS``. The body is written only
    for a submission's first request, and rewritten only if an earlier request arrives late.
    """
    submission_key = struct(to_date("received_at").alias("day"), "host", "body")

    def build_changes(batch_df: DataFrame) -> list[Change]:
        batch_df = batch_df.withColumn("submission", sha2(to_json(submission_key), 256))
        new_requests = filter_new_requests(lake, batch_df, SUBMISSION_SIGHTINGS)
        occurrences_change = lake.append(
            SUBMISSION_SIGHTINGS, deduplicate_requests(new_requests)
        )
        new_occurrences = lake.staged(occurrences_change).withColumn(
            "is_new", lit(True)
        )
        affected_submissions = broadcast_if_small(
            new_occurrences.select("submission").distinct()
        )
        existing_occurrences = lake.read(
            SUBMISSION_SIGHTINGS, occurrences_change.partitions
        )
        new_earliest_ids = (
            existing_occurrences.join(affected_submissions, "submission", "left_semi")
            .unionByName(new_occurrences, allowMissingColumns=True)
            .groupBy("submission")
            .agg(F.min(struct("received_at", "request_id", "is_new")).alias("earliest"))
            .filter("earliest.is_new")
            .select("earliest.request_id")
        )
        earliest_requests = deduplicate_requests(
            batch_df.join(
                broadcast_if_small(new_earliest_ids), "request_id", "left_semi"
            )
        )
        return [occurrences_change, lake.upsert(SUBMISSIONS, earliest_requests)]

    return build_lake_writer(
        requests.filter(isnotnull("body")), lake, "resends", build_changes
    )


def read_submissions(lake: Lake) -> DataFrame:
    """Return the first request of each submission with its ``resends`` count."""
    occurrences = lake.read(SUBMISSION_SIGHTINGS)
    resend_counts = occurrences.groupBy("submission").agg(
        (count("*") - 1).alias("resends")
    )
    return lake.read(SUBMISSIONS).join(resend_counts, "submission")
