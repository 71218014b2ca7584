"""Streaming jobs for OpenLineage messages: event log ingestion with a quarantine table, and run state tracking."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rillmap.sources.run_events import (
    EVENT_LOG_SCHEMA,
    filter_accepted,
    validate_messages,
    filter_rejected,
    parse_valid_events,
)
from rillmap.sources.tables import read_or_empty
from rillmap.sources.versions import Table, Version
from rillmap.streaming.sinks import append_batch, start_batches, start_versions

logger = logging.getLogger(__name__)

_RUNS = Table(
    "runs",
    """run_id STRING, first_event_at TIMESTAMP, event_count BIGINT,
    latest STRUCT<event_time TIMESTAMP, seq BIGINT, event_type STRING, job_namespace STRING, job_name STRING>""",
    keys=["run_id"],
    totals=[
        "min(first_event_at) AS first_event_at",
        "sum(event_count) AS event_count",
        "max(latest) AS latest",
    ],
)


def start_ingest(
    messages: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that appends valid events, with all facets, to the event log and quarantines invalid messages."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            accepted_count = append_batch(
                filter_accepted(batch_df), f"{folder}/log", batch_id
            )
            rejected_count = append_batch(
                filter_rejected(batch_df), f"{folder}/quarantine", batch_id
            )
        finally:
            batch_df.unpersist()
        logger.info(
            "batch %d: %d events stored, %d messages quarantined",
            batch_id,
            accepted_count,
            rejected_count,
        )

    return start_batches(validate_messages(messages), process_batch, folder, every)


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events accepted by `start_ingest`, in the schema expected by the event log operators."""
    return read_or_empty(spark, f"{folder}/log", EVENT_LOG_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages rejected by `start_ingest`."""
    schema = "seq BIGINT, received_at TIMESTAMP, payload STRING, reject_reason STRING"
    return read_or_empty(spark, f"{folder}/quarantine", schema).drop("batch_id")


def start_run_history(
    messages: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per run ID, taking its state from the latest event by event time.

    Each batch writes partial aggregates without reading stored runs; these are merged on read. Runs never expire.
    """

    def process_batch(version: Version, batch_df: DataFrame) -> None:
        runs_df = batch_df.groupBy("run_id").agg(
            expr("min(event_time) AS first_event_at"),
            expr("count(*) AS event_count"),
            expr(
                "max(struct(event_time, seq, event_type, job_namespace, job_name)) AS latest"
            ),
        )
        version.add(_RUNS, runs_df)

    events_df = parse_valid_events(messages).drop(
        "inputs", "outputs", "run_facets", "job_facets"
    )
    return start_versions(events_df, process_batch, folder, every)


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of each run tracked by `start_run_history`."""
    return (
        Version(spark, folder)
        .read(_RUNS)
        .selectExpr(
            "run_id",
            "latest.event_type AS run_state",
            "latest.job_namespace",
            "latest.job_name",
            "first_event_at",
            "latest.event_time AS last_event_at",
            "event_count",
        )
    )
