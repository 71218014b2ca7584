"""Streaming ingestion of audit messages into a table of flattened events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillmap.sources.audit_log import parse_audit_messages
from rillmap.sources.tables import read_or_empty
from rillmap.streaming.sinks import start_appending

_SCHEMA = """seq BIGINT, event_id STRING, event_time TIMESTAMP, method_name STRING, resource_name STRING,
    principal STRING, environment_id STRING, cluster_id STRING, relevant BOOLEAN"""


def start_audit_events(
    messages: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that appends one event per well-formed message and skips malformed ones."""
    return start_appending(parse_audit_messages(messages), folder, "events", every)


def read_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events written by `start_audit_events`."""
    return read_or_empty(spark, f"{folder}/events", _SCHEMA)
