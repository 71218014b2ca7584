"""Hourly throughput from the telemetry stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery

from rillmap.operators.telemetry import (
    COUNTERS,
    RESOURCE_KEY,
    compute_hourly_throughput,
)
from rillmap.sources.tables import read_or_empty
from rillmap.streaming.sinks import append_batch, start_batches


def start_throughput(
    points: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stateless query that appends per-batch totals by resource and hour. Late points are never dropped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(compute_hourly_throughput(batch_df), f"{folder}/hours", batch_id)

    return start_batches(points, process_batch, folder, every)


def read_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the per-batch totals written by `start_throughput` into one row per resource and hour."""
    schema = """cluster_id STRING, resource_type STRING, resource_key STRING, window_start TIMESTAMP,
        received_bytes DOUBLE, sent_bytes DOUBLE, received_records DOUBLE, sent_records DOUBLE, active BOOLEAN"""
    grouped = read_or_empty(spark, f"{folder}/hours", schema).groupBy(
        *RESOURCE_KEY, "window_start"
    )
    return grouped.agg(
        *(F.sum(counter).alias(counter) for counter in COUNTERS),
        bool_or("active").alias("active"),
    )
