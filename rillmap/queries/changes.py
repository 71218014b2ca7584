"""Queries over the audit log and the change poller."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillmap.functions.text import join_with_commas
from rillmap.operators.changes import (
    extract_audit_changes,
    debounce,
    hash_pages,
    compute_poll_fingerprints,
)
from rillmap.queries.common import AS_OF
from rillmap.sources.audit_log import parse_audit_messages
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table, stream_table
from rillmap.sources.poll_pages import flatten_pages
from rillmap.sources.scratch import scratch_folder
from rillmap.streaming.audit_log import read_audit_events, start_audit_events
from rillmap.streaming.change_logs import read_poll_changes, start_poll_changes
from rillmap.streaming.watcher import POLLS, Watcher


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the audit stream into flat events, flagging those that can change lineage."""
    output = scratch_folder(spark, "audit")
    start_audit_events(
        stream_table(spark, folder, "audit_messages"), output
    ).awaitTermination()
    return read_audit_events(spark, output)


def flatten_poll_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the polled pages to one row per page and listed resource."""
    return flatten_pages(read_table(spark, folder, "poll_pages"))


def snapshot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's success status, resource count and resource list fingerprint."""
    return compute_poll_fingerprints(
        hash_pages(read_table(spark, folder, "poll_pages"))
    )


def debounce_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Debounce the full audit log into bursts with their change kinds, to test a cooldown before running a watcher."""
    bursts = debounce(
        extract_audit_changes(
            parse_audit_messages(read_table(spark, folder, "audit_messages"))
        )
    )
    return bursts.withColumn("kinds", join_with_commas("kinds"))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change event for each streamed poll whose resource list differs from the previous snapshot."""
    output = scratch_folder(spark, "polls")
    start_poll_changes(
        stream_table(spark, folder, "poll_pages"), output
    ).awaitTermination()
    return read_poll_changes(spark, output)


def watch_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each burst of audit log changes, with the size of the environment graph rebuilt for it."""
    watcher = Watcher(folder, scratch_folder(spark, "watch"))
    watcher.catch_up(
        stream_table(spark, folder, "audit_messages"), AS_OF, flush=True
    ).raise_errors()
    return watcher.bursts(spark).drop("kinds")


def watch_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each burst of polled changes, with the size of the environment graph rebuilt for it."""
    watcher = Watcher(folder, scratch_folder(spark, "watch"), POLLS)
    watcher.catch_up(
        stream_table(spark, folder, "poll_pages"), AS_OF, flush=True
    ).raise_errors()
    return (
        watcher.bursts(spark)
        .withColumn("kinds", join_with_commas("kinds"))
        .withColumnRenamed("kinds", "changed_kinds")
    )


def watch_lineage_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Run a watcher until the audit log is consumed and return the nodes and edges added or removed per environment."""
    watcher = Watcher(
        folder, scratch_folder(spark, "watch"), base=read_graph(spark, folder)
    )
    messages = stream_table(spark, folder, "audit_messages")
    with watcher.start(
        messages, timedelta(seconds=0.25), clock=lambda: AS_OF, flush=True
    ) as running_watcher:
        running_watcher.wait_until_idle().raise_errors()
    return watcher.updates(spark).drop("refreshed_at")
