"""Detect platform changes and debounce them into bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from rillmap.functions.text import format_template
from rillmap.operators.relational import with_previous
from rillmap.sources.audit_log import classify_change_method
from rillmap.sources.poll_pages import parse_pages

COOLDOWN = timedelta(seconds=30)

SERIES_KEY = ["environment_id", "kind"]
POLL_KEY = [*SERIES_KEY, "polled_at"]


def hash_pages(pages: DataFrame) -> DataFrame:
    """Hash the change-tracked fields of each entry into a `hashes` array per page, null for failed pages."""
    hashes = expr(
        "transform(entries, e -> xxhash64(to_json(array(cluster_id, e.item_name, e.item_state))))"
    )
    return parse_pages(pages).select(*POLL_KEY, hashes.alias("hashes"))


def compute_poll_fingerprints(hashed_pages: DataFrame) -> DataFrame:
    """Compute `succeeded`, `item_count` and a `fingerprint` of the distinct entries for each poll.

    The fingerprint is the XOR of the distinct hashes. It ignores order and duplicates and supports partial
    aggregation, so the entries of a large poll are never collected into a single task.
    """
    entries = hashed_pages.selectExpr(
        *POLL_KEY, "hashes IS NOT NULL AS good", "explode_outer(hashes) AS hash"
    ).distinct()
    return entries.groupBy(POLL_KEY).agg(
        bool_and("good").alias("succeeded"),
        count("hash").alias("item_count"),
        expr("coalesce(bit_xor(hash), 0) AS fingerprint"),
    )


def detect_fingerprint_changes(polls: DataFrame) -> DataFrame:
    """Return successful polls that differ from the previous successful poll. The first is only a baseline."""
    polls_with_previous = with_previous(
        polls.filter("succeeded"), SERIES_KEY, "polled_at"
    )
    return polls_with_previous.filter(
        "fingerprint != previous.fingerprint OR item_count != previous.item_count"
    ).select(
        *POLL_KEY,
        col("previous.polled_at").alias("previous_polled_at"),
        format_template("poll.{kind}.Changed").alias("method_name"),
        "item_count",
    )


def detect_snapshot_changes(pages: DataFrame) -> DataFrame:
    """Detect change events across a full table of poll pages."""
    return detect_fingerprint_changes(compute_poll_fingerprints(hash_pages(pages)))


def extract_audit_changes(audit_events: DataFrame) -> DataFrame:
    """Return `(environment_id, changed_at, kind)` for audit events that can affect lineage."""
    kind = classify_change_method(col("method_name")).alias("kind")
    return audit_events.filter("relevant").select(
        "environment_id", col("event_time").alias("changed_at"), kind
    )


def debounce(changes: DataFrame, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """Sessionize `(environment_id, changed_at, kind)` rows into bursts separated by gaps longer than `cooldown`.

    Changes in the same cooldown-sized time bucket always belong to the same burst, so they are pre-aggregated.
    Each environment's window partition therefore holds one row per bucket, regardless of change volume.
    """
    cooldown_micros = cooldown // timedelta(microseconds=1)
    if cooldown_micros <= 0:
        raise ValueError("the cooldown must be positive")
    event_micros = unix_micros("changed_at")
    buckets = changes.groupBy(
        "environment_id",
        (event_micros - pmod(event_micros, lit(cooldown_micros))).alias("slot"),
    ).agg(
        F.min(event_micros).alias("first"),
        F.max(event_micros).alias("last"),
        count("*").alias("size"),
        collect_set("kind").alias("kinds"),
    )
    window = Window.partitionBy("environment_id").orderBy("slot")
    is_burst_start = coalesce(
        col("first") - lag("last").over(window) > cooldown_micros, lit(True)
    )
    sessionized = buckets.withColumn("opens_burst", is_burst_start).withColumn(
        "burst_no", count_if("opens_burst").over(window)
    )
    bursts = sessionized.groupBy("environment_id", "burst_no").agg(
        timestamp_micros(F.min("first")).alias("first_event_at"),
        timestamp_micros(F.max("last") + cooldown_micros).alias("triggered_at"),
        F.sum("size").alias("event_count"),
        expr("sort_array(array_distinct(flatten(collect_set(kinds)))) AS kinds"),
    )
    return bursts.drop("burst_no")
