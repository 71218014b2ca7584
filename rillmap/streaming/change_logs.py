"""Change and burst tables that stay correct under late-arriving data.

A late page can invalidate a change, and a late change can merge two bursts. An append-only session window cannot
retract such results, so each micro-batch recomputes only the series or environments it has records for, starting from
the earliest of those records (`since`).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rillmap.operators.changes import (
    POLL_KEY,
    SERIES_KEY,
    extract_audit_changes,
    debounce,
    detect_fingerprint_changes,
    hash_pages,
    compute_poll_fingerprints,
)
from rillmap.operators.relational import (
    aggregate,
    distinct_keys,
    get_latest_by_key,
    union_all,
)
from rillmap.session import run_concurrently
from rillmap.sources.audit_log import parse_audit_messages
from rillmap.sources.scratch import materialize, materialize_with_metrics
from rillmap.sources.versions import Table, Version
from rillmap.streaming.sinks import start_versions

_POLL_DDL = "environment_id STRING, kind STRING, polled_at TIMESTAMP"
_PAGES = Table("pages", f"{_POLL_DDL}, hashes ARRAY<BIGINT>")
_POLLS = Table(
    "polls",
    f"{_POLL_DDL}, succeeded BOOLEAN, item_count BIGINT, fingerprint BIGINT",
    POLL_KEY,
)
_LAST_GOOD_POLLS = Table("last_good_polls", _POLLS.schema, SERIES_KEY)

POLL_CHANGES = Table(
    "changes",
    f"{_POLL_DDL}, previous_polled_at TIMESTAMP, method_name STRING, item_count BIGINT",
    POLL_KEY,
)
AUDITED_CHANGES = Table(
    "changes", "environment_id STRING, changed_at TIMESTAMP, kind STRING"
)

BURST_SCHEMA = """environment_id STRING, first_event_at TIMESTAMP, triggered_at TIMESTAMP, event_count BIGINT,
    kinds ARRAY<STRING>"""
# `revised_in` is the number of the version that last wrote the burst.
BURSTS = Table(
    "bursts", f"{BURST_SCHEMA}, revised_in BIGINT", ["environment_id", "triggered_at"]
)


def materialize_with_min_time(df: DataFrame, time_col: str) -> tuple[DataFrame, Column]:
    """Materialize `df` and return it with its minimum `time_col` as a literal for data skipping (null if empty)."""
    df, metrics = materialize_with_metrics(df, earliest=F.min(unix_micros(time_col)))
    return df, timestamp_micros(lit(metrics["earliest"]).cast("bigint"))


def start_poll_changes(
    pages: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains poll fingerprints and the changes between polls from a stream of pages."""
    return start_versions(pages, absorb_pages, folder, every)


def read_poll_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per poll whose content differs from the previous successful poll."""
    return Version(spark, folder).read(POLL_CHANGES)


def absorb_pages(version: Version, pages: DataFrame) -> DataFrame:
    """Apply a micro-batch to `POLL_CHANGES` and return the affected series with their `since` timestamps."""
    poll_keys_df = distinct_keys(version.add(_PAGES, hash_pages(pages)), POLL_KEY)
    series_df, min_time = materialize_with_min_time(
        aggregate(poll_keys_df, SERIES_KEY, since=F.min("polled_at")), "since"
    )
    is_recent = col("polled_at") >= min_time

    def read_affected(table: Table) -> DataFrame:
        return (
            version.read(table, is_recent)
            .join(series_df, SERIES_KEY)
            .filter("polled_at >= since")
        )

    version.add(
        _POLLS,
        compute_poll_fingerprints(
            version.read(_PAGES, is_recent).join(poll_keys_df, POLL_KEY, "semi")
        ),
    )
    # The baseline for a series is its last successful poll. Only series with a late page need a history lookup.
    last_good_df = version.read(_LAST_GOOD_POLLS).join(series_df, SERIES_KEY)
    late_df = last_good_df.filter("polled_at >= since").select(*SERIES_KEY, "since")
    history_df = (
        version.look_up(_POLLS, late_df)
        .join(late_df, SERIES_KEY)
        .filter("succeeded AND polled_at < since")
    )
    polls_df = union_all(
        [
            read_affected(_POLLS),
            last_good_df.filter("polled_at < since"),
            get_latest_by_key(history_df, SERIES_KEY, "polled_at"),
        ]
    )
    polls_df = materialize(polls_df.filter("succeeded").drop("since"))
    run_concurrently(
        version.spark,
        lambda: version.add(
            POLL_CHANGES,
            detect_fingerprint_changes(polls_df),
            outdated=read_affected(POLL_CHANGES),
        ),
        lambda: version.add(
            _LAST_GOOD_POLLS,
            get_latest_by_key(polls_df, SERIES_KEY, "polled_at"),
            outdated=late_df,
        ),
    )
    return series_df


def absorb_audit_messages(version: Version, messages: DataFrame) -> DataFrame:
    """Append a micro-batch to `AUDITED_CHANGES` and return the affected environments with their `since` timestamps."""
    changes_df = version.add(
        AUDITED_CHANGES, extract_audit_changes(parse_audit_messages(messages))
    )
    return changes_df.selectExpr("environment_id", "changed_at AS since")


def update_bursts(
    version: Version,
    changes: Table,
    time_col: str,
    affected_df: DataFrame,
    cooldown: timedelta,
) -> None:
    """Recompute `BURSTS` from a change table for the ranges given by `affected_df(environment_id, since)`."""

    def read_since(table: Table, column: str, bounds_df: DataFrame) -> DataFrame:
        bounds_df, min_time = materialize_with_min_time(
            aggregate(bounds_df, ["environment_id"], since=F.min("since")), "since"
        )
        is_affected = expr(f"environment_id <=> revised_id AND {column} >= since")
        return version.read(table, col(column) >= min_time).join(
            bounds_df.toDF("revised_id", "since"), is_affected, "semi"
        )

    outdated_df = read_since(BURSTS, "triggered_at", affected_df)
    bounds_df = union_all(
        [
            affected_df,
            outdated_df.selectExpr("environment_id", "first_event_at AS since"),
        ]
    )
    bursts_df = debounce(
        read_since(changes, time_col, bounds_df).withColumnRenamed(
            time_col, "changed_at"
        ),
        cooldown,
    )
    version.add(
        BURSTS,
        bursts_df.withColumn("revised_in", lit(version.number + 1).cast("bigint")),
        outdated_df,
    )
