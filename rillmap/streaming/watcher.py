"""Debounced refreshes: rebuild and republish an environment once the cooldown after a burst of changes has elapsed."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nvl2
from pyspark.sql.streaming import StreamingQuery

from rillmap.functions.times import to_utc, timestamp_literal
from rillmap.model import Graph
from rillmap.operators.changes import COOLDOWN
from rillmap.operators.extract.assemble import Extraction
from rillmap.operators.relational import union_all
from rillmap.plans.publish import publish_to_catalogs
from rillmap.plans.refresh import (
    UPDATES,
    is_partitioned_by_environment,
    refresh_environments,
    write_partitioned_by_environment,
)
from rillmap.plans.report import Report
from rillmap.sources.graph_store import NODES, read_graph
from rillmap.sources.landed import read_optional_table
from rillmap.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)
from rillmap.sources.versions import Table, Version
from rillmap.streaming import change_logs
from rillmap.streaming.change_logs import (
    BURST_SCHEMA,
    BURSTS,
    materialize_with_min_time,
)
from rillmap.streaming.sinks import start_batches, start_versions

# A burst modified by late data counts as a new trigger, so all of these columns are needed to identify a refresh.
_TRIGGER_COLUMNS = [
    "environment_id",
    "first_event_at",
    "triggered_at",
    "event_count",
    "kinds",
]
_HISTORY = Table(
    "history",
    f"{BURST_SCHEMA}, node_count BIGINT, edge_count BIGINT, error STRING, refreshed_at TIMESTAMP",
)
_RETRY_SECONDS = 30
_EMPTY_CRAWL_ERROR = "rebuild: the crawl has no items of this environment"


@dataclass(frozen=True)
class ChangeSource:
    """A source of change records: its landing table, batch handler, target change table and timestamp column."""

    table: str
    absorb: Callable[[Version, DataFrame], DataFrame]
    changes: Table
    time: str


AUDIT_LOG = ChangeSource(
    "audit_messages",
    change_logs.absorb_audit_messages,
    change_logs.AUDITED_CHANGES,
    "changed_at",
)
POLLS = ChangeSource(
    "poll_pages", change_logs.absorb_pages, change_logs.POLL_CHANGES, "polled_at"
)


@dataclass(frozen=True)
class Watcher:
    """Keeps the graph in `folder` in sync with the crawl in `landing` and publishes it to `catalogs`.

    On first use the graph is initialized from `base`, else from a graph another job stored in the folder, else as
    empty. Changes are grouped into bursts in `<folder>/intake`; a burst is settled once its cooldown has elapsed. A
    refresh rebuilds all environments with settled bursts, and commits their graphs, their updates and the refresh
    history in one version. With `flush`, bursts that are still open are treated as settled.
    """

    landing: str
    folder: str
    source: ChangeSource = AUDIT_LOG
    cooldown: timedelta = COOLDOWN
    catalogs: Sequence[str] = ()
    extraction: Extraction = Extraction()
    base: Graph | None = None

    def start(
        self,
        stream_df: DataFrame,
        every: timedelta,
        clock: Callable[[], datetime] = partial(datetime.now, timezone.utc),
        flush: bool = False,
    ) -> "RunningWatcher":
        """Ingest the stream and refresh settled bursts at the trigger interval `every` until stopped."""
        spark = stream_df.sparkSession
        return RunningWatcher(
            spark,
            self._start_intake(stream_df, every),
            lambda: self.refresh(spark, clock(), flush),
            every,
        )

    def catch_up(
        self, stream_df: DataFrame, now: datetime, flush: bool = False
    ) -> Report:
        """Run once, for scheduled jobs: ingest all available records and refresh the bursts settled by `now`."""
        self._start_intake(stream_df, None).awaitTermination()
        return self.refresh(stream_df.sparkSession, now, flush)

    def refresh(
        self, spark: SparkSession, now: datetime, flush: bool = False
    ) -> Report:
        """Refresh settled bursts, leaving them pending if the rebuild fails. Runs no Spark job if nothing is due."""
        report = Report("refresh", {"bursts": 0})
        intake = self._intake(spark)
        version = Version(spark, self.folder)
        due_at = version.marks.get("due_at")
        is_due = due_at is not None and (flush or to_utc(now).timestamp() >= due_at)
        if version.marks.get("seen", 0) == intake.number and not is_due:
            return report

        is_settled = (
            lit(True) if flush else col("triggered_at") <= timestamp_literal(now)
        )
        pending_df, metrics = materialize_with_metrics(
            self._pending(intake, version).withColumn("is_settled", is_settled),
            bursts=count_if("is_settled"),
            pending_from=expr(
                f"coalesce(min(IF(is_settled, NULL, revised_in)), {intake.number + 1})"
            ),
            due_at=expr("min(IF(is_settled, NULL, double(triggered_at)))"),
        )
        report.count(bursts=metrics["bursts"])
        marks = {
            "pending_from": metrics["pending_from"],
            "due_at": metrics["due_at"],
            "seen": intake.number,
        }
        if metrics["bursts"]:
            settled_df = (
                pending_df.filter("is_settled")
                .select(_TRIGGER_COLUMNS)
                .withColumn("refreshed_at", timestamp_literal(now))
            )
            with report.isolating("rebuild"):
                version.add(_HISTORY, self._rebuild(version, settled_df, now, report))
            if "rebuild" in report.errors:
                version, marks = Version(spark, self.folder), {}
                version.add(
                    _HISTORY,
                    settled_df.withColumn("error", lit(_format_errors(report))),
                )
        version.marks.update(marks)
        version.commit()
        return report

    def updates(self, spark: SparkSession) -> DataFrame:
        """Return the change feed of nodes and edges that each refresh `added` to or `removed` from an environment."""
        return Version(spark, self.folder).read(UPDATES)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return every refresh attempt with its trigger and its counts or error."""
        return Version(spark, self.folder).read(_HISTORY)

    def bursts(self, spark: SparkSession) -> DataFrame:
        """Return each current burst with the `node_count` and `edge_count` of its rebuild (null until rebuilt)."""
        return _with_refresh_results(
            self._intake(spark).read(BURSTS), self.history(spark)
        ).drop("revised_in")

    def _intake(self, spark: SparkSession) -> Version:
        return Version(spark, f"{self.folder}/intake")

    def _start_intake(
        self, stream_df: DataFrame, every: timedelta | None
    ) -> StreamingQuery:
        version = Version(stream_df.sparkSession, self.folder)
        source = self.source
        if not is_partitioned_by_environment(version) and (
            self.base or version.table(NODES.name)
        ):
            write_partitioned_by_environment(
                version, self.base or read_graph(version.spark, self.folder)
            )
            version.commit()

        def process_batch(intake: Version, df: DataFrame) -> None:
            change_logs.update_bursts(
                intake,
                source.changes,
                source.time,
                source.absorb(intake, df),
                self.cooldown,
            )

        return start_versions(stream_df, process_batch, f"{self.folder}/intake", every)

    def _pending(self, intake: Version, version: Version) -> DataFrame:
        """Return the bursts awaiting a rebuild. Those written before `pending_from` are known to be rebuilt."""
        candidates_df = intake.read(BURSTS).filter(
            col("revised_in") >= version.marks.get("pending_from", 0)
        )
        candidates_df, min_time = materialize_with_min_time(
            candidates_df, "triggered_at"
        )
        history_df = version.read(_HISTORY).filter(col("triggered_at") >= min_time)
        return _with_refresh_results(candidates_df, history_df).filter(
            "node_count IS NULL"
        )

    def _rebuild(
        self, version: Version, settled_df: DataFrame, now: datetime, report: Report
    ) -> DataFrame:
        """Refresh and publish the environments with settled bursts, and return those bursts with their results."""
        environments_df = materialize(settled_df.select("environment_id").distinct())
        graph, crawled_df = refresh_environments(
            version, environments_df, self.landing, now, self.extraction
        )
        if self.catalogs:
            output_path = f"{self.folder}/publications/{to_utc(now):%Y%m%dT%H%M%S.%f}"
            catalog_items_df = read_optional_table(
                version.spark, self.landing, "catalog_items"
            )
            report.include(
                publish_to_catalogs(
                    self.catalogs, graph, catalog_items_df, output_path, now
                )
            )
        item_dfs = {"node": graph.nodes, "edge": graph.edges, "environment": crawled_df}
        items_df = union_all(
            df.selectExpr("environment_id", f"'{item}' AS item")
            for item, df in item_dfs.items()
        )
        count_exprs = (
            expr(f"count_if(item = '{item}') AS {item}_count")
            for item in ("node", "edge")
        )
        results_df = settled_df.join(
            items_df.groupBy("environment_id").agg(*count_exprs),
            "environment_id",
            "left",
        )
        error = nvl2("node_count", lit(_format_errors(report)), lit(_EMPTY_CRAWL_ERROR))
        return results_df.withColumn("error", error).fillna(
            {"node_count": 0, "edge_count": 0}
        )


class RunningWatcher:
    """Manages an ingestion query and a timer query, so the last burst is refreshed even if no more records arrive.

    A slow rebuild does not block ingestion, and a failed one is retried after a delay. Exiting a `with` block stops
    both queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        intake_query: StreamingQuery,
        refresh: Callable[[], Report],
        every: timedelta,
    ) -> None:
        self._intake = intake_query
        self._ticks = 0
        self._last_refresh = Report("refresh")
        self._resumes_at = time.monotonic()

        def on_tick(_batch_df: DataFrame, _batch_id: int) -> None:
            if (
                time.monotonic() >= self._resumes_at
                and (report := refresh()).counts["bursts"]
            ):
                self._last_refresh = report
                self._resumes_at = time.monotonic() + _RETRY_SECONDS * (
                    "rebuild" in report.errors
                )
            self._ticks += 1

        ticks_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        self._ticker = start_batches(
            ticks_df, on_tick, scratch_folder(spark, "ticks"), every
        )

    def __enter__(self) -> "RunningWatcher":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @property
    def is_active(self) -> bool:
        """Whether both queries are running."""
        return self._intake.isActive and self._ticker.isActive

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until the condition holds or either query terminates. Re-raises the exception if a query failed."""
        while not until() and not (
            self._intake.awaitTermination(0.05) or self._ticker.awaitTermination(0.05)
        ):
            continue

    def wait_until_idle(self) -> Report:
        """Block until all available records are ingested and settled bursts refreshed, then return the last report."""
        self._intake.processAllAvailable()
        # Wait two ticks, since the one in progress may have started before ingestion finished.
        target_ticks = self._ticks + 2
        self.wait(lambda: self._ticks >= target_ticks)
        return self._last_refresh

    def stop(self) -> None:
        """Stop both queries. An interrupted refresh leaves the graph unchanged and is retried after a restart."""
        self._ticker.stop()
        self._intake.stop()


def _with_refresh_results(bursts_df: DataFrame, history_df: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("node_count", "edge_count", "revised_in")
    )
    return (
        union_all([bursts_df, history_df])
        .groupBy(_TRIGGER_COLUMNS)
        .agg(*max_exprs)
        .filter("revised_in IS NOT NULL")
    )


def _format_errors(report: Report) -> str | None:
    return (
        "; ".join(f"{step}: {message}" for step, message in report.errors.items())
        or None
    )
