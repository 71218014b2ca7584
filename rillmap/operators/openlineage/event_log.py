"""Queries over a log of run events. `seq` is the arrival order, and resent events are not deduplicated."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, inline, inline_outer, transform

from rillmap.functions.text import matches_glob
from rillmap.functions.times import timestamp_literal
from rillmap.operators.relational import (
    get_earliest_by_key,
    get_latest_by_key,
    with_position,
)

JOB_KEY = ["job_namespace", "job_name"]
DATASET_KEY = ["dataset_namespace", "dataset_name"]


@dataclass(frozen=True)
class EventFilter:
    """Filters events by job namespace and name (glob patterns), run id and an inclusive time range."""

    namespace: str | None = None
    job: str | None = None
    run_id: str | None = None
    since: datetime | None = None
    until: datetime | None = None

    def condition(self) -> Column:
        """Return the filter as a predicate on events."""
        condition = matches_glob("job_namespace", self.namespace) & matches_glob(
            "job_name", self.job
        )
        if self.run_id is not None:
            condition &= col("run_id") == self.run_id
        if self.since:
            condition &= col("event_time") >= timestamp_literal(self.since)
        if self.until:
            condition &= col("event_time") <= timestamp_literal(self.until)
        return condition


def paginate_events(
    events: DataFrame, event_filter: EventFilter, page_size: int = 100
) -> DataFrame:
    """Return all matching events with a 1-based `page_no` and `position` within the page, assigned in arrival order."""
    numbered_events = with_position(events.filter(event_filter.condition()), [], "seq")
    return numbered_events.withColumns(
        {
            "page_no": expr(f"(position - 1) div {page_size} + 1"),
            "position": expr(f"int((position - 1) % {page_size} + 1)"),
        }
    )


def _concat_inputs_and_outputs() -> Column:
    dataset_arrays = [
        expr(
            f"""transform({role}s, (d, i) -> struct('{role}' AS role, i + 1 AS position,
                d.namespace AS dataset_namespace, d.name AS dataset_name, d.facets))"""
        )
        for role in ("input", "output")
    ]
    return concat(*dataset_arrays)


def extract_dataset_references(events: DataFrame) -> DataFrame:
    """Return one row per event and dataset, with its `role` (`input` or `output`) and `position` in that list."""
    return events.select("seq", *JOB_KEY, inline(_concat_inputs_and_outputs()))


def list_datasets(
    events: DataFrame, namespace: str | None = None, name: str | None = None
) -> DataFrame:
    """Return the earliest reference to each dataset that matches the glob patterns."""
    references = extract_dataset_references(events).filter(
        matches_glob("dataset_namespace", namespace)
        & matches_glob("dataset_name", name)
    )
    return get_earliest_by_key(
        references.drop(*JOB_KEY), DATASET_KEY, "seq", "role", "position"
    ).drop("position")


def list_jobs(
    events: DataFrame, namespace: str | None = None, name: str | None = None
) -> DataFrame:
    """Return each job that matches the glob patterns, with the `seq` and `job_facets` of its first event."""
    matching_events = events.filter(EventFilter(namespace, name).condition())
    return get_earliest_by_key(
        matching_events.select(*JOB_KEY, "seq", "job_facets"), JOB_KEY, "seq"
    )


def get_latest_job_io(events: DataFrame) -> DataFrame:
    """Return the datasets of each job's latest event by event time, or one row with role `none` if it has none."""
    datasets_without_facets = transform(
        _concat_inputs_and_outputs(), lambda dataset: dataset.dropFields("facets")
    )
    projected_events = events.select(
        *JOB_KEY, "seq", "event_time", datasets_without_facets.alias("datasets")
    )
    references = get_latest_by_key(
        projected_events, JOB_KEY, "event_time", "seq"
    ).select(*JOB_KEY, "seq", "event_time", inline_outer("datasets"))
    return references.fillna({"role": "none", "position": 0}).select(
        *JOB_KEY, "role", "position", "seq", "event_time", *DATASET_KEY
    )
