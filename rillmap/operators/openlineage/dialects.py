"""Adapting run events to consumers that accept only some namespaces, facets or event types."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, nullif, transform, when

from rillmap.functions.json_text import filter_json_keys
from rillmap.functions.text import (
    ColumnOrName,
    substring_after_last,
    default_if_empty,
    format_template,
)

Target = Literal["google", "datazone"]


@dataclass(frozen=True)
class FacetAllowlist:
    """The facet names that a consumer supports. Defaults to the facets accepted by strict catalogs."""

    job: Sequence[str] = ("sql", "sourceCode", "documentation", "jobType", "ownership")
    run: Sequence[str] = ("nominalTime",)
    dataset: Sequence[str] = (
        "schema",
        "columnLineage",
        "documentation",
        "dataSource",
        "datasetType",
        "ownership",
        "storage",
        "version",
        "tags",
        "dataQualityMetrics",
        "dataQualityAssertions",
    )


def filter_events_with_datasets(events: DataFrame) -> DataFrame:
    """Keep events with at least one input or output. Other events carry no lineage."""
    return events.filter("size(inputs) + size(outputs) > 0")


def to_target_namespace(namespace: Column, is_output: Column, target: Column) -> Column:
    """Convert a dataset namespace to a format the target can link, or null if it is unsupported."""
    cluster = default_if_empty(substring_after_last(namespace, "/"), "unknown")
    return (
        when(
            namespace.startswith("confluent://"),
            format_template("kafka://{cluster}", cluster=cluster),
        )
        .when(namespace.startswith("kafka://") | (namespace == "bigquery"), namespace)
        .when(is_output & namespace.startswith("google://"), "bigquery")
        .when(
            is_output & namespace.startswith("aws://") & (target == "datazone"),
            namespace,
        )
    )


def normalize_namespaces(events: DataFrame, target: Target) -> DataFrame:
    """Rewrite the events' dataset namespaces for a target, dropping the datasets that it cannot link."""

    def normalize_datasets(column: str) -> Column:
        def rewrite_namespace(dataset: Column) -> Column:
            namespace = to_target_namespace(
                dataset["namespace"], lit(column == "outputs"), lit(target)
            )
            return dataset.withField("namespace", namespace)

        return F.filter(
            transform(column, rewrite_namespace),
            lambda dataset: isnotnull(dataset["namespace"]),
        )

    return events.withColumns(
        {column: normalize_datasets(column) for column in ("inputs", "outputs")}
    )


def build_event_pairs(
    events: DataFrame, allowlist: FacetAllowlist = FacetAllowlist()
) -> DataFrame:
    """Expand each event with datasets into consecutive START and COMPLETE events, keeping only allowlisted facets."""

    def filter_dataset_facets(dataset: Column) -> Column:
        return dataset.withField(
            "facets", _filter_facets(dataset["facets"], allowlist.dataset)
        )

    filtered_events = filter_events_with_datasets(events).withColumns(
        {
            "run_facets": _filter_facets("run_facets", allowlist.run),
            "job_facets": _filter_facets("job_facets", allowlist.job),
            "inputs": transform("inputs", filter_dataset_facets),
            "outputs": transform("outputs", filter_dataset_facets),
        }
    )
    return filtered_events.withColumn("event_type", explode(lit(["START", "COMPLETE"])))


def _filter_facets(facets: ColumnOrName, allowed_names: Sequence[str]) -> Column:
    return nullif(
        filter_json_keys(facets, lambda name: name.isin(*allowed_names)), lit("{}")
    )
