"""Queries over OpenLineage run events, including events generated from the graph."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get_json_object,
    json_array_length,
    lit,
)

from rillmap.functions.json_text import present_keys
from rillmap.functions.text import join_with_commas
from rillmap.model import EDGE_KEY, Graph
from rillmap.operators.graph.merge import (
    fill_node_defaults,
    merge_edges,
    merge_node_fields,
)
from rillmap.operators.openlineage import event_log, from_graph, to_graph
from rillmap.operators.openlineage.dialects import to_target_namespace
from rillmap.operators.openlineage.entities import build_entities_with_facets
from rillmap.operators.openlineage.event_log import DATASET_KEY, JOB_KEY, EventFilter
from rillmap.operators.openlineage.event_walk import (
    SEED_KEY,
    get_event_dataset_usage,
    traverse_events,
)
from rillmap.operators.relational import union_all
from rillmap.queries.common import AS_OF, read_parsed_uploads
from rillmap.sources.graph_files import file_observations
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table, stream_table
from rillmap.sources.run_events import parse_valid_events
from rillmap.sources.scratch import checkpoint_graph, scratch_folder
from rillmap.streaming import run_events
from rillmap.streaming.live_graph import LiveGraph

EARLY_STEPS_FILTER = EventFilter(
    namespace="confluent://*",
    job="*_?????.step[0-3]",
    since=datetime(2025, 3, 4, tzinfo=timezone.utc),
    until=datetime(2025, 3, 9, tzinfo=timezone.utc),
)

_ENVELOPE_COLUMNS = ["event_time", "event_type", "run_id", *JOB_KEY]


def _read_valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return parse_valid_events(read_table(spark, folder, "run_events"))


def ingest_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the messages into the event log or the quarantine, and return whether each was accepted."""
    output = scratch_folder(spark, "ingest")
    run_events.start_ingest(
        stream_table(spark, folder, "run_events"), output
    ).awaitTermination()
    accepted_events = run_events.read_event_log(spark, output).selectExpr(
        "seq",
        "true AS accepted",
        *_ENVELOPE_COLUMNS,
        "size(inputs) AS input_count",
        "size(outputs) AS output_count",
    )
    return union_all(
        [
            accepted_events,
            run_events.read_quarantine(spark, output).selectExpr(
                "seq", "false AS accepted"
            ),
        ]
    )


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every run, maintained from the event stream."""
    output = scratch_folder(spark, "runs")
    run_events.start_run_history(
        stream_table(spark, folder, "run_events"), output
    ).awaitTermination()
    return run_events.read_run_history(spark, output)


def stream_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the stored graph merged with the event stream."""
    live_graph = LiveGraph(scratch_folder(spark, "live"))
    live_graph.follow(
        stream_table(spark, folder, "run_events"), base=read_graph(spark, folder)
    ).awaitTermination()
    return live_graph.read(spark).edges.select(*EDGE_KEY, "confidence", "last_seq")


def events_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the jobs and datasets in the events to merged graph nodes."""
    nodes = to_graph.events_to_graph(
        _read_valid_events(spark, folder)
    ).nodes.withColumn("tags", join_with_commas("tags"))
    return nodes.select(
        "node_id",
        "system_type",
        "node_type",
        "qualified_name",
        "environment_id",
        "cluster_id",
        "tags",
    )


def normalize_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each event's dataset namespaces for Google and DataZone, dropping those the target does not accept."""
    dataset_refs = event_log.extract_dataset_references(
        _read_valid_events(spark, folder)
    ).withColumn("target", explode(lit(["google", "datazone"])))
    namespace = to_target_namespace(
        col("dataset_namespace"), col("role") == "output", col("target")
    )
    supported_refs = dataset_refs.withColumn("dataset_namespace", namespace).filter(
        "dataset_namespace IS NOT NULL"
    )
    return supported_refs.select("target", "seq", "role", "position", *DATASET_KEY)


def query_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events for the platform jobs' early steps over a five-day window, in pages of 100."""
    pages = event_log.paginate_events(
        _read_valid_events(spark, folder).select("seq", *_ENVELOPE_COLUMNS),
        EARLY_STEPS_FILTER,
    )
    return pages.select("seq", "page_no", "position", *_ENVELOPE_COLUMNS)


def list_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first occurrence of each dataset referenced in the events."""
    return event_log.list_datasets(_read_valid_events(spark, folder)).select(
        *DATASET_KEY,
        col("seq").alias("first_seq"),
        col("role").alias("first_role"),
        join_with_commas(present_keys("facets")).alias("facet_names"),
        json_array_length(get_json_object("facets", "$.schema.fields")).alias(
            "field_count"
        ),
    )


def list_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first occurrence of each job that has emitted an event."""
    return event_log.list_jobs(_read_valid_events(spark, folder)).select(
        *JOB_KEY,
        col("seq").alias("first_seq"),
        join_with_commas(present_keys("job_facets")).alias("facet_names"),
        from_json("job_facets", "sql STRUCT<query STRING>")["sql"]["query"].alias(
            "sql_text"
        ),
    )


def job_latest_io(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's inputs and outputs from its latest event."""
    return event_log.get_latest_job_io(_read_valid_events(spark, folder))


def dataset_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs up to five levels upstream of every dataset in the events."""
    dataset_usage = get_event_dataset_usage(_read_valid_events(spark, folder))
    return traverse_events(
        dataset_usage, dataset_usage.filter("role = 'output'"), "upstream"
    ).jobs.drop("direction")


def dataset_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs within five levels of the gold accounts table, traversing in both directions at each step."""
    dataset_usage = get_event_dataset_usage(_read_valid_events(spark, folder))
    seeds = dataset_usage.filter(
        "dataset_namespace = 'databricks://ws-core.lake.example' AND dataset_name = 'core_lake.gold.accounts'"
    )
    traversal = traverse_events(dataset_usage, seeds, "both")
    return traversal.jobs.drop(*SEED_KEY).withColumn(
        "datasets_visited", lit(traversal.datasets.count()).cast("bigint")
    )


def lineage_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OpenLineage namespace and facets of every dataset and job in the stored graph."""
    entities = build_entities_with_facets(read_graph(spark, folder)).withColumn(
        "facet_names", join_with_commas("facet_names")
    )
    return entities.select(
        "node_id",
        "entity",
        "namespace",
        "facet_names",
        "field_count",
        "partition_count",
    )


def job_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return a run for every job in the stored graph, with its input and output datasets."""
    job_datasets = from_graph.job_datasets(read_graph(spark, folder))
    return job_datasets.select(
        "job_id", "role", "dataset_id", "edge_type", "run_id", *JOB_KEY, *DATASET_KEY
    )


def identity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return a standalone run for each dataset that no job event references."""
    return from_graph.identity_datasets(read_graph(spark, folder))


def lineage_view(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all named graphs to run events, restricted to platform nodes."""
    observations = file_observations(read_parsed_uploads(spark, folder))
    # Skip attributes: they are the expensive part of a merge, and platform node namespaces do not need them.
    nodes = fill_node_defaults(merge_node_fields(observations.nodes), AS_OF)
    return from_graph.lineage_view(
        checkpoint_graph(Graph(nodes, merge_edges(observations.edges)))
    )
