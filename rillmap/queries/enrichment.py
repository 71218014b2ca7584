"""Queries that join the stored graph with catalog API responses and telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from rillmap.functions.json_text import attribute
from rillmap.operators import telemetry
from rillmap.operators.enrich import (
    activity,
    catalog_details,
    names,
    notebook_jobs,
    unity_lineage,
    warehouse_queries,
)
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.plans import enrich
from rillmap.queries.common import AS_OF, LOOKBACK_HOURS, read_node_throughput
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table, stream_table
from rillmap.sources.scratch import scratch_folder
from rillmap.streaming.telemetry import read_throughput, start_throughput


def _read_nodes_and_catalog_items(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_graph(spark, folder).nodes, read_table(spark, folder, "catalog_items")


def enrich_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich and save the stored graph, then return whether each node is newly discovered and whether it is active."""
    output = scratch_folder(spark, "enrich")
    enrich.enrich_graph(spark, folder, folder, output, AS_OF, LOOKBACK_HOURS)
    existing_nodes = read_graph(spark, folder).nodes.selectExpr(
        "node_id", "true AS stored"
    )
    return (
        read_graph(spark, output)
        .nodes.join(existing_nodes, "node_id", "left")
        .select(
            "node_id",
            isnull("stored").alias("discovered"),
            attribute("metrics_active").cast("boolean").alias("active"),
            attribute("metrics_received_records")
            .cast("double")
            .alias("received_records"),
        )
    )


def stamp_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's environment and cluster names, with missing values filled in."""
    named_nodes = names.fill_missing_names(
        read_graph(spark, folder).nodes, read_table(spark, folder, "clusters")
    )
    return named_nodes.select("node_id", "environment_name", "cluster_name")


def catalog_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's owner, type, location and columns from its catalog."""
    nodes, catalog_items = _read_nodes_and_catalog_items(spark, folder)
    scalar_columns = ["owner", "table_type", "storage_location"]
    enriched_tables = catalog_details.with_catalog_details(
        filter_catalog_tables(nodes),
        catalog_items,
        *scalar_columns,
        "column_list",
        "partition_keys",
    )
    spec_expr = "coalesce(c.column_name, '') || ':' || coalesce(c.data_type, '')"
    return enriched_tables.withColumn(
        "specs", expr(f"transform(array_compact(column_list), c -> {spec_expr})")
    ).selectExpr(
        "node_id",
        "matched",
        *scalar_columns,
        "IF(matched, coalesce(array_size(specs), 0), NULL) AS column_count",
        "IF(matched, concat_ws(',', specs), NULL) AS column_specs",
        "IF(matched AND catalog_type = 'AWS_GLUE', concat_ws(',', partition_keys), NULL) AS partition_keys",
    )


def derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tables derived, directly or transitively, from the graph's Unity tables."""
    nodes, catalog_items = _read_nodes_and_catalog_items(spark, folder)
    links = unity_lineage.extract_table_links(catalog_items)
    derived = unity_lineage.find_derived_tables(
        unity_lineage.find_reachable_tables(nodes, links), links
    )
    return derived.select(
        "qualified_name",
        "node_id",
        "hop",
        "parent_id",
        "environment_id",
        "cluster_id",
        "parent_count",
    )


def notebook_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges between Unity tables, routed through a notebook wherever the lineage is attributed to one."""
    nodes, catalog_items = _read_nodes_and_catalog_items(spark, folder)
    return unity_lineage.discover_unity_lineage(
        nodes, unity_lineage.extract_table_links(catalog_items)
    ).edges.drop("seq")


def notebook_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job that runs each notebook, with its schedule and latest run status."""
    return notebook_jobs.get_notebook_job_status(
        *_read_nodes_and_catalog_items(spark, folder)
    )


def catalog_query_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage edges of the warehouse queries that read known BigQuery tables."""
    return warehouse_queries.build_query_edges(
        warehouse_queries.get_query_table_usage(
            *_read_nodes_and_catalog_items(spark, folder)
        )
    ).drop("seq")


def catalog_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each catalog table was updated within the lookback window."""
    return catalog_details.compute_catalog_freshness(
        *_read_nodes_and_catalog_items(spark, folder), AS_OF, LOOKBACK_HOURS
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumer group's total lag and whether the group is active."""
    return activity.compute_consumer_lag(read_graph(spark, folder))


def query_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each ksql query is running."""
    return activity.get_query_activity(read_graph(spark, folder).nodes)


def attach_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recent throughput of topics, connectors, Flink jobs and lake tables (inherited from their topics)."""
    return read_node_throughput(spark, folder).withColumn(
        "window_hours", lit(LOOKBACK_HOURS)
    )


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resource's byte and record throughput within the lookback window."""
    return telemetry.compute_throughput(
        read_table(spark, folder, "metric_points"), AS_OF, LOOKBACK_HOURS
    )


def throughput_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return typical and peak telemetry values, and the number of reporting resources, per cluster and metric."""
    return telemetry.throughput_profile(read_table(spark, folder, "metric_points"))


def stream_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the telemetry stream into hourly throughput per resource."""
    output = scratch_folder(spark, "throughput")
    start_throughput(
        stream_table(spark, folder, "metric_points"), output
    ).awaitTermination()
    return read_throughput(spark, output)
