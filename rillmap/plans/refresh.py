"""Incremental refresh of a stored graph by environment, with a change log of added and removed nodes and edges.

Nodes are partitioned by their environment, and edges by their source node's. Extracted edges never cross environments.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rillmap.functions.times import timestamp_literal
from rillmap.model import Graph
from rillmap.operators.extract.assemble import Extraction, build_graph
from rillmap.session import run_concurrently
from rillmap.sources.graph_store import EDGES, NODES
from rillmap.sources.landed import read_optional_table
from rillmap.sources.scratch import materialize
from rillmap.sources.versions import Table, Version

_NODES = Table(NODES.name, NODES.schema, ["environment_id"])
_EDGES = Table(EDGES.name, f"{EDGES.schema}, environment_id STRING", ["environment_id"])

UPDATES = Table(
    "updates",
    """environment_id STRING, item STRING, item_id STRING, dst_id STRING, edge_type STRING, change STRING,
    refreshed_at TIMESTAMP""",
)


def is_partitioned_by_environment(version: Version) -> bool:
    """Return whether the version contains a graph that can be refreshed per environment."""
    return version.holds(_EDGES)


def write_partitioned_by_environment(version: Version, graph: Graph) -> None:
    """Write the graph as the baseline for later refreshes, dropping dangling edges."""
    run_concurrently(
        version.spark,
        lambda: version.replace(_NODES, graph.nodes),
        lambda: version.replace(_EDGES, _get_edges_with_environment(graph)),
    )


def refresh_environments(
    version: Version,
    environments: DataFrame,
    landing_path: str,
    now: datetime,
    extraction: Extraction = Extraction(),
) -> tuple[Graph, DataFrame]:
    """Re-extract the given environments, overwrite their nodes and edges, and append the diff to `UPDATES`.

    Returns the rebuilt subgraph and the refreshed environments. An environment with no crawl items keeps its graph,
    since a failed crawl is more likely than an empty environment. Only refreshed environments are written.
    """
    spark = version.spark
    crawl_items, clusters = (
        read_optional_table(spark, landing_path, name)
        for name in ("crawl_items", "clusters")
    )
    crawl_items = materialize(
        extraction.in_scope(crawl_items).join(environments, "environment_id", "semi")
    )
    extracted_graph, crawled_environments = run_concurrently(
        spark,
        lambda: build_graph(crawl_items, clusters, now, extraction),
        lambda: materialize(crawl_items.select("environment_id").distinct()),
    )
    old_graph = Graph(
        version.look_up(_NODES, crawled_environments),
        version.look_up(_EDGES, crawled_environments),
    )
    nodes, edges = run_concurrently(
        spark,
        lambda: version.add(
            _NODES, extracted_graph.nodes, outdated=crawled_environments
        ),
        lambda: version.add(
            _EDGES,
            _get_edges_with_environment(extracted_graph),
            outdated=crawled_environments,
        ),
    )
    new_graph = Graph(nodes, edges)
    version.add(
        UPDATES,
        _find_additions_and_removals(old_graph, new_graph).withColumn(
            "refreshed_at", timestamp_literal(now)
        ),
    )
    return new_graph, crawled_environments


def _get_edges_with_environment(graph: Graph) -> DataFrame:
    """Return the edges whose endpoints both exist, with the source node's `environment_id`."""
    edges = graph.edges.join(
        graph.nodes.selectExpr("node_id AS dst_id"), "dst_id", "semi"
    )
    return edges.join(
        graph.nodes.selectExpr("node_id AS src_id", "environment_id"), "src_id"
    )


def _find_additions_and_removals(old_graph: Graph, new_graph: Graph) -> DataFrame:
    def flatten(graph: Graph) -> DataFrame:
        nodes = graph.nodes.selectExpr(
            "environment_id", "'node' AS item", "node_id AS item_id", "''", "''"
        )
        edges = graph.edges.selectExpr(
            "environment_id",
            "'edge' AS item",
            "src_id AS item_id",
            "dst_id",
            "edge_type",
        )
        return edges.union(nodes)

    tagged_items = (
        flatten(old_graph)
        .withColumn("change", lit("removed"))
        .union(flatten(new_graph).withColumn("change", lit("added")))
    )
    comparison = tagged_items.groupBy(flatten(old_graph).columns).agg(
        F.min("change").alias("change"), F.max("change").alias("other")
    )
    return comparison.filter("change = other").drop("other")
