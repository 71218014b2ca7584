"""Summary statistics for each graph in a collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from rillmap.functions.text import filled
from rillmap.model import EDGE_KEY, Graph
from rillmap.operators.graph.structure import assign_component_roots
from rillmap.operators.graph.topology import Topology
from rillmap.sources.scratch import checkpoint_graph

_DIMENSION_COLUMNS = ["node_type", "system_type", "environment_id", "cluster_id"]
_TOTAL_MEASURES = ["nodes", "edges", "node_types", "environments", "clusters", "flows"]


def compute_graph_statistics(graphs: Graph) -> DataFrame:
    """Return per-graph statistics as `(graph_id, measure, label, total)`.

    The six totals have an empty label and are present for every graph. `by_type` and `by_system` are node
    counts, with one row per distinct label.
    """
    graphs = _project_for_statistics(graphs)
    dimensions = graphs.nodes.selectExpr(
        "graph_id", "node_type AS by_type", "system_type AS by_system"
    )
    labels = dimensions.unpivot(
        "graph_id", ["by_type", "by_system"], "measure", "label"
    )
    totals = (
        _compute_totals(graphs)
        .unpivot("graph_id", _TOTAL_MEASURES, "measure", "total")
        .withColumn("label", lit(""))
    )
    return (
        labels.groupBy("graph_id", "measure", "label")
        .agg(count("*").alias("total"))
        .unionByName(totals)
    )


def build_graph_listing(graphs: Graph, uploads: DataFrame) -> DataFrame:
    """List each graph in `uploads(graph_id, uploaded_at)` with its counts and its first and last upload times."""
    upload_times = uploads.groupBy("graph_id").agg(
        F.min("uploaded_at").alias("created_at"),
        F.max("uploaded_at").alias("last_modified"),
    )
    count_exprs = (
        f"coalesce({measure}s, 0) AS {measure}_count"
        for measure in ("node", "edge", "flow")
    )
    listing = upload_times.join(
        _compute_totals(_project_for_statistics(graphs)), "graph_id", "left"
    )
    return listing.selectExpr("graph_id", *count_exprs, "created_at", "last_modified")


def _project_for_statistics(graphs: Graph) -> Graph:
    nodes = graphs.nodes.select("graph_id", "node_id", *_DIMENSION_COLUMNS)
    edges = graphs.edges.select("graph_id", *EDGE_KEY)
    return checkpoint_graph(Graph(nodes, edges))


def _compute_totals(graphs: Graph) -> DataFrame:
    node_counts = graphs.nodes.groupBy("graph_id").agg(
        count("*").alias("nodes"),
        count_distinct("node_type").alias("node_types"),
        count_distinct(filled("environment_id")).alias("environments"),
        count_distinct(filled("cluster_id")).alias("clusters"),
    )
    edge_counts = graphs.edges.groupBy("graph_id").agg(count("*").alias("edges"))
    topology = Topology.of(graphs)
    roots = (
        assign_component_roots(topology)
        .filter("node = root")
        .selectExpr("root AS vertex")
    )
    flow_counts = (
        topology.vertices.join(roots, "vertex")
        .groupBy("graph_id")
        .agg(count("*").alias("flows"))
    )
    return (
        node_counts.join(edge_counts, "graph_id", "left")
        .join(flow_counts, "graph_id", "left")
        .fillna(0)
    )
