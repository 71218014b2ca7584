"""Queries that depend only on the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from rillmap.operators.graph import selection, structure, subgraphs, traversal
from rillmap.operators.graph.columns import get_topic_fields
from rillmap.operators.graph.integrity import find_integrity_issues
from rillmap.operators.graph.selection import NodeFilter
from rillmap.operators.skew import one_to_many_left_join
from rillmap.sources.graph_store import read_graph

ACCOUNTS_TOPIC = "confluent:kafka_topic:env-core:core.accounts"
NODE_FILTERS = (
    NodeFilter(node_type="kafka_topic", environment_id="env-core"),
    NodeFilter(system_type="databricks"),
    NodeFilter(node_type="catalog_table", catalog_type="AWS_GLUE"),
    NodeFilter(search="ReFund_"),
    NodeFilter(node_type="kafka_topic", search="ÜBER"),
    NodeFilter(node_id=ACCOUNTS_TOPIC),
)


def find_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes matching a batch of filters on ID, type, system, environment, catalog and name."""
    matches = selection.find_nodes(read_graph(spark, folder).nodes, NODE_FILTERS)
    return matches.select(
        "request_no", "node_id", "node_type", "qualified_name", "display_name"
    )


def node_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct predecessors and successors of each node."""
    return traversal.find_neighbors(read_graph(spark, folder))


def downstream_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes up to three hops downstream of each topic."""
    graph = read_graph(spark, folder)
    return traversal.find_reachable_nodes(
        graph,
        selection.filter_nodes_by_type(graph.nodes, "kafka_topic"),
        "downstream",
        max_hops=3,
    )


def upstream_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog table's ancestors with their hop counts and connecting edges."""
    graph = read_graph(spark, folder)
    return traversal.find_ancestors_with_edges(
        graph, selection.filter_catalog_tables(graph.nodes)
    )


def focus_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts topic's neighborhood within its cluster, with nodes left-joined to their outgoing edges."""
    view = subgraphs.ViewFilter(
        hidden_types=["consumer_group"],
        environment_id="env-core",
        cluster_id="lkc-core1",
    )
    subgraph = subgraphs.get_focus_subgraph(
        read_graph(spark, folder), ACCOUNTS_TOPIC, max_hops=5, view=view
    )
    outgoing_edges = subgraph.edges.selectExpr(
        "src_id AS node_id", "dst_id", "edge_type"
    )
    nodes_with_edges = one_to_many_left_join(
        subgraph.nodes, outgoing_edges, ["node_id"]
    )
    return nodes_with_edges.select(
        "node_id", "dst_id", "edge_type", "node_type"
    ).fillna("")


def search_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes within two hops of any match for "refund", flagging direct matches."""
    subgraph = subgraphs.search_subgraph(
        read_graph(spark, folder), "refund", max_hops=2
    )
    out_degrees = subgraph.edges.groupBy("src_id").count().toDF("node_id", "out_edges")
    return (
        subgraph.nodes.select("node_id", "node_type", "is_match")
        .join(out_degrees, "node_id", "left")
        .fillna(0)
    )


def flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the data flow graph."""
    return structure.flow_components(read_graph(spark, folder))


def stage_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's stage depth, defined as the length of the longest path to it."""
    return structure.stage_depth(read_graph(spark, folder))


def cycle_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cycles in the graph and their member nodes."""
    return structure.cycle_members(read_graph(spark, folder))


def validate_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan nodes and missing nodes referenced by edges."""
    return find_integrity_issues(read_graph(spark, folder))


def topic_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's columns from its linked schema."""
    fields = get_topic_fields(read_graph(spark, folder)).select(
        "node_id", "schema_id", posexplode("fields")
    )
    return fields.selectExpr(
        "node_id AS topic_id",
        "pos + 1 AS position",
        "schema_id",
        "col.name AS field_name",
        "col.type AS field_type",
        "col.description",
    )
