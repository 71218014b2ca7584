"""Referential integrity checks between a graph's edges and nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rillmap.model import EDGE_KEY, Graph, graph_scope
from rillmap.sources.scratch import checkpointed


class DanglingEdgeError(ValueError):
    """Raised when an edge references a missing node."""


def flag_dangling_edges(graph: Graph) -> DataFrame:
    """Return the edges with an `is_dangling` flag that is true if either endpoint is missing from the nodes."""
    scope = graph_scope(graph.nodes)
    edges = graph.edges
    for endpoint in ("src", "dst"):
        node_ids = graph.nodes.selectExpr(
            *scope, f"node_id AS {endpoint}_id", f"true AS has_{endpoint}"
        )
        edges = edges.join(node_ids, [*scope, f"{endpoint}_id"], "left")
    return edges.selectExpr(
        *graph.edges.columns, "has_src IS NULL OR has_dst IS NULL AS is_dangling"
    )


def find_dangling_edges(graph: Graph) -> DataFrame:
    """Return the edges that reference a missing node."""
    return flag_dangling_edges(graph).filter("is_dangling").drop("is_dangling")


def split_dangling_edges(graph: Graph) -> tuple[Graph, DataFrame]:
    """Return the results of `drop_dangling_edges` and `find_dangling_edges`, looking up endpoints only once."""
    flagged_edges = checkpointed(flag_dangling_edges(graph))
    valid_edges, dangling_edges = (
        flagged_edges.filter(condition).drop("is_dangling")
        for condition in ("NOT is_dangling", "is_dangling")
    )
    return Graph(graph.nodes, valid_edges), dangling_edges


def drop_dangling_edges(graph: Graph) -> Graph:
    """Return the graph without the edges that reference a missing node."""
    scope = graph_scope(graph.nodes)
    edges = graph.edges
    for endpoint in ("src_id", "dst_id"):
        edges = edges.join(
            graph.nodes.selectExpr(*scope, f"node_id AS {endpoint}"),
            [*scope, endpoint],
            "semi",
        )
    return Graph(graph.nodes, edges.select(graph.edges.columns))


def require_no_dangling_edges(graph: Graph) -> Graph:
    """Return the graph unchanged, or raise `DanglingEdgeError` if any edge references a missing node."""
    for edge in find_dangling_edges(graph).select(EDGE_KEY).take(1):
        raise DanglingEdgeError(
            f"the {edge.edge_type} edge from {edge.src_id} to {edge.dst_id} lacks an end"
        )
    return graph


def find_integrity_issues(graph: Graph) -> DataFrame:
    """Return `(finding, node_id, edge_count)` for each `orphan`, `dangling_src` and `dangling_dst`.

    An orphan is a non-schema node that no edge references. Nodes and edge endpoints are counted in a single
    aggregation, so high-degree nodes do not cause skew.
    """
    endpoints = graph.edges.selectExpr(
        "inline(array(struct(src_id AS node_id, 'src' AS role), struct(dst_id AS node_id, 'dst' AS role)))"
    )
    nodes = graph.nodes.selectExpr(
        "node_id", "IF(node_type = 'schema', 'schema', 'node') AS role"
    )
    count_exprs = [
        expr(f"count_if(role = '{role}') AS as_{role}")
        for role in ("src", "dst", "node", "schema")
    ]
    role_counts = endpoints.unionByName(nodes).groupBy("node_id").agg(*count_exprs)
    candidates = role_counts.selectExpr(
        "node_id",
        """stack(3, 'orphan', 0L, as_node > 0 AND as_src + as_dst = 0,
                    'dangling_src', as_src, as_src > 0 AND as_node + as_schema = 0,
                    'dangling_dst', as_dst, as_dst > 0 AND as_node + as_schema = 0
           ) AS (finding, edge_count, holds)""",
    )
    return candidates.filter("holds").select("finding", "node_id", "edge_count")


def build_integrity_warnings(valid_graph: Graph, dropped_edges: DataFrame) -> DataFrame:
    """Return `(warning, node_id, dst_id, edge_type)` per `dropped_edge` and `orphan` after `split_dangling_edges`."""
    orphans = find_integrity_issues(valid_graph).selectExpr(
        "finding AS warning", "node_id"
    )
    dropped_edges = dropped_edges.selectExpr(
        "'dropped_edge' AS warning", "src_id AS node_id", "dst_id", "edge_type"
    )
    return orphans.unionByName(dropped_edges, allowMissingColumns=True)
