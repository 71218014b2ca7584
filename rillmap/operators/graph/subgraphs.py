"""Subgraph extraction for display."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rillmap.functions.text import default_if_empty
from rillmap.model import Graph
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.graph.propagation import breadth_first_search
from rillmap.operators.graph.selection import NodeFilter
from rillmap.operators.graph.topology import (
    Topology,
    explode_with_mirror,
    unmirror_vertex,
    with_mirrored_arcs,
)
from rillmap.operators.graph.traversal import check_hop_limit
from rillmap.sources.scratch import checkpointed


@dataclass(frozen=True)
class ViewFilter:
    """Selects the nodes to display.

    Schema nodes are always hidden. A node with no environment or cluster passes the corresponding filter.
    """

    hidden_types: Sequence[str] = ()
    environment_id: str | None = None
    cluster_id: str | None = None
    hide_disconnected: bool = True

    def condition(self) -> Column:
        """Return the type, environment and cluster filters as a predicate on nodes."""
        scope = {"environment_id": self.environment_id, "cluster_id": self.cluster_id}
        predicates = [
            default_if_empty(name, value) == value
            for name, value in scope.items()
            if value
        ]
        return reduce(
            and_, predicates, ~col("node_type").isin("schema", *self.hidden_types)
        )


def get_focus_subgraph(
    graph: Graph, focus_id: str, max_hops: int = 5, view: ViewFilter = ViewFilter()
) -> Graph:
    """Return a node with its ancestors and descendants. If `focus_id` is not found, apply `view` to the whole graph."""
    focus = graph.nodes.filter(col("node_id") == focus_id)
    return _apply_view_filter(
        graph,
        (
            graph.nodes
            if focus.isEmpty()
            else _find_lineage_neighborhood(graph, focus, max_hops)
        ),
        view,
    )


def search_subgraph(
    graph: Graph, text: str, max_hops: int = 2, view: ViewFilter = ViewFilter()
) -> Graph:
    """Return the nodes that match `text`, flagged `is_match`, with their ancestors and descendants."""
    is_match = NodeFilter(search=text).condition() & (col("node_type") != "schema")
    candidates = _find_lineage_neighborhood(
        graph, graph.nodes.filter(is_match), max_hops
    )
    return _apply_view_filter(graph, candidates.withColumn("is_match", is_match), view)


def _find_lineage_neighborhood(
    graph: Graph, seeds: DataFrame, max_hops: int
) -> DataFrame:
    """Return the seeds and their upstream and downstream nodes, visiting each node at most once per direction."""
    check_hop_limit(max_hops)
    topology = Topology.of(graph)
    start_nodes = topology.among(seeds).select(
        explode_with_mirror("vertex").alias("node")
    )
    reached = breadth_first_search(
        with_mirrored_arcs(topology.arcs), start_nodes, max_hops
    ).select(unmirror_vertex("node").alias("node"))
    return graph.nodes.join(
        topology.named(reached, "node", "node_id"), "node_id", "semi"
    )


def _apply_view_filter(graph: Graph, candidates: DataFrame, view: ViewFilter) -> Graph:
    visible_edges = graph.edges.filter("edge_type != 'has_schema'")
    nodes = candidates.filter(view.condition())
    if view.hide_disconnected:
        endpoints = drop_dangling_edges(
            Graph(graph.nodes, visible_edges)
        ).edges.selectExpr("explode(array(src_id, dst_id)) AS node_id")
        nodes = nodes.join(endpoints.distinct(), "node_id", "semi")
    return drop_dangling_edges(Graph(checkpointed(nodes), visible_edges))
