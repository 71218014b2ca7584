"""Provenance and impact analysis: upstream and downstream traversal from a DataFrame of seed nodes."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, when

from rillmap.model import Graph
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.graph.propagation import vertices_to_seeds, breadth_first_search
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.graph.topology import Topology, reverse_arcs
from rillmap.operators.relational import aggregate
from rillmap.sources.scratch import materialize

Direction = Literal["upstream", "downstream"]

MAX_HOP_LIMIT = 50
MAX_ANCESTOR_HOPS = 10


def check_hop_limit(max_hops: int) -> int:
    """Return `max_hops`, or raise `ValueError` if it is not between 1 and `MAX_HOP_LIMIT`."""
    if not 1 <= max_hops <= MAX_HOP_LIMIT:
        raise ValueError(
            f"the hop limit must be between 1 and {MAX_HOP_LIMIT}, not {max_hops}"
        )
    return max_hops


def find_neighbors(graph: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """Return the direct neighbors of each `node_id` in `seeds`, or of every node by default.

    `direction` is the neighbor's position relative to the seed: `upstream`, `downstream` or `both` (e.g. a self-loop).
    """
    adjacency = drop_dangling_edges(graph).edges.selectExpr(
        """inline(array(struct(src_id AS seed_id, dst_id AS neighbor_id, true AS below),
                        struct(dst_id AS seed_id, src_id AS neighbor_id, false AS below)))"""
    )
    if seeds is not None:
        adjacency = adjacency.join(
            seeds.selectExpr("node_id AS seed_id"), "seed_id", "semi"
        )
    direction = (
        when(bool_and("below"), "downstream")
        .when(bool_or("below"), "both")
        .otherwise("upstream")
    )
    pairs = adjacency.groupBy("seed_id", "neighbor_id").agg(
        direction.alias("direction")
    )
    neighbor_types = graph.nodes.selectExpr(
        "node_id AS neighbor_id", "node_type AS neighbor_type"
    )
    return pairs.join(neighbor_types, "neighbor_id").select(
        "seed_id", "neighbor_id", "direction", "neighbor_type"
    )


def find_reachable_nodes(
    graph: Graph,
    seeds: DataFrame,
    direction: Direction,
    max_hops: int = 3,
    node_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return `(seed_id, node_id, hop, node_type)` for nodes within `max_hops` of each seed, excluding the seed itself.

    All edge types are followed. `node_types` filters only the result; paths can still pass through any node.
    """
    if direction not in ("upstream", "downstream"):
        raise ValueError(
            f"the direction must be upstream or downstream, not {direction!r}"
        )
    check_hop_limit(max_hops)
    topology = Topology.of(graph)
    arcs = topology.arcs if direction == "downstream" else reverse_arcs(topology.arcs)
    if node_types:
        arcs = _prune_dead_ends(
            arcs, filter_nodes_by_type(topology.vertices, *node_types)
        )
    reached = breadth_first_search(
        arcs, vertices_to_seeds(topology.among(seeds)), max_hops
    ).filter("hop > 0")
    reached = topology.named(reached, "node", "node_id", "node_type")
    filtered = filter_nodes_by_type(reached, *node_types) if node_types else reached
    return topology.named(filtered, "seed", "seed_id").select(
        "seed_id", "node_id", "hop", "node_type"
    )


def _prune_dead_ends(arcs: DataFrame, targets: DataFrame) -> DataFrame:
    """Drop arcs into vertices that are not in `targets` and have no outgoing arcs.

    This avoids visiting all of a popular topic's consumer groups for every table downstream of it.
    """
    relevant_heads = targets.selectExpr("vertex AS head").union(
        arcs.select("tail").distinct()
    )
    return arcs.join(relevant_heads, "head", "semi")


def ancestors(
    graph: Graph,
    tables: DataFrame,
    source_types: Sequence[str] | None = None,
    max_hops: int = MAX_ANCESTOR_HOPS,
) -> DataFrame:
    """Return `(table_id, source_id, hop, source_type)` with each table's upstream sources and their distance in hops."""
    reached = find_reachable_nodes(graph, tables, "upstream", max_hops, source_types)
    return reached.toDF("table_id", "source_id", "hop", "source_type")


def find_ancestors_with_edges(
    graph: Graph, tables: DataFrame, max_hops: int = MAX_ANCESTOR_HOPS
) -> DataFrame:
    """Return `ancestors` plus the target (`via_id`) and `edge_type` of the first edge on a shortest path to the table.

    Ties are broken by the smallest `via_id`, then the smallest `edge_type`.
    """
    check_hop_limit(max_hops)
    topology = Topology.of(graph)
    start_nodes = vertices_to_seeds(topology.among(tables)).withColumn(
        "label", col("node")
    )
    arcs = materialize(
        aggregate(topology.arcs, ["tail", "head"], edge_type=F.min("edge_type"))
    )
    reached = breadth_first_search(
        reverse_arcs(arcs), start_nodes, max_hops, label=col("node")
    ).filter("hop > 0")
    first_edges = arcs.toDF("node", "label", "edge_type")
    reached = topology.named(
        reached.join(first_edges, ["node", "label"]), "node", "source_id", "source_type"
    )
    reached = topology.named(
        topology.named(reached, "label", "via_id"), "seed", "table_id"
    )
    return reached.select(
        "table_id", "source_id", "hop", "via_id", "edge_type", "source_type"
    )
