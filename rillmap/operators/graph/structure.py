"""Structural graph analysis: connected components (flows), stage depth and cycle detection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rillmap.model import Graph
from rillmap.operators.graph.components import connected_components
from rillmap.operators.graph.propagation import (
    HOPS_PER_STEP,
    Router,
    compute_longest_paths,
    propagate_values,
)
from rillmap.operators.graph.topology import (
    Topology,
    explode_with_mirror,
    unmirror_vertex,
    with_mirrored_arcs,
)
from rillmap.operators.relational import union_all
from rillmap.sources.scratch import checkpointed, materialize_with_metrics


def flow_components(graph: Graph) -> DataFrame:
    """Return `(node_id, component_id, component_size)` for each node with an edge other than `has_schema`.

    Edge direction is ignored. `component_id` is the smallest node id in the component.
    """
    topology = Topology.of(graph)
    return _label_components(topology, assign_component_roots(topology), "component")


def stage_depth(graph: Graph) -> DataFrame:
    """Return `(node_id, depth)` with the longest path length to each node, or null in or downstream of a cycle."""
    topology = Topology.of(graph)
    depths = compute_longest_paths(
        topology.arcs, topology.vertices.selectExpr("vertex AS node")
    )
    return topology.named(depths, "node", "node_id").select("node_id", "depth")


def cycle_members(graph: Graph) -> DataFrame:
    """Return `(node_id, loop_id, loop_size)` for each node in a data flow cycle.

    Each loop is a strongly connected component, identified by its smallest node id.
    """
    topology = Topology.of(graph)
    return _label_components(
        topology, _find_cyclic_components(topology.data_arcs), "loop"
    )


def assign_component_roots(topology: Topology) -> DataFrame:
    """Return `(node, root)`, mapping each vertex to the smallest in its connected component, ignoring `has_schema` arcs."""
    return connected_components(
        topology.arcs.filter("edge_type != 'has_schema'").select("tail", "head")
    )


def _find_cyclic_components(arcs: DataFrame) -> DataFrame:
    """Return `(node, root)` for the strongly connected components that contain a cycle.

    Members of a component share a minimum ancestor (`above`) and minimum descendant (`below`), so arcs between
    vertices with different bounds can be dropped. A component is resolved when both bounds are the same vertex.
    """
    components = []
    while True:
        candidate_arcs, metrics = materialize_with_metrics(
            _filter_arcs_with_equal_bounds(_trim_sources_and_sinks(arcs)),
            open=expr("count_if(above != below)"),
        )
        components.append(
            candidate_arcs.filter("above = below").selectExpr(
                "tail AS node", "above AS root"
            )
        )
        arcs = candidate_arcs.filter("above != below")
        if not metrics["open"]:
            return union_all(components).distinct()


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Remove vertices with no incoming or no outgoing arc, repeating while each step at least halves the vertex count.

    This preserves all cycles and cheaply eliminates most of a lineage graph.
    """
    # Each vertex sends a message to its successors and mirrored predecessors, and is kept if it receives from both sides.
    router = Router(
        arcs.selectExpr("stack(2, tail, head, head, ~tail) AS (tail, head)")
    )
    message = {"node": unmirror_vertex("head"), "from_above": expr("head >= 0")}
    has_in_and_out_arcs = expr(
        "bool_or(fresh AND from_above) AND bool_or(fresh AND NOT from_above) AS fresh"
    )
    remaining = _get_endpoints(arcs).selectExpr(
        "vertex AS node", "false AS from_above", "true AS fresh"
    )
    previous_count = math.inf
    while True:
        propagated = router.advance(
            remaining,
            HOPS_PER_STEP,
            [expr("false AS from_above"), has_in_and_out_arcs],
            **message,
        )
        remaining, metrics = materialize_with_metrics(
            propagated.filter("fresh"), size=count("*")
        )
        if not 0 < metrics["size"] <= previous_count / 2:
            break
        previous_count = metrics["size"]
    for endpoint in ("tail", "head"):
        arcs = arcs.join(remaining.selectExpr(f"node AS {endpoint}"), endpoint, "semi")
    return checkpointed(arcs.select("tail", "head"))


def _get_endpoints(arcs: DataFrame) -> DataFrame:
    return arcs.selectExpr("explode(array(tail, head)) AS vertex").distinct()


def _filter_arcs_with_equal_bounds(arcs: DataFrame) -> DataFrame:
    initial_values = _get_endpoints(arcs).select(
        explode_with_mirror("vertex").alias("node"), col("vertex").alias("value")
    )
    min_values = propagate_values(with_mirrored_arcs(arcs), initial_values, F.min)
    bounds = min_values.groupBy(unmirror_vertex("node")).agg(
        expr("min(IF(node >= 0, value, NULL))"), expr("min(IF(node < 0, value, NULL))")
    )
    arcs_with_tail_bounds = arcs.join(bounds.toDF("tail", "above", "below"), "tail")
    return arcs_with_tail_bounds.join(
        bounds.toDF("head", "above", "below"), ["head", "above", "below"], "semi"
    )


def _label_components(topology: Topology, members: DataFrame, prefix: str) -> DataFrame:
    sizes = (
        members.groupBy("root")
        .count()
        .selectExpr("root", "root AS least", f"count AS {prefix}_size")
    )
    components = checkpointed(topology.named(sizes, "least", f"{prefix}_id"))
    members_with_ids = topology.named(members, "node", "node_id")
    return members_with_ids.join(components, "root").select(
        "node_id", f"{prefix}_id", f"{prefix}_size"
    )
