"""Downstream impact analysis with no hop limit: topic deletions, sensitive tag propagation, and impact size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    xxhash64,
)

from rillmap.functions.identifiers import platform_id
from rillmap.functions.text import substring_after_last
from rillmap.model import Graph
from rillmap.operators.graph.arrivals import count_reaching_origins
from rillmap.operators.graph.propagation import (
    vertices_to_seeds,
    propagate_values,
    breadth_first_search,
)
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.graph.topology import Topology, reverse_arcs
from rillmap.operators.relational import get_latest_by_key
from rillmap.sources.scratch import checkpointed

SENSITIVE_TAGS = ("PII", "Sensitive")

# A sketch with 2^11 registers is nearly exact for 100 nodes and has a 2.3% standard error at high cardinality.
_HLL_LG_CONFIG_K = 11


def get_deleted_topic_impact(graph: Graph, audit_events: DataFrame) -> DataFrame:
    """Return all nodes downstream of topics reported as deleted in the audit log, including consumer groups.

    Each row includes the timestamp and principal of the topic's latest deletion.
    """
    delete_events = audit_events.filter(
        "method_name = 'kafka.DeleteTopics' AND environment_id IS NOT NULL AND contains(resource_name, '/topic=')"
    )
    delete_events = delete_events.withColumn(
        "topic_id",
        platform_id("kafka_topic", substring_after_last("resource_name", "/topic=")),
    )
    delete_events = delete_events.selectExpr(
        "topic_id", "event_time AS deleted_at", "principal", "seq"
    )
    latest_deletions = checkpointed(
        get_latest_by_key(delete_events, ["topic_id"], "deleted_at", "seq")
    )

    topology = Topology.of(graph)
    arcs = topology.data_arcs.unionByName(
        reverse_arcs(topology.arcs.filter("edge_type = 'member_of'"))
    )
    impacted_nodes = breadth_first_search(
        arcs,
        vertices_to_seeds(
            topology.among(latest_deletions.selectExpr("topic_id AS node_id"))
        ),
    ).filter("hop > 0")
    impacted_nodes = topology.named(
        topology.named(impacted_nodes, "node", "node_id", "node_type"),
        "seed",
        "topic_id",
    )
    return impacted_nodes.join(latest_deletions, "topic_id").select(
        "topic_id", "node_id", "hop", "node_type", "deleted_at", "principal"
    )


def sensitive_tag_reach(
    graph: Graph, tags: Sequence[str] = SENSITIVE_TAGS
) -> DataFrame:
    """Propagate topic tags to downstream tables and external datasets, with origin count and nearest origin per tag."""
    topology = Topology.of(graph)
    tagged_topics = filter_nodes_by_type(graph.nodes, "kafka_topic").select(
        "node_id", explode(array_intersect("tags", lit(list(tags)))).alias("tag")
    )
    origins = checkpointed(
        tagged_topics.join(topology.vertices, "node_id").selectExpr(
            "tag AS group", "vertex"
        )
    )
    destinations = filter_nodes_by_type(
        topology.vertices, "catalog_table", "external_dataset"
    )
    reachable = count_reaching_origins(topology.data_arcs, origins, destinations)
    reachable = topology.named(
        topology.named(reachable, "node", "node_id", "node_type"),
        "nearest",
        "nearest_origin_id",
    )
    return reachable.selectExpr(
        "group AS tag",
        "node_id",
        "node_type",
        "origin_count",
        "hop",
        "nearest_origin_id",
    )


def impact_size_estimate(graph: Graph) -> DataFrame:
    """Return each node's exact number of direct dependents (`direct_count`) and estimated total (`impact_size`).

    Enumerating all dependents would require one row per node pair. Instead, each node holds a fixed-size HyperLogLog
    sketch and merges its successors' sketches, as in Boldi, Rosa and Vigna, "HyperANF" (2011).
    """
    topology = Topology.of(graph)
    arcs = topology.data_arcs.filter("tail != head").select("tail", "head").distinct()
    # Hash node IDs to keep estimates deterministic, since vertex numbers depend on partitioning.
    initial_sketches = topology.vertices.groupBy("vertex").agg(
        hll_sketch_agg(xxhash64("node_id"), _HLL_LG_CONFIG_K)
    )
    merged_sketches = propagate_values(
        reverse_arcs(arcs),
        initial_sketches.toDF("node", "value"),
        hll_union_agg,
        _has_sketch_changed,
    )
    estimates = merged_sketches.select("node", _estimate_cardinality("value") - 1).toDF(
        "vertex", "estimate"
    )
    dependent_counts = (
        arcs.groupBy("tail")
        .count()
        .toDF("vertex", "direct_count")
        .join(estimates, "vertex")
    )
    nodes_with_counts = topology.vertices.join(
        dependent_counts, "vertex", "left"
    ).fillna({"direct_count": 0})
    return nodes_with_counts.selectExpr(
        "node_id",
        "node_type",
        "direct_count",
        "greatest(direct_count, estimate) AS impact_size",
    )


def _has_sketch_changed(before: Column, after: Column) -> Column:
    """Compare sketches via union: equal sketches may serialize differently, but a no-op union preserves the layout."""
    return hll_union(before, after) != hll_union(before, before)


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate a sketch's cardinality, applying a self-union first so insertion order does not affect the result."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
