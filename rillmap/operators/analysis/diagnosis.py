"""Upstream analysis: root causes of stale tables, source-to-table paths, and unused topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, count_distinct, expr, posexplode

from rillmap.functions.json_text import attribute
from rillmap.model import Graph
from rillmap.operators.graph.arrivals import count_reaching_origins
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.graph.propagation import (
    vertices_to_seeds,
    prune_arcs_to_targets,
    breadth_first_search,
)
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.graph.topology import Topology
from rillmap.operators.graph.traversal import MAX_ANCESTOR_HOPS
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed


def find_stale_table_causes(
    graph: Graph,
    freshness: DataFrame,
    throughput: DataFrame,
    max_hops: int = MAX_ANCESTOR_HOPS,
) -> DataFrame:
    """Return the number of idle upstream nodes, and the nearest one, for each table marked inactive in `freshness`.

    `throughput` is the output of `get_node_throughput`. Nodes without telemetry are not considered possible causes.
    """
    idle_nodes = filter_nodes_by_type(
        throughput, "kafka_topic", "connector", "flink_job"
    ).filter("NOT active")
    stale_tables, idle_node_ids, topology = run_concurrently(
        graph.spark,
        lambda: checkpointed(
            freshness.filter("NOT active").select("node_id", "modified_at")
        ),
        lambda: checkpointed(idle_nodes.select("node_id")),
        lambda: Topology.of(graph),
    )
    origins = topology.among(idle_node_ids).selectExpr("'idle' AS group", "vertex")
    causes = count_reaching_origins(
        topology.data_arcs, origins, topology.among(stale_tables), max_hops
    )
    causes = topology.named(
        topology.named(causes, "nearest", "suspect_id", "suspect_type"),
        "node",
        "node_id",
    )
    return stale_tables.join(causes, "node_id", "left").selectExpr(
        "node_id AS table_id",
        "modified_at",
        "coalesce(origin_count, 0) AS suspect_count",
        "suspect_id",
        "suspect_type",
        "hop",
    )


def source_paths(graph: Graph) -> DataFrame:
    """Return a shortest path `(source_id, table_id, hop, route)` from each external dataset to each downstream table.

    `route` is an array of node IDs. Ties are broken by the lowest ID at the first point where the paths diverge.
    """
    topology = Topology.of(graph)
    seeds = vertices_to_seeds(topology.of_type("external_dataset")).withColumn(
        "label", array("node")
    )
    tables = topology.of_type("catalog_table")
    reachable = breadth_first_search(
        prune_arcs_to_targets(topology.data_arcs, tables),
        seeds,
        label=expr("label || array(head)"),
    )
    reachable_tables = reachable.join(
        tables.selectExpr("vertex AS node"), "node", "semi"
    )
    path_nodes = reachable_tables.select(
        "seed", "node", "hop", posexplode("label").alias("position", "stop")
    )
    paths = topology.named(path_nodes, "stop", "stop_id").groupBy("seed", "node", "hop")
    paths = paths.agg(
        expr("sort_array(collect_list(struct(position, stop_id))).stop_id AS route")
    )
    return paths.selectExpr(
        "route[0] AS source_id", "route[hop] AS table_id", "hop", "route"
    )


def find_unused_topics(graph: Graph, throughput: DataFrame) -> DataFrame:
    """Return topics with no consumers, with their producer count and `traffic` status (active, idle or unmeasured)."""
    usage_edges = drop_dangling_edges(graph).edges.selectExpr(
        "IF(edge_type IN ('member_of', 'produces'), dst_id, src_id) AS node_id",
        "IF(edge_type = 'produces', src_id, NULL) AS writer_id",
        "edge_type IN ('consumes', 'transforms', 'materializes', 'member_of') AS reads",
    )
    usage = usage_edges.groupBy("node_id").agg(
        count_distinct("writer_id").alias("writer_count"),
        bool_or("reads").alias("is_read"),
    )
    topics = filter_nodes_by_type(graph.nodes, "kafka_topic").select(
        "node_id", attribute("role").eqNullSafe("dlq").alias("dead_letter")
    )
    unused_topics = topics.join(usage, "node_id", "left").filter("is_read IS NOT TRUE")
    return unused_topics.join(throughput, "node_id", "left").selectExpr(
        "node_id",
        "coalesce(writer_count, 0) AS writer_count",
        "dead_letter",
        "received_bytes",
        "received_records",
        "CASE active WHEN true THEN 'active' WHEN false THEN 'idle' ELSE 'unmeasured' END AS traffic",
    )
