"""Compute activity status and throughput metrics for each node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, try_sum, upper, when

from rillmap.functions.json_text import attribute
from rillmap.functions.text import substring_after_last, null_to_empty
from rillmap.model import Graph
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import (
    get_earliest_by_key,
    get_latest_by_key,
    union_all,
)
from rillmap.operators.telemetry import COUNTERS

ACTIVITY_METRICS = (*COUNTERS, "total_lag", "active")

# States in which consumer groups and ksql queries, respectively, count as active.
_ACTIVE_GROUP_STATES = ("STABLE", "Stable")
_ACTIVE_QUERY_STATES = ("RUNNING", "ACTIVE")

# Flink statements have no cluster, so their join key ignores the cluster that reported the telemetry.
_CLUSTER_JOIN_KEY_EXPR = (
    "IF(resource_type = 'flink', '', cluster_id) AS matched_cluster"
)


def _get_telemetry_keys(graph: Graph) -> DataFrame:
    """Return each node's telemetry join keys in priority order. Lake tables inherit their source topic's keys."""
    node_type = col("node_type")
    preferred_key = (
        when(node_type == "kafka_topic", substring_after_last("qualified_name", ":"))
        .when(node_type == "connector", attribute("confluent_id"))
        .otherwise(col("qualified_name"))
    )
    node_keys = filter_nodes_by_type(
        graph.nodes, "kafka_topic", "connector", "flink_job"
    ).select(
        "node_id",
        "node_type",
        "cluster_id",
        expr(
            "decode(node_type, 'kafka_topic', 'topic', 'flink_job', 'flink', node_type) AS resource_type"
        ),
        array(preferred_key, "display_name").alias("keys"),
    )
    topics = (
        node_keys.filter("node_type = 'kafka_topic'")
        .drop("node_type")
        .withColumnRenamed("node_id", "src_id")
    )
    table_edges = graph.edges.filter("edge_type = 'materializes'").selectExpr(
        "src_id", "dst_id AS node_id", "seq"
    )
    lake_tables = filter_nodes_by_type(graph.nodes, "tableflow_table").select(
        "node_id", "node_type"
    )
    inherited_keys = get_latest_by_key(
        table_edges.join(lake_tables, "node_id").join(topics, "src_id"),
        ["node_id"],
        "seq",
        "src_id",
    )
    return node_keys.unionByName(inherited_keys.drop("seq", "src_id"))


def get_node_throughput(graph: Graph, summary: DataFrame) -> DataFrame:
    """Return the best-matching `compute_throughput` row, if any, per topic, connector, Flink job and lake table."""
    join_keys = ["resource_type", "matched_cluster", "resource_key"]
    metrics = get_latest_by_key(
        summary.selectExpr("*", _CLUSTER_JOIN_KEY_EXPR), join_keys, "cluster_id"
    )
    candidates = _get_telemetry_keys(graph).selectExpr(
        "node_id",
        "node_type",
        "resource_type",
        _CLUSTER_JOIN_KEY_EXPR,
        "posexplode(keys) AS (preference, resource_key)",
    )
    matched = candidates.join(metrics, join_keys).selectExpr(
        "node_id",
        "node_type",
        "IF(resource_type = 'topic', received_bytes, NULL) AS received_bytes",
        "IF(resource_type = 'topic', sent_bytes, NULL) AS sent_bytes",
        "received_records",
        "sent_records",
        "active",
        "preference",
    )
    return get_earliest_by_key(matched, ["node_id"], "preference").drop("preference")


def compute_consumer_lag(graph: Graph) -> DataFrame:
    """Return `(node_id, total_lag, active)` per consumer group. A group is active if it has lag or is stable."""
    memberships = drop_dangling_edges(graph).edges.filter("edge_type = 'member_of'")
    total_lag = try_sum(attribute("max_lag").try_cast("bigint"))
    lags = memberships.groupBy("src_id").agg(total_lag).toDF("node_id", "total_lag")
    groups = filter_nodes_by_type(graph.nodes, "consumer_group").select(
        "node_id",
        null_to_empty(attribute("state")).isin(*_ACTIVE_GROUP_STATES).alias("stable"),
    )
    totals = groups.join(lags, "node_id", "left").fillna({"total_lag": 0})
    return totals.selectExpr(
        "node_id", "total_lag", "stable OR total_lag > 0 AS active"
    )


def get_query_activity(nodes: DataFrame) -> DataFrame:
    """Return `(node_id, active)` for each ksql query, based on its state."""
    is_active = upper(null_to_empty(attribute("state"))).isin(*_ACTIVE_QUERY_STATES)
    return filter_nodes_by_type(nodes, "ksqldb_query").select(
        "node_id", is_active.alias("active")
    )


def get_platform_activity(graph: Graph, summary: DataFrame) -> DataFrame:
    """Return `node_id` and the applicable `ACTIVITY_METRICS` for each platform node with activity data."""
    return union_all(
        [
            get_node_throughput(graph, summary),
            compute_consumer_lag(graph),
            get_query_activity(graph.nodes),
        ]
    )


def get_table_activity(freshness: DataFrame) -> DataFrame:
    """Convert `compute_catalog_freshness` output to activity metrics, skipping tables with unknown activity."""
    return freshness.filter("active IS NOT NULL").selectExpr(
        "node_id",
        "double(row_count) AS received_records",
        "double(byte_count) AS received_bytes",
        "active",
    )
