"""Queries that use lineage to answer operational questions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from rillmap.operators.analysis import diagnosis, impact, schema_evolution, suggestions
from rillmap.operators.enrich.catalog_details import compute_catalog_freshness
from rillmap.queries.common import AS_OF, LOOKBACK_HOURS, read_node_throughput
from rillmap.sources.audit_log import parse_audit_messages
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from rillmap.sources.scratch import checkpointed

logger = logging.getLogger(__name__)


def deleted_topic_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream nodes affected by each topic deletion in the audit log."""
    audit_events = parse_audit_messages(read_table(spark, folder, "audit_messages"))
    return impact.get_deleted_topic_impact(read_graph(spark, folder), audit_events)


def sensitive_tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables and external systems that receive data from topics tagged as personal or sensitive."""
    return impact.sensitive_tag_reach(read_graph(spark, folder))


def impact_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of downstream dependents of each node, to rank changes by risk."""
    return impact.impact_size_estimate(read_graph(spark, folder))


def stale_table_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest idle node upstream of each stale catalog table."""
    graph = read_graph(spark, folder)
    freshness = compute_catalog_freshness(
        graph.nodes, read_table(spark, folder, "catalog_items"), AS_OF, LOOKBACK_HOURS
    )
    return diagnosis.find_stale_table_causes(
        graph, freshness, read_node_throughput(spark, folder)
    )


def source_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest path from each external source to each catalog table it reaches."""
    return diagnosis.source_paths(read_graph(spark, folder)).withColumn(
        "route", array_join("route", " > ")
    )


def unused_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics with no consumers, and whether they still receive writes."""
    return diagnosis.find_unused_topics(
        read_graph(spark, folder), read_node_throughput(spark, folder)
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that differ between a topic's value schema and the catalog tables derived from that topic."""
    return schema_evolution.detect_schema_drift(
        read_graph(spark, folder), read_table(spark, folder, "catalog_items")
    )


def suggest_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest other topics that each consumer group likely reads. Every fifth link is held out to log recall."""
    graph = read_graph(spark, folder)
    links = suggestions.get_membership_links(graph)
    is_held_out = col("seq") % 5 == 0
    suggested_links = checkpointed(
        suggestions.suggest_memberships(graph, links.filter(~is_held_out))
    )
    logger.info(
        "share of held-out links suggested: %s",
        suggestions.compute_recall(suggested_links, links.filter(is_held_out)),
    )
    return suggested_links
