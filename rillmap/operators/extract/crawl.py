"""Shared extractor helpers for filtering crawl items and building node and edge observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rillmap.functions.identifiers import platform_id
from rillmap.model import PLATFORM, Graph
from rillmap.operators.relational import union_all


def filter_items_by_kind(crawl: DataFrame, *kinds: str) -> DataFrame:
    """Return the crawl items of the given kinds."""
    return crawl.filter(col("kind").isin(*kinds))


def filter_named_items(crawl: DataFrame, *kinds: str) -> DataFrame:
    """Return the crawl items of the given kinds that have a non-empty name."""
    return filter_items_by_kind(crawl, *kinds).filter("item_name != ''")


def build_platform_nodes(
    items: DataFrame,
    node_type: str,
    name_column: str = "item_name",
    **overrides: Column
) -> DataFrame:
    """Build one node per row, in the row's environment and cluster. `overrides` add or replace node columns."""
    columns = {
        "node_id": platform_id(node_type, name_column),
        "system_type": lit(PLATFORM),
        "node_type": lit(node_type),
        "qualified_name": col(name_column),
        "display_name": col(name_column),
        "cluster_id": col("cluster_id"),
        **overrides,
    }
    return items.withColumns(columns).select("seq", "environment_id", *columns)


def null_cluster_id() -> Column:
    """Return a null `cluster_id` for environment-scoped nodes."""
    return lit(None).cast("string")


def build_topic_edges(topic_usage: DataFrame) -> DataFrame:
    """Add `src_id` and `dst_id` to rows where `job_id` consumes or produces `topic_name`."""
    return topic_usage.withColumn(
        "topic_id", platform_id("kafka_topic", "topic_name")
    ).selectExpr(
        *topic_usage.columns,
        "IF(edge_type = 'consumes', topic_id, job_id) AS src_id",
        "IF(edge_type = 'consumes', job_id, topic_id) AS dst_id",
    )


def build_job_topic_graph(jobs: DataFrame, topic_usage: DataFrame) -> Graph:
    """Build a graph of jobs and their topics. Topics get placeholder nodes, since the crawl may not list them."""
    nodes = union_all(
        [jobs, build_platform_nodes(topic_usage, "kafka_topic", "topic_name")]
    )
    return Graph(
        nodes,
        build_topic_edges(topic_usage).select(
            "seq", "src_id", "dst_id", "edge_type", "confidence"
        ),
    )
