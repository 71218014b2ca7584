"""Discover BigQuery lineage: queries that read known tables and the tables they write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract,
    split,
    when,
)

from rillmap.functions.identifiers import catalog_table_id, node_id
from rillmap.functions.json_text import json_object
from rillmap.functions.text import substring_after_last, filled
from rillmap.model import EDGE_KEY, GOOGLE, Graph
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.relational import aggregate, get_latest_by_key, union_all
from rillmap.sources.scratch import checkpointed

# Warehouse objects have no platform environment, so their ids use this placeholder.
_ENVIRONMENT = "main"
_TABLE_FQN_PATTERN = r"\Abigquery:([^.]+\.[^.]+\.[^.]+)\z"


def _resolve_link_endpoints(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Resolve both endpoints of each link whose source is a known table. `new_name` is set for unknown targets."""
    table_fqns = filter_catalog_tables(nodes, GOOGLE).selectExpr(
        "'bigquery:' || qualified_name AS address", "node_id"
    )
    known_tables = aggregate(table_fqns, ["address"], table_id=F.min("node_id"))
    new_name = when(
        isnull("known_id"), filled(regexp_extract("target_fqn", _TABLE_FQN_PATTERN, 1))
    )
    links = (
        catalog_items.filter("kind = 'link'")
        .selectExpr("item_name AS link", "bq_link.*")
        .join(known_tables.toDF("source_fqn", "source_id"), "source_fqn")
        .join(known_tables.toDF("target_fqn", "known_id"), "target_fqn", "left")
        .withColumn("new_name", new_name)
        .withColumn(
            "target_id",
            coalesce(
                "known_id", catalog_table_id(GOOGLE, "new_name", lit(_ENVIRONMENT))
            ),
        )
    )
    endpoints = links.selectExpr(
        "link",
        "stack(2, true, source_id, NULL, false, target_id, new_name) AS (is_read, table_id, new_name)",
    )
    return endpoints.filter("table_id IS NOT NULL").distinct()


def get_query_table_usage(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Return one row per process, link and table read or written. Follows one hop: new tables are never sources."""
    short_name = substring_after_last("item_name", "/")
    processes = catalog_items.filter("kind = 'process'").select(
        "seq",
        node_id("google:catalog_query", short_name, lit(_ENVIRONMENT)).alias(
            "query_id"
        ),
        coalesce(filled("bq_process.display_name"), short_name).alias("query_name"),
        col("item_name").alias("process_resource"),
        explode(array_distinct("bq_process.links")).alias("link"),
    )
    return get_latest_by_key(processes, ["query_id", "link"], "seq").join(
        _resolve_link_endpoints(nodes, catalog_items), "link"
    )


def build_query_edges(table_usage: DataFrame) -> DataFrame:
    """Build distinct `transforms` edges into and out of queries. `new_target` flags edges to new tables."""
    edges = table_usage.selectExpr(
        "*",
        "IF(is_read, table_id, query_id) AS src_id",
        "IF(is_read, query_id, table_id) AS dst_id",
        "'transforms' AS edge_type",
    )
    return edges.groupBy(EDGE_KEY).agg(
        expr("count(new_name) > 0 AS new_target"), F.min("seq").alias("seq")
    )


def discover_warehouse_queries(nodes: DataFrame, catalog_items: DataFrame) -> Graph:
    """Return query nodes and their new target tables, with the edges that connect them to the graph."""
    table_usage = checkpointed(get_query_table_usage(nodes, catalog_items))
    query_nodes = table_usage.withColumn(
        "attributes", json_object(process_resource="process_resource")
    ).selectExpr(
        "query_id AS node_id",
        "'catalog_query' AS node_type",
        "query_name AS qualified_name",
        "attributes",
        "seq",
    )
    parts = split("new_name", r"\.")
    attributes = json_object(
        project_id=parts[0], dataset_id=parts[1], table_name=parts[2], derived=lit(True)
    )
    new_tables = table_usage.filter("new_name IS NOT NULL").withColumn(
        "attributes", attributes
    )
    table_nodes = new_tables.selectExpr(
        "table_id AS node_id",
        "'catalog_table' AS node_type",
        "new_name AS qualified_name",
        "attributes",
        "seq",
    )
    discovered_nodes = get_latest_by_key(
        union_all([query_nodes, table_nodes]), ["node_id"], "seq"
    ).drop("seq")
    discovered_nodes = discovered_nodes.selectExpr(
        "*",
        "'google' AS system_type",
        f"'{GOOGLE}' AS catalog_type",
        "qualified_name AS display_name",
    )
    return Graph(discovered_nodes, build_query_edges(table_usage).drop("new_target"))
