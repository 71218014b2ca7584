"""Queries over raw crawl data in the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rillmap.functions.text import join_with_commas
from rillmap.operators.analysis import column_impact, schema_evolution
from rillmap.operators.analysis import column_lineage as columns
from rillmap.operators.extract import connectors, lake_tables, schemas, sql_jobs, topics
from rillmap.operators.extract.assemble import build_graph
from rillmap.operators.extract.crawl import filter_named_items
from rillmap.operators.graph.integrity import (
    split_dangling_edges,
    build_integrity_warnings,
)
from rillmap.plans import extract
from rillmap.queries.common import AS_OF
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_full_crawl, read_table
from rillmap.sources.scratch import scratch_folder


def _read_crawl_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_items")


def _connector_listings(spark: SparkSession, folder: str) -> DataFrame:
    return connectors.parse_connector_listings(_read_crawl_items(spark, folder))


def extract_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the full lineage graph, then return each node with its in-degree and out-degree."""
    output = scratch_folder(spark, "extract")
    extract.extract_graph(spark, folder, output, AS_OF)
    graph = read_graph(spark, output)
    endpoints = graph.edges.selectExpr(
        "stack(2, dst_id, true, src_id, false) AS (node_id, incoming)"
    )
    degrees = endpoints.groupBy("node_id").agg(
        expr("count_if(incoming) AS in_edges"),
        expr("count_if(NOT incoming) AS out_edges"),
    )
    return (
        graph.nodes.select("node_id", "node_type", "environment_id")
        .join(degrees, "node_id", "left")
        .fillna(0)
    )


def extract_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and publish lineage from the crawl, then return each catalog table's ancestors with hop counts."""
    output = scratch_folder(spark, "extract")
    extract.extract_and_publish(spark, folder, output, AS_OF)
    return extract.read_ancestors(spark, output).select(
        "table_id", "source_id", "catalog_type", "source_type", "hop"
    )


def extraction_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings for orphan nodes and for dangling edges dropped during extraction."""
    return build_integrity_warnings(
        *split_dangling_edges(
            build_graph(
                _read_crawl_items(spark, folder),
                read_table(spark, folder, "clusters"),
                AS_OF,
            )
        )
    )


def topic_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user topics in each environment."""
    return topics.build_topic_inventory(_read_crawl_items(spark, folder))


def consumer_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics each consumer group reads, with the maximum partition lag."""
    return topics.extract_consumer_memberships(_read_crawl_items(spark, folder))


def apply_governance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the owner, description and classification tags of each user topic."""
    return topics.get_topic_governance(_read_crawl_items(spark, folder)).withColumn(
        "tags", join_with_commas("tags")
    )


def classify_connectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each connector as a source or sink and list the topics it references."""
    return connectors.classify_connectors(
        _connector_listings(spark, folder)
    ).withColumn("topics", join_with_commas("topics"))


def external_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the external buckets, databases and services that connectors read or write."""
    return connectors.extract_external_datasets(_connector_listings(spark, folder))


def connector_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges between connectors and their topics, external datasets and dead-letter topics."""
    return connectors.build_connector_edges(_connector_listings(spark, folder))


def dead_letter_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead-letter topic of each sink connector."""
    edges = connectors.build_connector_edges(_connector_listings(spark, folder))
    return edges.filter("dead_letter").selectExpr(
        "src_id AS connector_id", "dst_id AS topic_id"
    )


def warehouse_sink_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target BigQuery table for each warehouse sink and source topic."""
    tables = connectors.extract_warehouse_sink_tables(
        _connector_listings(spark, folder)
    )
    return tables.select("connector_id", "table_id", "qualified_name", "source_topic")


def materialization_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics materialized as lake tables."""
    return lake_tables.extract_lake_tables(_read_crawl_items(spark, folder)).withColumn(
        "table_formats", join_with_commas("table_formats")
    )


def catalog_table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Unity, Glue and BigQuery tables that each lake table is synced to."""
    synced_tables = lake_tables.extract_synced_tables(
        _read_crawl_items(spark, folder), read_table(spark, folder, "clusters")
    )
    return synced_tables.selectExpr(
        "tableflow_id", "node_id AS table_id", "catalog_type", "qualified_name"
    ).distinct()


def sql_table_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables each Flink statement reads and writes."""
    statements = filter_named_items(_read_crawl_items(spark, folder), "flink_statement")
    return sql_jobs.extract_table_references(statements).select(
        "seq", "role", "table_name"
    )


def table_topic_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each Flink table to its backing topic, per environment."""
    return sql_jobs.map_flink_tables_to_topics(_read_crawl_items(spark, folder))


def flink_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics each Flink job reads and writes."""
    return sql_jobs.build_flink_edges(_read_crawl_items(spark, folder))


def ksql_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics each ksql query reads and writes."""
    return sql_jobs.build_ksql_edges(_read_crawl_items(spark, folder))


def column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Map each SQL job output column to its source topic fields."""
    return columns.column_lineage(_read_crawl_items(spark, folder))


def schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-level fields in the latest version of each registered schema."""
    return schemas.schema_fields(_read_crawl_items(spark, folder))


def schema_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each schema subject with the topic inferred from its name."""
    latest_schemas = schemas.get_latest_schemas(_read_crawl_items(spark, folder))
    return latest_schemas.select(
        "node_id", "version", "schema_type", "field_count", "topic_id", "role"
    )


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return field additions, removals and type changes between consecutive versions of each subject."""
    changes = schema_evolution.detect_field_changes(_read_crawl_items(spark, folder))
    return changes.selectExpr(
        "* EXCEPT (old, new)", "old.type AS old_type", "new.type AS new_type"
    )


def schema_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """Return schema changes that break readers of the previous version, with field, reason and any topic consumers."""
    return schema_evolution.find_affected_consumers(
        _read_crawl_items(spark, folder)
    ).select(
        "environment_id",
        "subject",
        "version",
        "previous_version",
        "field_path",
        "reason",
        "topic_id",
        "consumer_id",
        "consumer_type",
    )


def breaking_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return downstream columns affected by breaking value schema changes, traced transitively through SQL jobs."""
    return column_impact.breaking_change_impact(read_full_crawl(spark, folder))
