"""Extract the lake tables materialized from topics and the catalog tables they are synced to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, translate, when

from rillmap.functions.identifiers import (
    bigquery_table_name,
    catalog_table_id,
    platform_id,
)
from rillmap.functions.json_text import json_object, named_struct
from rillmap.functions.text import (
    first_non_empty,
    compact_array,
    null_to_empty,
    format_template,
)
from rillmap.model import GLUE, GOOGLE, UNITY, Graph
from rillmap.operators.extract.crawl import filter_items_by_kind, build_platform_nodes
from rillmap.operators.relational import get_latest_by_key, union_all
from rillmap.sources.documents import with_parsed_column

DEFAULT_UNITY_CATALOG = "confluent_tableflow"


def _parse_listings(crawl: DataFrame) -> DataFrame:
    items = filter_items_by_kind(crawl, "tableflow_topic").withColumn(
        "topic_name", first_non_empty("tableflow.display_name", "item_name")
    )
    qualified_name = format_template("{cluster_id}.{topic_name}")
    columns = {
        "table_id": platform_id("tableflow_table", qualified_name),
        "topic_id": platform_id("kafka_topic", "topic_name"),
        "qualified_name": qualified_name,
        "display_name": format_template("{topic_name} (tableflow)"),
        "table_formats": compact_array("tableflow.table_formats"),
        "storage_kind": null_to_empty("tableflow.storage_kind"),
        "phase": null_to_empty("item_state"),
    }
    valid_items = items.filter("topic_name IS NOT NULL AND cluster_id != ''")
    return valid_items.withColumns(columns).select(
        *columns, "seq", "environment_id", "cluster_id", "topic_name"
    )


def extract_lake_tables(crawl: DataFrame) -> DataFrame:
    """Return the latest record for each lake table, with the ID of its source topic, which may not exist."""
    return get_latest_by_key(
        _parse_listings(crawl).drop("environment_id", "cluster_id", "topic_name"),
        ["table_id"],
        "seq",
    ).drop("seq")


def _build_unity_table_node() -> Column:
    catalog = coalesce("catalog_name", lit(DEFAULT_UNITY_CATALOG))
    table = translate("topic_name", ".", "_")
    name = format_template(
        "{catalog}.{cluster_id}.{table}", catalog=catalog, table=table
    )
    return _table(
        UNITY,
        "databricks",
        name,
        name,
        json_object(catalog_name=catalog, schema_name="cluster_id", table_name=table),
    )


def _build_glue_table_node() -> Column:
    database = coalesce("database_name", "cluster_id")
    name = format_template("glue://{database}/{topic_name}", database=database)
    display_name = format_template("{database}.{topic_name} (glue)", database=database)
    return _table(
        GLUE,
        "aws",
        name,
        display_name,
        json_object(database=database, table_name="topic_name"),
    )


def _build_bigquery_table_node() -> Column:
    name_parts = {
        "project_id": coalesce("project_id", lit("unknown")),
        "dataset_id": coalesce("dataset_id", "cluster_id"),
        "table_name": bigquery_table_name("topic_name"),
    }
    name = format_template("{project_id}.{dataset_id}.{table_name}", **name_parts)
    return _table(GOOGLE, "google", name, name, json_object(**name_parts))


def _table(
    catalog_type: str,
    system_type: str,
    name: Column,
    display_name: Column,
    attributes: Column,
) -> Column:
    return named_struct(
        node_id=catalog_table_id(catalog_type, name),
        system_type=lit(system_type),
        node_type=lit("catalog_table"),
        catalog_type=lit(catalog_type),
        qualified_name=name,
        display_name=display_name,
        attributes=attributes,
    )


def extract_synced_tables(crawl: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one catalog table node, with its `tableflow_id`, per listing and integration supporting its format."""
    integrations = clusters.selectExpr(
        "cluster_id", "inline(array_distinct(integrations))"
    )
    listings = _parse_listings(crawl).selectExpr(
        "table_id AS tableflow_id",
        "seq",
        "environment_id",
        "cluster_id",
        "topic_name",
        "table_formats",
    )
    kind = col("kind")
    table_node = (
        when(
            kind.isin("Unity", UNITY) & array_contains("table_formats", "DELTA"),
            _build_unity_table_node(),
        )
        .when(
            kind.isin("AwsGlue", GLUE) & array_contains("table_formats", "ICEBERG"),
            _build_glue_table_node(),
        )
        .when(kind == GOOGLE, _build_bigquery_table_node())
    )
    synced_tables = with_parsed_column(
        listings.join(integrations, "cluster_id"), "synced", table_node
    ).filter("synced IS NOT NULL")
    return synced_tables.select(
        "tableflow_id", "seq", "environment_id", "cluster_id", "synced.*"
    )


def observe_lake_tables(crawl: DataFrame, clusters: DataFrame) -> Graph:
    """Build the table nodes and the `materializes` edges from topic to lake table to catalog table."""
    listings = _parse_listings(crawl)
    synced_tables = extract_synced_tables(crawl, clusters)
    lake_nodes = build_platform_nodes(
        listings,
        "tableflow_table",
        "qualified_name",
        display_name=col("display_name"),
        attributes=json_object(
            table_formats="table_formats", storage_kind="storage_kind", phase="phase"
        ),
    )
    endpoints = listings.select("seq", "topic_id", "table_id").union(
        synced_tables.select("seq", "tableflow_id", "node_id")
    )
    edges = endpoints.toDF("seq", "src_id", "dst_id").withColumn(
        "edge_type", lit("materializes")
    )
    return Graph(union_all([lake_nodes, synced_tables.drop("tableflow_id")]), edges)
