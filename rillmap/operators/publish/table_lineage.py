"""Upstream lineage metadata for Unity Catalog and Glue tables: ancestor rows, properties and parameters."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    translate,
)

from rillmap.functions.json_text import parse_json_strict
from rillmap.functions.text import (
    filled,
    default_if_empty,
    is_non_empty,
    null_to_empty,
    format_template,
)
from rillmap.functions.times import to_utc, timestamp_literal
from rillmap.model import GLUE, UNITY, Graph
from rillmap.operators.enrich.catalog_details import with_catalog_details
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.graph.selection import (
    filter_catalog_tables,
    filter_nodes_by_type,
)
from rillmap.operators.graph.traversal import ancestors, find_ancestors_with_edges
from rillmap.operators.publish.chains import (
    STEP_TYPES,
    chain_json,
    build_table_comments,
    upstream_chain,
)
from rillmap.operators.relational import aggregate
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed, materialize_with_metrics

PROPERTY_PREFIX = "lineage."

# Maximum bytes of chain JSON that each catalog accepts in a single property.
UNITY_CHAIN_BYTES = 3 * 1024
GLUE_CHAIN_BYTES = 64 * 1024

_BYTES_PER_SALT = 4 * 2**20
_GLUE_DEFINITION_FIELDS = (
    "owner",
    "table_type",
    "storage_location",
    "column_list",
    "partition_keys",
)


def filter_unity_tables(nodes: DataFrame) -> DataFrame:
    """Return the nodes that represent Unity Catalog tables."""
    return filter_catalog_tables(nodes, UNITY, "databricks")


def filter_glue_tables(nodes: DataFrame) -> DataFrame:
    """Return the nodes that represent Glue tables."""
    return filter_catalog_tables(nodes, GLUE, "aws")


@dataclass(frozen=True)
class TableLineage:
    """The `tables` that have ancestors, with their `ancestry` and `chain`, computed once for all published outputs."""

    tables: DataFrame
    ancestry: DataFrame
    chain: DataFrame

    @classmethod
    def of(
        cls, graph: Graph, tables: DataFrame, in_full: bool = False
    ) -> "TableLineage":
        """Trace ancestors in `STEP_TYPES` or, if `in_full` is set, ancestors of all types with their edges."""
        ancestry = (
            find_ancestors_with_edges(graph, tables)
            if in_full
            else ancestors(graph, tables, STEP_TYPES)
        )
        sources = graph.nodes.selectExpr(
            "node_id AS source_id",
            "qualified_name AS source_name",
            "display_name AS source_label",
            "system_type AS source_system",
        )
        ancestry = checkpointed(ancestry.join(sources, "source_id"))
        dst_ids = (
            drop_dangling_edges(graph)
            .edges.filter("src_id != dst_id")
            .selectExpr("dst_id AS node_id")
            .distinct()
        )
        tables_with_ancestors, chain = run_concurrently(
            graph.spark,
            lambda: checkpointed(
                tables.drop("attributes").join(dst_ids, "node_id", "semi")
            ),
            lambda: checkpointed(
                upstream_chain(graph, ancestry).drop("sql_text", "fields")
            ),
        )
        return cls(tables_with_ancestors, ancestry, chain)


def ancestor_rows(lineage: TableLineage, as_of: datetime) -> tuple[DataFrame, int]:
    """Return one row per table and ancestor, and the largest chain's size in bytes. Requires `in_full` lineage.

    Every row repeats its table's whole chain, so output size is quadratic in the number of ancestors. The narrow rows
    are therefore salted in proportion to the expected output size, and the chain is joined last, after all shuffles.
    """
    tables = lineage.tables.select(
        col("node_id").alias("table_id"),
        col("qualified_name").alias("uc_table"),
        null_to_empty("environment_id").alias("environment_id"),
        null_to_empty("cluster_id").alias("cluster_id"),
    )
    spark = tables.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_salts = expr(
        f"int(least(ceil(count * octet_length(chain_json) / {_BYTES_PER_SALT}), {16 * num_partitions}))"
    )
    chains = tables.join(chain_json(lineage.tables, lineage.chain), "table_id")
    chains = chains.join(
        lineage.ancestry.groupBy("table_id").count(), "table_id"
    ).withColumn("ways", num_salts)
    chains, metrics = materialize_with_metrics(
        chains, longest=expr("coalesce(max(octet_length(chain_json)), 0)")
    )
    salted = lineage.ancestry.join(
        chains.filter("ways > 1").select("table_id", "ways"), "table_id", "left"
    )
    salted = salted.withColumn("salt", expr("pmod(hash(source_id), coalesce(ways, 1))"))
    replicated = chains.withColumn("salt", expr("explode(sequence(0, ways - 1))"))
    # Use a fixed partition count: the join inputs are small, so AQE would otherwise coalesce the salted partitions.
    join_keys = ["table_id", "salt"]
    rows = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    rows = rows.withColumn("synced_at", timestamp_literal(as_of)).selectExpr(
        "table_id",
        "source_id",
        "uc_table",
        "source_type",
        "source_name",
        "source_system",
        "edge_type",
        "environment_id",
        "cluster_id",
        "hop AS hop_distance",
        "'' AS full_path",
        "chain_json",
        "synced_at",
    )
    return rows, metrics["longest"]


def _build_lineage_properties(
    lineage: TableLineage, as_of: datetime, max_chain_bytes: int, prefix: str
) -> DataFrame:
    """Return `(table_id, qualified_name, properties)`. Properties that do not apply have null values in the map."""

    def concat_names_by_hop(source_type: str, name_col: str) -> Column:
        sources_sql = f"collect_list(IF(source_type = '{source_type}', struct(hop, {name_col} AS name), NULL))"
        return expr(f"concat_ws(',', sort_array({sources_sql}).name)")

    sources = aggregate(
        lineage.ancestry,
        ["table_id"],
        topics=concat_names_by_hop("kafka_topic", "source_name"),
        connectors=concat_names_by_hop("connector", "source_label"),
    )
    values = {
        "source_topics": null_to_empty("topics"),
        "source_connectors": null_to_empty("connectors"),
        "upstream_chain": expr("IF(hops_kept > 0 OR truncated, chain_json, NULL)"),
        "upstream_truncated": expr("IF(truncated, 'true', NULL)"),
        "pipeline_type": lit("tableflow"),
        "last_synced": lit(to_utc(as_of).isoformat()),
        "environment_id": null_to_empty("environment_id"),
        "cluster_id": null_to_empty("cluster_id"),
    }
    properties = map_from_arrays(
        lit([prefix + key for key in values]), array(*values.values())
    )
    tables = lineage.tables.withColumnRenamed("node_id", "table_id").join(
        sources, "table_id", "left"
    )
    return tables.join(
        chain_json(lineage.tables, lineage.chain, max_chain_bytes), "table_id"
    ).select("table_id", "qualified_name", properties.alias("properties"))


def build_unity_properties(
    lineage: TableLineage, as_of: datetime, prefix: str = PROPERTY_PREFIX
) -> DataFrame:
    """Return `(table_id, qualified_name, property_key, property_value)` for every property with a non-empty value."""
    properties = _build_lineage_properties(lineage, as_of, UNITY_CHAIN_BYTES, prefix)
    exploded = properties.select(
        "*", explode("properties").alias("property_key", "property_value")
    )
    return exploded.filter(is_non_empty("property_value")).drop("properties")


def build_glue_updates(
    lineage: TableLineage,
    catalog_items: DataFrame,
    as_of: datetime,
    prefix: str = PROPERTY_PREFIX,
) -> DataFrame:
    """Build Glue table definitions with lineage properties upserted into `parameters`.

    Definitions are complete because Glue replaces them entirely. `matched` is false for tables not in the catalog.
    """
    existing_params = parse_json_strict("parameters", "MAP<STRING, STRING>")
    merged_params = map_zip_with(
        coalesce(existing_params, create_map()),
        "properties",
        lambda _, old, new: coalesce(new, old),
    )
    table_details = with_catalog_details(
        lineage.tables, catalog_items, *_GLUE_DEFINITION_FIELDS, "parameters"
    )
    return (
        table_details.selectExpr(
            "node_id AS table_id", "matched", *_GLUE_DEFINITION_FIELDS, "parameters"
        )
        .join(
            _build_lineage_properties(lineage, as_of, GLUE_CHAIN_BYTES, prefix),
            "table_id",
        )
        .join(
            build_table_comments(lineage.tables, lineage.chain, as_of).drop(
                "qualified_name"
            ),
            "table_id",
        )
        .withColumn(
            "parameters", map_filter(merged_params, lambda _, value: isnotnull(value))
        )
        .withColumnRenamed("comment", "description")
        .drop("properties")
    )


def build_external_lineage_pairs(graph: Graph) -> DataFrame:
    """Pair each topic, represented as a Unity Catalog external object, with every downstream Unity table."""
    tables = filter_unity_tables(graph.nodes)
    object_name = format_template(
        "confluent_{environment}_{topic}",
        environment=translate(default_if_empty("environment_id", "noenv"), "-", "_"),
        topic=translate("qualified_name", ".-", "__"),
    )
    scope_suffix = format_template(
        " (env {environment}, cluster {cluster})",
        environment=filled("environment_id"),
        cluster=filled("cluster_id"),
    )
    topics = filter_nodes_by_type(graph.nodes, "kafka_topic").select(
        col("node_id").alias("topic_id"),
        object_name.alias("object_name"),
        format_template(
            "Confluent topic {qualified_name}{place}", place=null_to_empty(scope_suffix)
        ).alias("description"),
        "url",
    )
    pairs = ancestors(graph, tables, ["kafka_topic"]).selectExpr(
        "table_id", "source_id AS topic_id"
    )
    table_names = tables.selectExpr("node_id AS table_id", "qualified_name AS uc_table")
    return pairs.join(table_names, "table_id").join(topics, "topic_id")
