"""Mapping graph nodes to OpenLineage datasets and jobs, each with a namespace, a name and facets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullif,
    size,
    when,
)

from rillmap.functions.json_text import (
    attribute,
    coalesce_attributes,
    json_object,
    named_struct,
)
from rillmap.functions.text import (
    default_if_empty,
    is_non_empty,
    compact_array,
    sorted_distinct,
    format_template,
)
from rillmap.model import DATASET_TYPES, JOB_TYPES, SQL_JOB_TYPES, Graph, graph_scope
from rillmap.operators.graph.columns import get_linked_schemas
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import aggregate

PRODUCER = "urn:rillmap"

# Published schema URLs for the standard facets emitted here.
_FACET_SCHEMAS = {
    "schema": "https://openlineage.io/spec/facets/1-0-1/SchemaDatasetFacet.json",
    "dataSource": "https://openlineage.io/spec/facets/1-0-0/DatasourceDatasetFacet.json",
    "sql": "https://openlineage.io/spec/facets/1-0-0/SQLJobFacet.json",
    "documentation": "https://openlineage.io/spec/facets/1-0-0/DocumentationJobFacet.json",
}
_CUSTOM_FACET_SCHEMA = (
    "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/BaseFacet"
)


def build_cluster_namespace(scheme: Column) -> Column:
    """Build a node's `<scheme>://<environment>/<cluster>` namespace."""
    return format_template(
        "{scheme}://{environment}/{cluster}",
        scheme=scheme,
        environment=_environment_or_default(),
        cluster=_cluster_or_default(),
    )


def extract_entities(nodes: DataFrame) -> DataFrame:
    """Return dataset and job nodes with added `entity` (`dataset` or `job`) and `namespace` columns."""

    def get_attribute_or_default(key: str, default: Column) -> Column:
        return coalesce(attribute(key), default)

    system_type = col("system_type")
    databricks_namespace = format_template(
        "databricks://{workspace}",
        workspace=get_attribute_or_default("workspace_url", lit("default")),
    )
    aws_namespace = format_template(
        "aws://{region}/{database}",
        region=get_attribute_or_default("aws_region", lit("us-east-1")),
        database=get_attribute_or_default("database", _cluster_or_default()),
    )
    google_namespace = format_template(
        "google://{project}/{dataset}",
        project=get_attribute_or_default("project_id", _environment_or_default()),
        dataset=get_attribute_or_default("dataset_id", _cluster_or_default()),
    )
    namespace = (
        when(system_type == "databricks", databricks_namespace)
        .when(system_type == "aws", aws_namespace)
        .when(system_type == "google", google_namespace)
        .otherwise(build_cluster_namespace(system_type))
    )
    entity = when(col("node_type").isin(*JOB_TYPES), "job").otherwise("dataset")
    return filter_nodes_by_type(nodes, *DATASET_TYPES, *JOB_TYPES).withColumns(
        {"entity": entity, "namespace": namespace}
    )


def build_entities_with_facets(
    graph: Graph, producer: str = PRODUCER, parsed_nodes: DataFrame | None = None
) -> DataFrame:
    """Return the `extract_entities` rows with `facets` (JSON), `facet_names`, `field_count` and `partition_count`.

    `parsed_nodes` is passed through to `get_linked_schemas`.
    """
    join_keys = [*graph_scope(graph.nodes), "node_id"]
    # Partial aggregation does not shrink lists, so repartition by node to share one shuffle between the groupBy and the join.
    schemas = aggregate(
        get_linked_schemas(graph, parsed_nodes)
        .withColumnRenamed("src_id", "node_id")
        .repartition(*join_keys),
        join_keys,
        field_count=F.sum(size("fields")),
        fields=expr(
            "flatten(sort_array(collect_list(struct(seq, dst_id, fields))).fields)"
        ),
    )
    field_count = expr("IF(entity = 'dataset', int(coalesce(field_count, 0)), NULL)")
    facet_names, facets = [], {}
    for name, (condition, facet_fields) in _get_facet_definitions().items():
        base_fields = {
            "_producer": lit(producer),
            "_schemaURL": lit(_FACET_SCHEMAS.get(name, _CUSTOM_FACET_SCHEMA)),
        }
        facet_names.append(when(condition, name))
        facets[name] = when(condition, named_struct(**base_fields, **facet_fields))
    # Extract the few required attributes before the join to avoid shuffling the rest.
    facet_attributes = _get_facet_attributes()
    entities = extract_entities(graph.nodes).withColumns(facet_attributes)
    entities_with_schemas = entities.join(schemas, join_keys, "left").withColumn(
        "field_count", field_count
    )
    return entities_with_schemas.withColumns(
        {
            "facet_names": sorted_distinct(array(*facet_names)),
            "facets": nullif(json_object(**facets), lit("{}")),
        }
    ).drop(*facet_attributes.keys() - {"partition_count"})


def _get_facet_attributes() -> dict[str, Column]:
    """Return the attribute columns used in facets. Each is null for node types it does not apply to."""
    node_type = col("node_type")
    is_topic = node_type == "kafka_topic"
    is_connector = node_type == "connector"
    return {
        "partition_count": when(
            is_topic,
            coalesce_attributes("partitions", "partitions_count").try_cast("int"),
        ),
        "replication_factor": when(
            is_topic, attribute("replication_factor").try_cast("int")
        ),
        "connector_class": when(
            is_connector, coalesce_attributes("connector.class", "connector_class")
        ),
        "connector_type": when(
            is_connector, coalesce_attributes("connector_type", "direction")
        ),
        "sql_text": when(
            node_type.isin(*SQL_JOB_TYPES), coalesce_attributes("query", "sql")
        ),
    }


def _get_facet_definitions() -> dict[str, tuple[Column, dict]]:
    """Map each facet name to `(condition, fields)`, where `condition` selects the nodes that have the facet."""
    node_type = col("node_type")
    sql = col("sql_text")
    cluster_fields = {"cluster_id": "cluster_id", "environment_id": "environment_id"}
    schema_fields = expr(
        "transform(fields, f -> struct(coalesce(f.name, '') AS name, f.type, f.description))"
    )
    topic_fields = {
        "partitions": "partition_count",
        "replication_factor": "replication_factor",
        "tags": compact_array("tags"),
    }
    connector_fields = {
        "connector_class": "connector_class",
        "connector_type": "connector_type",
    }
    return {
        "schema": (col("field_count") > 0, {"fields": schema_fields}),
        "dataSource": (
            (col("entity") == "dataset") & is_non_empty("url"),
            {"name": "display_name", "uri": "url"},
        ),
        "confluent_kafka": (
            node_type == "kafka_topic",
            {**cluster_fields, **topic_fields},
        ),
        "confluent_connector": (
            node_type == "connector",
            {**connector_fields, **cluster_fields},
        ),
        "sql": (node_type.isin(*SQL_JOB_TYPES) & isnotnull(sql), {"query": sql}),
        "documentation": (
            node_type.isin(*SQL_JOB_TYPES),
            {"description": format_template("{node_type}: {display_name}")},
        ),
    }


def _environment_or_default() -> Column:
    return default_if_empty("environment_id", "unknown")


def _cluster_or_default() -> Column:
    return default_if_empty("cluster_id", "default")
