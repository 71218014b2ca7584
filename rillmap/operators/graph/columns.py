"""Resolve dataset columns from their linked schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform

from rillmap.functions.json_text import attribute, parse_json_objects, named_struct
from rillmap.functions.text import filled, first_non_empty
from rillmap.model import Graph, graph_scope
from rillmap.operators.relational import get_earliest_by_key
from rillmap.sources.documents import with_parsed_column


def with_fields(nodes: DataFrame) -> DataFrame:
    """Add `fields(name, type, description)`, parsed from each node's attributes."""
    raw_fields = attribute("fields", "ARRAY<STRING>")
    fields = transform(
        parse_json_objects(
            raw_fields, "name STRING, type STRING, description STRING, doc STRING"
        ),
        _parse_field,
    )
    return with_parsed_column(nodes, "fields", fields)


def get_linked_schemas(
    graph: Graph, parsed_nodes: DataFrame | None = None
) -> DataFrame:
    """Return the `has_schema` edges whose target node has fields, joined with those `fields`.

    Pass an existing `with_fields` result as `parsed_nodes` to avoid parsing the nodes again.
    """
    scope = graph_scope(graph.nodes)
    schemas = (
        with_fields(graph.nodes) if parsed_nodes is None else parsed_nodes
    ).filter("size(fields) > 0")
    schema_edges = graph.edges.filter("edge_type = 'has_schema'")
    return schema_edges.join(
        schemas.selectExpr(*scope, "node_id AS dst_id", "fields"), [*scope, "dst_id"]
    )


def get_topic_fields(graph: Graph) -> DataFrame:
    """Return `(node_id, schema_id, fields)` per topic, from the first linked schema with any non-null field metadata."""
    linked_schemas = get_linked_schemas(graph).selectExpr(
        "src_id AS node_id",
        "dst_id AS schema_id",
        "seq",
        "filter(fields, f -> coalesce(f.name, f.type, f.description) IS NOT NULL) AS fields",
    )
    topics = graph.nodes.filter("node_type = 'kafka_topic'")
    topic_schemas = linked_schemas.filter("size(fields) > 0").join(
        topics, "node_id", "semi"
    )
    return get_earliest_by_key(topic_schemas, ["node_id"], "seq", "schema_id").drop(
        "seq"
    )


def _parse_field(member: Column) -> Column:
    description = first_non_empty(member["description"], member["doc"])
    return named_struct(
        name=filled(member["name"]), type=member["type"], description=description
    )
