"""Extract schema registry subjects, their fields, and their associated topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
)

from rillmap.functions.identifiers import platform_id
from rillmap.functions.json_text import json_object
from rillmap.functions.schema_text import parse_schema_fields
from rillmap.functions.text import filled
from rillmap.model import Graph
from rillmap.operators.extract.crawl import (
    filter_named_items,
    null_cluster_id,
    build_platform_nodes,
)
from rillmap.operators.relational import get_latest_by_key
from rillmap.sources.documents import with_parsed_column

SUBJECT_KEY = ["environment_id", "subject"]

_ROLE_SUFFIX = r"-(key|value)\z"


def extract_schema_versions(crawl: DataFrame) -> DataFrame:
    """Return all crawled versions of each subject. The type defaults to Avro, for which the registry omits it."""
    return filter_named_items(crawl, "schema_version").selectExpr(
        "environment_id",
        "item_name AS subject",
        "seq",
        "subject.version",
        "coalesce(subject.schema_type, 'AVRO') AS schema_type",
        "subject.schema_text",
    )


def with_fields(versions: DataFrame) -> DataFrame:
    """Add the top-level `fields` of each version, or null if the schema cannot be parsed."""
    return with_parsed_column(
        versions, "fields", parse_schema_fields(col("schema_type"), col("schema_text"))
    )


def with_topic(subjects: DataFrame) -> DataFrame:
    """Add the `topic_id` and `role` that a name such as `orders-value` points to; null for other names."""
    role = filled(regexp_extract("subject", _ROLE_SUFFIX, 1))
    topic_id = when(
        isnotnull(role),
        platform_id("kafka_topic", regexp_replace("subject", _ROLE_SUFFIX, "")),
    )
    return subjects.withColumns({"topic_id": topic_id, "role": role})


def get_latest_schemas(crawl: DataFrame) -> DataFrame:
    """Return the highest version of each subject, with its fields and topic. Older versions are not parsed."""
    schemas = with_topic(
        with_fields(
            get_latest_by_key(
                extract_schema_versions(crawl), SUBJECT_KEY, "version", "seq"
            )
        )
    )
    # An Avro primitive has zero fields, whereas a JSON Schema without properties has an unknown field count.
    field_count = expr(
        "IF(schema_type = 'AVRO', array_size(fields), nullif(array_size(fields), 0))"
    )
    return schemas.withColumns(
        {"node_id": platform_id("schema", "subject"), "field_count": field_count}
    )


def schema_fields(crawl: DataFrame) -> DataFrame:
    """Return one row per top-level field of each subject's highest version, with its 1-based position."""
    fields = get_latest_schemas(crawl).select(*SUBJECT_KEY, posexplode("fields"))
    return fields.selectExpr(
        *SUBJECT_KEY,
        "pos + 1 AS position",
        "col.name AS field_name",
        "col.type AS field_type",
        "col.description"
    )


def observe_schemas(crawl: DataFrame) -> Graph:
    """Build one node per subject and a `has_schema` edge from its associated topic, which may not exist."""
    attributes = json_object(
        schema_type="schema_type",
        version="version",
        field_count="field_count",
        fields=expr(
            "coalesce(transform(fields, f -> struct(f.name, f.type, f.description)), array())"
        ),
        schema_string="schema_text",
    )
    nodes = build_platform_nodes(
        get_latest_schemas(crawl),
        "schema",
        "subject",
        cluster_id=null_cluster_id(),
        attributes=attributes,
    )
    topic_schemas = with_topic(extract_schema_versions(crawl)).filter(
        "role IS NOT NULL"
    )
    edges = topic_schemas.withColumns(
        {
            "dst_id": platform_id("schema", "subject"),
            "attributes": json_object(role="role"),
        }
    )
    return Graph(
        nodes,
        edges.selectExpr(
            "seq",
            "topic_id AS src_id",
            "dst_id",
            "'has_schema' AS edge_type",
            "attributes",
        ),
    )
