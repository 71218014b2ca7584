"""Schema evolution analysis: changes between versions, affected consumers, and topic-to-table schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    udf,
    when,
)

from rillmap.functions import compatibility
from rillmap.functions.json_text import attribute
from rillmap.model import Graph
from rillmap.operators.enrich.catalog_details import with_catalog_details
from rillmap.operators.extract.connectors import (
    build_connector_edges,
    parse_connector_listings,
)
from rillmap.operators.extract.schemas import (
    SUBJECT_KEY,
    extract_schema_versions,
    with_fields,
    with_topic,
)
from rillmap.operators.extract.sql_jobs import build_flink_edges, build_ksql_edges
from rillmap.operators.extract.topics import extract_consumer_memberships
from rillmap.operators.graph.columns import get_linked_schemas
from rillmap.operators.graph.selection import (
    filter_catalog_tables,
    filter_nodes_by_type,
)
from rillmap.operators.relational import (
    aggregate,
    get_latest_by_key,
    pair_consecutive_rows,
    union_all,
    with_previous,
)
from rillmap.operators.skew import one_to_many_left_join
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed, materialize
from rillmap.sources.shipping import distribute_library

_VERSION_KEY = [*SUBJECT_KEY, "version"]


def detect_field_changes(crawl: DataFrame) -> DataFrame:
    """Return the fields `added`, `removed` or `retyped` in each version since the previous version that has fields.

    `old` and `new` hold the field before and after the change, or null where it does not exist.
    """
    deduplicated_versions = _get_deduplicated_versions(crawl)
    fields_expr = "transform(fields, f -> struct(f.name, f.type)) AS fields"
    versions = checkpointed(
        with_fields(deduplicated_versions)
        .filter("size(fields) > 0")
        .selectExpr(*_VERSION_KEY, fields_expr)
    )
    fields = pair_consecutive_rows(versions, SUBJECT_KEY, "version").select(
        "*", posexplode("fields")
    )
    field_pairs = aggregate(
        fields.withColumn("field_name", col("col.name")),
        [*_VERSION_KEY, "field_name", "previous_version"],
        old=expr("min_by(col, pos) FILTER (WHERE NOT is_later)"),
        new=expr("min_by(col, pos) FILTER (WHERE is_later)"),
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~equal_null("old.type", "new.type"), "retyped")
    )
    return field_pairs.withColumn("change", change_type).filter("change IS NOT NULL")


def detect_breaking_changes(crawl: DataFrame) -> DataFrame:
    """Return the `field_path` and `reason` for each change that breaks readers using the previous schema version.

    Only Avro and JSON Schema versions with complete schema text are compared; all others are skipped.
    """
    distribute_library(crawl.sparkSession)
    is_readable_udf = udf(compatibility.is_readable, "BOOLEAN", useArrow=True)
    breaking_changes_udf = udf(
        compatibility.breaks,
        "ARRAY<STRUCT<field_path STRING, reason STRING>>",
        useArrow=True,
    )
    versions = materialize(
        _get_deduplicated_versions(crawl)
        .filter(is_readable_udf("schema_type", "schema_text"))
        .drop("seq")
    )
    transitions = with_previous(versions.select(_VERSION_KEY), SUBJECT_KEY, "version")
    previous_versions = versions.selectExpr(
        *SUBJECT_KEY,
        "version AS previous_version",
        "schema_type AS old_type",
        "schema_text AS old"
    )
    version_pairs = transitions.selectExpr(
        *_VERSION_KEY, "previous.version AS previous_version"
    ).join(versions, _VERSION_KEY)
    breaking_changes = version_pairs.join(
        previous_versions, [*SUBJECT_KEY, "previous_version"]
    ).select(
        *_VERSION_KEY,
        "previous_version",
        inline(breaking_changes_udf("old_type", "old", "schema_type", "schema_text"))
    )
    return with_topic(breaking_changes)


def _get_deduplicated_versions(crawl: DataFrame) -> DataFrame:
    return get_latest_by_key(
        extract_schema_versions(crawl).filter("version IS NOT NULL"),
        _VERSION_KEY,
        "seq",
    )


def get_topic_consumers(crawl: DataFrame) -> DataFrame:
    """Return `(topic_id, consumer_id, consumer_type)` for each connector, SQL job or consumer group reading a topic."""

    def select_consumer_edges(edges: DataFrame) -> DataFrame:
        return edges.filter("edge_type = 'consumes'").select("src_id", "dst_id")

    consumers_by_type = {
        "connector": select_consumer_edges(
            build_connector_edges(parse_connector_listings(crawl))
        ),
        "ksqldb_query": select_consumer_edges(build_ksql_edges(crawl)),
        "flink_job": select_consumer_edges(build_flink_edges(crawl)),
        "consumer_group": extract_consumer_memberships(crawl).select(
            "topic_id", "group_id"
        ),
    }
    return union_all(
        pairs.toDF("topic_id", "consumer_id").withColumn(
            "consumer_type", lit(consumer_type)
        )
        for consumer_type, pairs in consumers_by_type.items()
    )


def find_affected_consumers(crawl: DataFrame) -> DataFrame:
    """Left join `detect_breaking_changes` to topic consumers. A change to a topic with no consumers appears once."""
    changes, consumers = run_concurrently(
        crawl.sparkSession,
        lambda: checkpointed(detect_breaking_changes(crawl)),
        lambda: checkpointed(get_topic_consumers(crawl)),
    )
    return one_to_many_left_join(changes, consumers, ["topic_id"])


def detect_schema_drift(graph: Graph, catalog_items: DataFrame) -> DataFrame:
    """Return lowercased column names found in a topic's value schema or a table materialized from it, but not both."""
    value_schemas = get_linked_schemas(graph).filter(attribute("role") == "value")
    topic_columns = _get_column_names(
        value_schemas.selectExpr("src_id AS topic_id", "fields.name AS names")
    )
    tables = with_catalog_details(
        filter_catalog_tables(graph.nodes), catalog_items, "column_list"
    )
    table_columns = _get_column_names(
        tables.selectExpr("node_id AS table_id", "column_list.column_name AS names")
    )

    pairs = (
        _get_topic_table_pairs(graph)
        .join(topic_columns, "topic_id", "semi")
        .join(table_columns, "table_id", "semi")
    )
    topic_side = pairs.join(topic_columns, "topic_id").withColumn(
        "drift", lit("missing_in_table")
    )
    table_side = pairs.join(table_columns, "table_id").withColumn(
        "drift", lit("missing_in_topic")
    )
    keys = ["topic_id", "table_id", "column_name"]
    column_counts = aggregate(
        topic_side.unionByName(table_side), keys, drift=F.min("drift"), sides=count("*")
    )
    return column_counts.filter("sides = 1").drop("sides")


def _get_column_names(df: DataFrame) -> DataFrame:
    names = (
        df.withColumn("column_name", explode("names"))
        .drop("names")
        .filter("column_name != ''")
    )
    return checkpointed(
        names.withColumn("column_name", lower("column_name")).distinct()
    )


def _get_topic_table_pairs(graph: Graph) -> DataFrame:
    edges = graph.edges.filter("edge_type = 'materializes'").select("src_id", "dst_id")

    def get_outgoing_edges(node_type: str) -> DataFrame:
        return edges.join(
            filter_nodes_by_type(graph.nodes, node_type).selectExpr(
                "node_id AS src_id"
            ),
            "src_id",
            "semi",
        )

    topic_to_lake = get_outgoing_edges("kafka_topic").toDF("topic_id", "lake_id")
    lake_to_table = get_outgoing_edges("tableflow_table").toDF("lake_id", "table_id")
    return (
        topic_to_lake.join(lake_to_table, "lake_id")
        .select("topic_id", "table_id")
        .distinct()
    )
