"""Extract connector lineage: direction, topics and external systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    inline,
    lit,
    split,
    substring_index,
    transform,
    when,
)

from rillmap.functions.identifiers import (
    bigquery_table_name,
    catalog_table_id,
    platform_id,
)
from rillmap.functions.json_text import (
    json_object,
    json_object_with_nulls,
    parse_json_strict,
    named_struct,
)
from rillmap.functions.text import (
    ColumnOrName,
    filled,
    first_non_empty,
    is_non_empty,
    null_to_empty,
    strip,
    format_template,
)
from rillmap.model import EDGE_KEY, GOOGLE, Graph
from rillmap.operators.extract.crawl import (
    filter_named_items,
    null_cluster_id,
    build_platform_nodes,
)
from rillmap.operators.relational import get_latest_by_key, union_all
from rillmap.sources.documents import with_parsed_column
from rillmap.sources.scratch import checkpointed

# Class name patterns that identify source and sink connectors. Source patterns are checked first.
_CLASS_PATTERNS = {
    "source": (
        "debezium",
        "PostgresSource",
        "MySqlSource",
        "SqlServerSource",
        "MongoDbSource",
        "OracleSource",
        "JdbcSource",
        r"\.source\.",
        r"Source\z",
    ),
    "sink": (
        "S3Sink",
        "GcsSink",
        "BigQuerySink",
        "BigQueryStorageSink",
        "ElasticsearchSink",
        "JdbcSink",
        "SnowflakeSink",
        r"\.sink\.",
        r"Sink\z",
    ),
}
_LISTING_COLUMNS = ["seq", "environment_id", "cluster_id", "item_name"]


def _get_config_value(*keys: str) -> Column:
    """Return the first non-null config value among `keys`."""
    return coalesce(*(element_at("config", key) for key in keys))


def _infer_direction() -> Column:
    direction = when(
        expr("connector.declared_type IN ('source', 'sink')"),
        col("connector.declared_type"),
    )
    for name, patterns in _CLASS_PATTERNS.items():
        direction = direction.when(
            _get_config_value("connector.class").rlike("(?i)" + "|".join(patterns)),
            name,
        )
    return direction.otherwise("unknown")


def _parse_topics() -> Column:
    topics_csv = first_non_empty(
        _get_config_value("topics"),
        _get_config_value("kafka.topic"),
        _get_config_value("topic"),
    )
    return array_remove(transform(split(null_to_empty(topics_csv), ","), strip), "")


def _parse_bigquery_destination() -> Column:
    """Return the project and dataset for a BigQuery connector that configures both, otherwise null."""
    datasets = first_non_empty(
        _get_config_value("defaultDataset"),
        _get_config_value("dataset"),
        _get_config_value("datasets"),
    )
    project = strip(_get_config_value("project"))
    dataset = strip(substring_index(datasets, ",", 1))
    is_warehouse = (
        _get_config_value("connector.class").rlike("(?i)bigquery")
        & is_non_empty(project)
        & is_non_empty(dataset)
    )
    return when(is_warehouse, named_struct(project=project, dataset=dataset))


def _infer_external_dataset() -> Column:
    """Return the most specific dataset location in the config, falling back to the connector class."""
    fields = {
        "s3_bucket": _get_config_value("s3.bucket.name"),
        "gcs_bucket": _get_config_value("gcs.bucket.name"),
        "host": _get_config_value("connection.host", "database.hostname"),
        "database": _get_config_value("db.name", "database.dbname", "database"),
        "project": _get_config_value("project"),
        "dataset": _get_config_value("defaultDataset", "dataset", "datasets"),
        "snowflake_database": _get_config_value("snowflake.database.name"),
        "snowflake_schema": _get_config_value("snowflake.schema.name"),
        "url": _get_config_value("connection.url"),
    }
    templates = (
        "s3://{s3_bucket}/",
        "gs://{gcs_bucket}/",
        "{host}/{database}",
        "{database}",
        "{project}.{dataset}",
        "snowflake://{snowflake_database}/{snowflake_schema}",
        "snowflake://{snowflake_database}",
        "{url}",
    )
    params = {name: filled(value) for name, value in fields.items()}
    return coalesce(
        *(format_template(template, **params) for template in templates),
        null_to_empty(_get_config_value("connector.class"))
    )


def parse_connector_listings(crawl: DataFrame) -> DataFrame:
    """Parse the config of every connector listing. The result is the input to this module's other transforms."""
    config = parse_json_strict("connector.config", "MAP<STRING, STRING>")
    connectors = with_parsed_column(
        filter_named_items(crawl, "connector"), "config", config
    )
    parsed_fields = named_struct(
        node_id=platform_id("connector", "item_name"),
        connector_class=null_to_empty(_get_config_value("connector.class")),
        connector_state=null_to_empty("item_state"),
        resource_id="connector.resource_id",
        direction=_infer_direction(),
        topics=_parse_topics(),
        warehouse=_parse_bigquery_destination(),
        outside_dataset=_infer_external_dataset(),
        tasks_max=_get_config_value("tasks.max"),
        output_data_format=_get_config_value("output.data.format"),
    )
    listings = with_parsed_column(connectors, "facts", parsed_fields).select(
        *_LISTING_COLUMNS, "facts.*"
    )
    # Warehouse connectors link to catalog tables instead of a single opaque external dataset.
    return listings.withColumn(
        "outside_dataset", expr("IF(warehouse IS NULL, outside_dataset, NULL)")
    )


def classify_connectors(listings: DataFrame) -> DataFrame:
    """Return each connector's class, direction, topics and state from its latest listing."""
    connectors = listings.select(
        "node_id", "connector_class", "direction", "topics", "connector_state", "seq"
    )
    return get_latest_by_key(connectors, ["node_id"], "seq").drop("seq")


def extract_external_datasets(listings: DataFrame) -> DataFrame:
    """Return one row per external bucket, database or service, with the connector that last referenced it."""
    datasets = listings.filter("outside_dataset IS NOT NULL").select(
        platform_id("external_dataset", "outside_dataset").alias("node_id"),
        col("outside_dataset").alias("dataset_name"),
        col("item_name").alias("inferred_from"),
        "connector_class",
        "seq",
    )
    return get_latest_by_key(datasets, ["node_id"], "seq").drop("seq")


def build_connector_graph(listings: DataFrame) -> Graph:
    """Build the edges for every listing and a placeholder node for each referenced topic.

    A source reads its external dataset and writes to its topics. A sink reads its topics and writes to its external
    dataset and dead-letter queue (DLQ). The DLQ edge is flagged `dead_letter`, and the DLQ node records its connector.
    """
    usage = listings.filter("direction != 'unknown'").select(
        *_LISTING_COLUMNS, "node_id", inline(_build_dataset_array())
    )
    usage = usage.filter("name IS NOT NULL")
    dlq_attrs = when(
        col("dead_letter"), json_object(role=lit("dlq"), for_connector="item_name")
    )
    edges = usage.selectExpr(
        "seq",
        "IF(is_read, dataset_id, node_id) AS src_id",
        "IF(is_read, node_id, dataset_id) AS dst_id",
        "IF(is_read AND is_topic, 'consumes', 'produces') AS edge_type",
        "dead_letter",
    )
    return Graph(
        build_platform_nodes(
            usage.filter("is_topic"), "kafka_topic", "name", attributes=dlq_attrs
        ),
        edges,
    )


def _build_dataset_array() -> Column:
    def build_dataset(
        node_type: str, name: ColumnOrName, is_read: Column, dead_letter: bool = False
    ) -> Column:
        return named_struct(
            dataset_id=platform_id(node_type, name),
            name=name,
            is_topic=lit(node_type == "kafka_topic"),
            is_read=is_read,
            dead_letter=lit(dead_letter),
        )

    is_sink = col("direction") == "sink"
    dead_letter_topic = when(
        is_sink, format_template("dlq-{resource}", resource=filled("resource_id"))
    )
    return concat(
        transform(
            "topics", lambda topic: build_dataset("kafka_topic", topic, is_read=is_sink)
        ),
        array(
            build_dataset("external_dataset", "outside_dataset", is_read=~is_sink),
            build_dataset(
                "kafka_topic", dead_letter_topic, is_read=lit(False), dead_letter=True
            ),
        ),
    )


def build_connector_edges(listings: DataFrame) -> DataFrame:
    """Return the deduplicated edges from `build_connector_graph`."""
    return (
        build_connector_graph(listings)
        .edges.groupBy(EDGE_KEY)
        .agg(bool_or("dead_letter").alias("dead_letter"))
    )


def extract_warehouse_sink_tables(listings: DataFrame) -> DataFrame:
    """Return one row per BigQuery sink and target table, with the last source topic that maps to the table name."""
    sinks = listings.filter("direction = 'sink' AND warehouse IS NOT NULL").selectExpr(
        "node_id AS connector_id",
        "seq",
        "environment_id",
        "cluster_id",
        "warehouse.*",
        "posexplode(topics) AS (position, source_topic)",
    )
    tables = (
        sinks.withColumn("table_name", bigquery_table_name("source_topic"))
        .withColumn(
            "qualified_name", format_template("{project}.{dataset}.{table_name}")
        )
        .withColumn("table_id", catalog_table_id(GOOGLE, "qualified_name"))
    )
    return get_latest_by_key(tables, ["connector_id", "table_id"], "seq", "position")


def observe_connectors(crawl: DataFrame) -> Graph:
    """Return node and edge observations for connectors and their topics, external datasets and warehouse tables."""
    listings = checkpointed(parse_connector_listings(crawl))
    connector_nodes = build_platform_nodes(
        listings,
        "connector",
        attributes=json_object_with_nulls(
            connector_class="connector_class",
            direction="direction",
            state="connector_state",
            tasks_max="tasks_max",
            output_data_format="output_data_format",
            confluent_id="resource_id",
        ),
    )
    external_nodes = build_platform_nodes(
        listings.filter("outside_dataset IS NOT NULL"),
        "external_dataset",
        "outside_dataset",
        system_type=lit("external"),
        cluster_id=null_cluster_id(),
        attributes=json_object(
            inferred_from="item_name", connector_class="connector_class"
        ),
    )
    sink_tables = extract_warehouse_sink_tables(listings)
    table_nodes = build_platform_nodes(
        sink_tables,
        "catalog_table",
        "qualified_name",
        node_id=col("table_id"),
        system_type=lit("google"),
        catalog_type=lit(GOOGLE),
        attributes=json_object(
            project_id="project",
            dataset_id="dataset",
            table_name="table_name",
            source_topic="source_topic",
        ),
    )
    connector_graph = build_connector_graph(listings)
    edges = [
        connector_graph.edges.drop("dead_letter"),
        sink_tables.selectExpr(
            "seq",
            "connector_id AS src_id",
            "table_id AS dst_id",
            "'produces' AS edge_type",
        ),
    ]
    return Graph(
        union_all(
            [connector_nodes, external_nodes, connector_graph.nodes, table_nodes]
        ),
        union_all(edges),
    )
