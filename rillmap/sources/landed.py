"""Input table schemas and readers. Each table is a Parquet file or folder `<name>.parquet` in the landing folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rillmap.model import EDGE_COLUMNS, NODE_COLUMNS, to_ddl
from rillmap.sources.files import path_exists
from rillmap.sources.tables import read_or_empty

logger = logging.getLogger(__name__)

_COLUMN_LIST_DDL = "column_list ARRAY<STRUCT<column_name STRING, data_type STRING, description STRING>>"
_TABLE_LIST_TYPE = """ARRAY<STRUCT<catalog_name STRING, schema_name STRING, table_name STRING,
    notebook_ids ARRAY<STRING>, job_ids ARRAY<STRING>>>"""
_MESSAGE_SCHEMA = "seq BIGINT, received_at TIMESTAMP, payload STRING"
_RECORD_METADATA_DDL = "row_time TIMESTAMP, kafka_partition INT, kafka_offset BIGINT"

# `seq`, `file_id` and `page_id` increase in ingestion order.
SCHEMAS = {
    "clusters": """
        cluster_id STRING, cluster_name STRING, environment_id STRING, environment_name STRING,
        integrations ARRAY<STRUCT<kind STRING, catalog_name STRING, database_name STRING,
            project_id STRING, dataset_id STRING>>""",
    "crawl_items": """
        seq BIGINT, kind STRING, environment_id STRING, cluster_id STRING, item_name STRING, item_state STRING,
        topic STRUCT<partitions_count INT, replication_factor INT, is_internal BOOLEAN>,
        consumer STRUCT<is_simple BOOLEAN, lags ARRAY<STRUCT<topic_name STRING, partition_id INT, lag BIGINT>>,
            offset_topics ARRAY<STRING>>,
        connector STRUCT<declared_type STRING, resource_id STRING, config STRING>,
        sql_job STRUCT<sql_text STRING, compute_pool_id STRING, principal STRING, sink_topics ARRAY<STRING>>,
        backing_topic STRING,
        subject STRUCT<version INT, schema_type STRING, schema_text STRING>,
        tableflow STRUCT<display_name STRING, table_formats ARRAY<STRING>, storage_kind STRING>,
        governance STRUCT<owner STRING, description STRING, classifications ARRAY<STRING>>""",
    "poll_pages": """
        page_id BIGINT, environment_id STRING, cluster_id STRING, kind STRING, polled_at TIMESTAMP,
        http_status INT, body STRING""",
    "catalog_items": f"""
        seq BIGINT, kind STRING, item_name STRING,
        unity STRUCT<owner STRING, table_type STRING, storage_location STRING, updated_at BIGINT, {_COLUMN_LIST_DDL}>,
        glue STRUCT<owner STRING, table_type STRING, storage_location STRING, create_time STRING,
            update_time STRING, partition_keys ARRAY<STRING>, parameters STRING, {_COLUMN_LIST_DDL}>,
        bigquery STRUCT<table_type STRING, num_rows STRING, num_bytes STRING, last_modified_time STRING,
            {_COLUMN_LIST_DDL}>,
        lineage STRUCT<upstreams {_TABLE_LIST_TYPE}, downstreams {_TABLE_LIST_TYPE}>,
        job STRUCT<job_name STRING, creator STRING, cron STRING, notebook_paths ARRAY<STRING>,
            runs ARRAY<STRUCT<run_id BIGINT, start_time BIGINT, life_cycle_state STRING, result_state STRING>>>,
        bq_link STRUCT<source_fqn STRING, target_fqn STRING>,
        bq_process STRUCT<display_name STRING, links ARRAY<STRING>>""",
    "graph_nodes": to_ddl(NODE_COLUMNS),
    "graph_edges": to_ddl(EDGE_COLUMNS),
    "graph_files": "file_id BIGINT, graph_id STRING, uploaded_at TIMESTAMP, body STRING",
    "run_events": _MESSAGE_SCHEMA,
    "audit_messages": _MESSAGE_SCHEMA,
    "metric_points": "resource_key STRING, cluster_id STRING, metric STRING, ts TIMESTAMP, metric_value DOUBLE",
    "shop_orders": f"""
        order_id STRING, customer_id STRING, product_name STRING, quantity INT, price DECIMAL(10, 2),
        order_status STRING, created_at TIMESTAMP, {_RECORD_METADATA_DDL}""",
    "shop_customers": f"""
        customer_id STRING, customer_name STRING, email STRING, country STRING, signup_date DATE,
        {_RECORD_METADATA_DDL}""",
}
SCHEMAS["crawl_supplement"] = SCHEMAS["crawl_items"]
_DOCUMENT_TABLES = ("poll_pages", "graph_files", "run_events", "audit_messages")


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a landing folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return (
        _repartition_if_small(df) if name in _DOCUMENT_TABLES and _is_small(df) else df
    )


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, returning an empty DataFrame if it does not exist."""
    path = table_path(folder, name)
    if not path_exists(spark, path):
        logger.warning("%s does not exist and counts as empty", path)
    return read_or_empty(spark, path, SCHEMAS[name])


def read_full_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Union `crawl_items` and `crawl_supplement`. `seq` becomes a `(part, seq)` struct so supplement rows sort last."""
    items = read_table(spark, folder, "crawl_items")
    supplement = read_optional_table(spark, folder, "crawl_supplement")
    parts = (
        part.withColumn("seq", expr(f"struct({n} AS part, seq)"))
        for n, part in enumerate([items, supplement])
    )
    return DataFrame.union(*parts)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file via a glob; the same glob also matches a folder.
    df = reader.parquet(table_path(folder, f"{{{name}}}"))
    needs_repartition = name in _DOCUMENT_TABLES and _is_small(
        read_optional_table(spark, folder, name)
    )
    return _repartition_if_small(df) if needs_repartition else df


def _is_small(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def _repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a small input to use all cores, since parsing JSON costs far more than the shuffle."""
    return documents.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, documents.columns[0]
    )
