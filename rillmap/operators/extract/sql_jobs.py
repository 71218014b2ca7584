"""Extract source and sink topics from the SQL of Flink statements and ksql queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, posexplode, struct, upper

from rillmap.functions import sql_text
from rillmap.functions.identifiers import platform_id
from rillmap.functions.json_text import json_object_with_nulls, named_struct
from rillmap.functions.text import compact_array, null_to_empty
from rillmap.model import EDGE_KEY, Graph
from rillmap.operators.extract.crawl import (
    filter_items_by_kind,
    build_job_topic_graph,
    filter_named_items,
    null_cluster_id,
    build_platform_nodes,
    build_topic_edges,
)
from rillmap.operators.relational import get_latest_by_key
from rillmap.sources.documents import with_parsed_column
from rillmap.sources.scratch import checkpointed

# The phases of a Flink statement that has run or can resume.
_LIVE_PHASES = ("RUNNING", "COMPLETED", "STOPPED", "SUSPENDED")

# Edge confidence scores by extraction method.
_SINK_CONFIDENCE = 1.0
_KSQL_RESOLVED_CONFIDENCE = 0.9
_FLINK_SOURCE_CONFIDENCE = 0.8
_KSQL_INFERRED_CONFIDENCE = 0.7


def extract_table_references(
    statements: DataFrame, sql_column: str = "sql_job.sql_text"
) -> DataFrame:
    """Return one row per statement and referenced table. `role` is `source` or `sink`; `sink` takes precedence."""
    tables = named_struct(
        sinks=sql_text.extract_target_tables(sql_column),
        sources=sql_text.extract_source_tables(sql_column),
    )
    return with_parsed_column(statements, "tables", tables).selectExpr(
        *statements.columns,
        """inline(
            transform(array_except(tables.sources, tables.sinks), name -> struct('source' AS role, name AS table_name))
            || transform(tables.sinks, name -> struct('sink' AS role, name AS table_name))
        )""",
    )


def map_flink_tables_to_topics(crawl: DataFrame) -> DataFrame:
    """Return `(environment_id, table_name, topic_name)` from each table's latest CREATE TABLE, in any phase."""
    definitions = with_parsed_column(
        filter_items_by_kind(crawl, "flink_statement"),
        "table_name",
        sql_text.extract_created_table("sql_job.sql_text"),
    )
    topic_name = coalesce(
        sql_text.extract_kafka_topic("sql_job.sql_text"), "table_name"
    ).alias("topic_name")
    definitions = definitions.filter("table_name IS NOT NULL").select(
        "environment_id", "table_name", topic_name, "seq"
    )
    return get_latest_by_key(definitions, ["environment_id", "table_name"], "seq").drop(
        "seq"
    )


def extract_flink_jobs(crawl: DataFrame) -> DataFrame:
    """Return the INSERT and CTAS statements in a live phase, excluding other DDL and ad hoc queries."""
    is_job = upper("item_state").isin(*_LIVE_PHASES) & sql_text.is_insert_or_ctas(
        "sql_job.sql_text"
    )
    jobs = filter_named_items(crawl, "flink_statement").filter(is_job)
    return jobs.withColumns(
        {
            "job_id": platform_id("flink_job", "item_name"),
            "cluster_id": null_cluster_id(),
        }
    )


def with_flink_topic(table_refs: DataFrame, crawl: DataFrame) -> DataFrame:
    """Add the backing `topic_name` for each `table_name`, defaulting to the table name if it has no definition."""
    resolved = table_refs.join(
        map_flink_tables_to_topics(crawl), ["environment_id", "table_name"], "left"
    )
    return resolved.withColumn("topic_name", coalesce("topic_name", "table_name"))


def _get_flink_topic_usage(crawl: DataFrame) -> DataFrame:
    return with_flink_topic(
        extract_table_references(extract_flink_jobs(crawl)), crawl
    ).selectExpr(
        "seq",
        "environment_id",
        "cluster_id",
        "job_id",
        "topic_name",
        "IF(role = 'source', 'consumes', 'produces') AS edge_type",
        f"double(IF(role = 'source', {_FLINK_SOURCE_CONFIDENCE}, {_SINK_CONFIDENCE})) AS confidence",
    )


def build_flink_edges(crawl: DataFrame) -> DataFrame:
    """Return the distinct edges between Flink jobs and topics, with their confidence."""
    return (
        build_topic_edges(_get_flink_topic_usage(crawl))
        .select(*EDGE_KEY, "confidence")
        .distinct()
    )


def observe_flink(crawl: DataFrame) -> Graph:
    """Build a graph of Flink jobs and the topics they read and write."""
    attributes = json_object_with_nulls(
        sql="sql_job.sql_text",
        phase="item_state",
        compute_pool_id="sql_job.compute_pool_id",
        principal="sql_job.principal",
    )
    jobs = build_platform_nodes(
        extract_flink_jobs(crawl), "flink_job", attributes=attributes
    )
    return build_job_topic_graph(jobs, checkpointed(_get_flink_topic_usage(crawl)))


def extract_ksql_jobs(crawl: DataFrame) -> DataFrame:
    """Return the crawled ksql queries, regardless of state."""
    return filter_named_items(crawl, "ksql_query").withColumn(
        "job_id", platform_id("ksqldb_query", "item_name")
    )


def with_ksql_topic(table_refs: DataFrame, crawl: DataFrame) -> DataFrame:
    """Add the backing `topic_name` for each `table_name`, and a `resolved` flag that is false if it was inferred.

    Names are case-insensitive and scoped to a cluster. A table takes precedence over a stream of the same name.
    """
    key_columns = {
        "cluster_scope": struct("cluster_id"),
        "upper_name": upper("table_name"),
    }
    join_keys = ["environment_id", *key_columns]
    definitions = filter_items_by_kind(crawl, "ksql_stream", "ksql_table").filter(
        "backing_topic != ''"
    )
    definitions = definitions.withColumnRenamed("item_name", "table_name").withColumns(
        key_columns
    )
    definitions = get_latest_by_key(
        definitions.select(*join_keys, "backing_topic", "kind", "seq"),
        join_keys,
        expr("kind = 'ksql_table'"),
        "seq",
    )
    return (
        table_refs.withColumns(key_columns)
        .join(definitions.select(*join_keys, "backing_topic"), join_keys, "left")
        .selectExpr(
            *table_refs.columns,
            "coalesce(backing_topic, lower(table_name)) AS topic_name",
            "backing_topic IS NOT NULL AS resolved",
        )
    )


def _get_ksql_topic_usage(crawl: DataFrame) -> DataFrame:
    queries = extract_ksql_jobs(crawl)
    job_columns = ["seq", "environment_id", "cluster_id", "job_id"]
    sources = queries.select(
        *job_columns,
        posexplode(sql_text.extract_ksql_sources("sql_job.sql_text")).alias(
            "position", "table_name"
        ),
    )
    reads = with_ksql_topic(sources, crawl).selectExpr(
        *job_columns,
        "position",
        "topic_name",
        "'consumes' AS edge_type",
        f"double(IF(resolved, {_KSQL_RESOLVED_CONFIDENCE}, {_KSQL_INFERRED_CONFIDENCE})) AS confidence",
    )
    sinks = queries.select(
        *job_columns,
        posexplode(compact_array("sql_job.sink_topics")).alias(
            "position", "topic_name"
        ),
    )
    writes = sinks.selectExpr(
        "*", "'produces' AS edge_type", f"double({_SINK_CONFIDENCE}) AS confidence"
    )
    return get_latest_by_key(
        reads.unionByName(writes),
        ["job_id", "topic_name", "edge_type"],
        "seq",
        "position",
    )


def build_ksql_edges(crawl: DataFrame) -> DataFrame:
    """Return the distinct edges between ksql queries and topics, with the confidence of the latest reference."""
    return build_topic_edges(_get_ksql_topic_usage(crawl)).select(
        *EDGE_KEY, "confidence"
    )


def observe_ksql(crawl: DataFrame) -> Graph:
    """Build a graph of ksql queries and the topics they read and write."""
    attributes = json_object_with_nulls(
        sql=null_to_empty("sql_job.sql_text"), state=null_to_empty("item_state")
    )
    jobs = build_platform_nodes(
        extract_ksql_jobs(crawl), "ksqldb_query", attributes=attributes
    )
    return build_job_topic_graph(jobs, checkpointed(_get_ksql_topic_usage(crawl)))
