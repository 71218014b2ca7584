"""Lineage graph data model: node and edge types, and the schemas of the node and edge tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

PLATFORM = "confluent"
SYSTEMS = (PLATFORM, "databricks", "aws", "google", "external")

DATASET_TYPES = ("kafka_topic", "tableflow_table", "catalog_table", "external_dataset")
JOB_TYPES = ("connector", "ksqldb_query", "flink_job", "consumer_group")
SQL_JOB_TYPES = ("ksqldb_query", "flink_job")
NODE_TYPES = (*DATASET_TYPES, *JOB_TYPES, "schema", "notebook", "catalog_query")

# Data edges point in the direction of data flow. `has_schema` points from a topic to its schema, and
# `member_of` points upstream, from a consumer group to a topic that it reads.
DATA_EDGE_TYPES = ("produces", "consumes", "transforms", "materializes")
EDGE_TYPES = (*DATA_EDGE_TYPES, "has_schema", "member_of")

UNITY = "UNITY_CATALOG"
GLUE = "AWS_GLUE"
GOOGLE = "GOOGLE_DATA_LINEAGE"

# `attributes` is a JSON object serialized as a string, which preserves the types of its values.
NODE_COLUMNS = {
    "node_id": "STRING",
    "system_type": "STRING",
    "node_type": "STRING",
    "qualified_name": "STRING",
    "display_name": "STRING",
    "environment_id": "STRING",
    "environment_name": "STRING",
    "cluster_id": "STRING",
    "cluster_name": "STRING",
    "catalog_type": "STRING",
    "attributes": "STRING",
    "tags": "ARRAY<STRING>",
    "url": "STRING",
    "first_seen": "TIMESTAMP",
    "last_seen": "TIMESTAMP",
}

# `seq` orders edges by when they were first observed. Edges from the same input row may have the same value.
EDGE_COLUMNS = {
    "seq": "BIGINT",
    "src_id": "STRING",
    "dst_id": "STRING",
    "edge_type": "STRING",
    "confidence": "DOUBLE",
    "attributes": "STRING",
    "first_seen": "TIMESTAMP",
    "last_seen": "TIMESTAMP",
}
EDGE_KEY = ["src_id", "dst_id", "edge_type"]


@dataclass(frozen=True)
class Graph:
    """A directed property graph that allows cycles and parallel edges of different types.

    If both tables have a `graph_id` column, they hold a collection of graphs. Merging, statistics and
    event conversion process each graph separately.
    """

    nodes: DataFrame
    edges: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the DataFrames belong to."""
        return self.nodes.sparkSession


def graph_scope(df: DataFrame) -> list[str]:
    """Return the columns to add to every key to isolate the graphs in a collection from each other."""
    return ["graph_id"] if "graph_id" in df.columns else []


def observation_order(seq: str = "seq", position: str = "0", phase: int = 0) -> Column:
    """Build the `observed` column, the sort key for merging observations of the same node or edge.

    An observation is a node or edge row with this column. Observations are ordered by the job phase that
    produced them, then by the ingestion order of the input row, then by their position within that row.
    """
    return expr(
        f"struct({phase} AS phase, bigint({seq}) AS seq, int({position}) AS position)"
    ).alias("observed")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
