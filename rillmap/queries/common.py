"""Shared query settings and inputs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rillmap.model import Graph
from rillmap.operators.enrich.activity import get_node_throughput
from rillmap.operators.telemetry import compute_throughput
from rillmap.sources.graph_files import check_files, file_observations, valid_files
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from rillmap.sources.scratch import checkpointed, scratch_folder, generate_scratch_name
from rillmap.sources.tables import CatalogSchema

# Reference timestamp for the queries. The operators and jobs take it as an argument.
AS_OF = datetime(2025, 3, 10, tzinfo=timezone.utc)
LOOKBACK_HOURS = 1


def read_validated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uploaded graph files with their validation results."""
    return check_files(read_table(spark, folder, "graph_files"))


def read_uploaded_observations(spark: SparkSession, folder: str) -> Graph:
    """Read the node and edge records of all valid graph files. The files are parsed again on each use."""
    return file_observations(read_validated_files(spark, folder))


def read_parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and checkpoint the valid graph files, so queries can reuse them without reparsing."""
    return checkpointed(valid_files(read_validated_files(spark, folder)).drop("body"))


def read_node_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return the throughput of the stored graph's nodes that reported telemetry within the lookback window."""
    throughput = compute_throughput(
        read_table(spark, folder, "metric_points"), AS_OF, LOOKBACK_HOURS
    )
    return get_node_throughput(read_graph(spark, folder), throughput)


def create_scratch_schema(spark: SparkSession) -> CatalogSchema:
    """Return a new catalog schema whose tables are stored in the shared scratch folder."""
    return CatalogSchema(
        generate_scratch_name("rillmap"), scratch_folder(spark, "schema")
    )
