"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rillmap.model import Graph
from rillmap.session import run_concurrently


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rillmap-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_scratch_name(prefix: str) -> str:
    """Return a name with the given prefix that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Paths are grouped by application for bulk cleanup."""
    return f"{get_checkpoint_dir(spark)}/rillmap/{spark.sparkContext.applicationId}/{generate_scratch_name(prefix)}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_graph(graph: Graph) -> Graph:
    """Checkpoint a graph's nodes and edges concurrently."""
    actions = (partial(checkpointed, df) for df in (graph.nodes, graph.edges))
    return Graph(*run_concurrently(graph.spark, *actions))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    A checkpoint would retain the planner's size estimate, which every join inflates, whereas a Parquet scan starts
    from the actual size. Downstream reads also benefit from column pruning.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize an intermediate result and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get
