"""Batch jobs that build and store a graph from crawl data in the landing zone."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rillmap.operators.extract.assemble import Extraction, build_graph
from rillmap.operators.graph.integrity import (
    split_dangling_edges,
    build_integrity_warnings,
)
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.graph.traversal import ancestors
from rillmap.plans.report import Report
from rillmap.session import run_concurrently
from rillmap.sources.graph_store import read_graph, write_graph
from rillmap.sources.landed import read_optional_table
from rillmap.sources.tables import overwrite_table

logger = logging.getLogger(__name__)


def extract_graph(
    spark: SparkSession,
    landing: str,
    output: str,
    as_of: datetime,
    extraction: Extraction = Extraction(),
) -> Report:
    """Build a graph from crawl data and overwrite the graph in `output`. Missing input tables are treated as empty.

    Dropped edges and orphan nodes are written to `<output>/warnings`; they never fail the job.
    """
    report = Report("extract")
    crawl_items, clusters = (
        read_optional_table(spark, landing, name)
        for name in ("crawl_items", "clusters")
    )
    graph, dangling_edges = split_dangling_edges(
        build_graph(crawl_items, clusters, as_of, extraction)
    )
    write_counts, warning_count, system_counts = run_concurrently(
        spark,
        lambda: write_graph(graph, output),
        lambda: overwrite_table(
            build_integrity_warnings(graph, dangling_edges), f"{output}/warnings"
        ),
        graph.nodes.groupBy("system_type").count().collect,
    )
    report.count(
        **write_counts,
        **{f"nodes.{system}": count for system, count in system_counts},
        warnings=warning_count,
    )
    if warning_count:
        logger.warning(
            "%d dropped edges and orphans are listed in %s/warnings",
            warning_count,
            output,
        )
    return report


def extract_and_publish(
    spark: SparkSession,
    landing: str,
    output: str,
    as_of: datetime,
    extraction: Extraction = Extraction(),
) -> Report:
    """Run `extract_graph`, then overwrite `<output>/ancestors` with table ancestors, partitioned by catalog type."""
    report = extract_graph(spark, landing, output, as_of, extraction)
    with report.isolating("ancestors"):
        graph = read_graph(spark, output)
        tables = filter_catalog_tables(graph.nodes)
        ancestry = ancestors(graph, tables).join(
            tables.selectExpr("node_id AS table_id", "catalog_type"), "table_id"
        )
        report.count(
            ancestor_rows=overwrite_table(
                ancestry, f"{output}/ancestors", partitionBy="catalog_type"
            )
        )
        report.count(
            tables_updated=read_ancestors(spark, output)
            .select("table_id")
            .distinct()
            .count()
        )
    return report


def read_ancestors(spark: SparkSession, output: str) -> DataFrame:
    """Read the ancestor rows written by `extract_and_publish`."""
    schema = "table_id STRING, source_id STRING, source_type STRING, hop INT, catalog_type STRING"
    return spark.read.schema(schema).parquet(f"{output}/ancestors")
