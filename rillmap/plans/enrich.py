"""Batch job that enriches a stored graph."""

from datetime import datetime

from pyspark.sql import SparkSession

from rillmap.operators.enrich.activity import get_platform_activity, get_table_activity
from rillmap.operators.enrich.assemble import (
    Enrichment,
    apply_enrichment,
    with_activity,
    with_catalog_data,
)
from rillmap.operators.enrich.catalog_details import compute_catalog_freshness
from rillmap.operators.relational import union_all
from rillmap.operators.telemetry import compute_throughput
from rillmap.plans.report import Report
from rillmap.session import run_concurrently
from rillmap.sources.graph_store import read_graph, write_graph
from rillmap.sources.landed import read_optional_table
from rillmap.sources.scratch import checkpointed


def enrich_graph(
    spark: SparkSession,
    graph_path: str,
    landing: str,
    output: str,
    as_of: datetime,
    lookback_hours: int = 1,
    catalogs: bool = True,
    metrics: bool = True,
) -> Report:
    """Add catalog data and then activity metrics to a stored graph. `output` may be the same as `graph_path`."""
    graph = read_graph(spark, graph_path)
    catalog_items, points = (
        read_optional_table(spark, landing, name)
        for name in ("catalog_items", "metric_points")
    )
    throughput = compute_throughput(points, as_of, lookback_hours)
    empty_enrichment = Enrichment(graph, graph.nodes.limit(0))
    enrichment, platform_activity = run_concurrently(
        spark,
        lambda: (
            with_catalog_data(graph, catalog_items, as_of)
            if catalogs
            else empty_enrichment
        ),
        lambda: (
            checkpointed(get_platform_activity(graph, throughput)) if metrics else None
        ),
    )
    if metrics:
        freshness = compute_catalog_freshness(
            enrichment.looked_up, catalog_items, as_of, lookback_hours
        )
        enrichment = with_activity(
            enrichment,
            union_all([platform_activity, get_table_activity(freshness)]),
            lookback_hours,
        )

    report = Report("enrich")
    report.count(**write_graph(apply_enrichment(enrichment), output))
    return report
