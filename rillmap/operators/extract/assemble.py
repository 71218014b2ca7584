"""Merge the observations from all extractors into a single graph."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from rillmap.model import EDGE_COLUMNS, Graph, observation_order
from rillmap.operators.enrich.names import fill_missing_names
from rillmap.operators.extract.connectors import observe_connectors
from rillmap.operators.extract.lake_tables import observe_lake_tables
from rillmap.operators.extract.schemas import observe_schemas
from rillmap.operators.extract.sql_jobs import observe_flink, observe_ksql
from rillmap.operators.extract.topics import (
    CONSOLE_URL,
    apply_governance,
    observe_topics,
)
from rillmap.operators.graph.merge import (
    fill_edge_defaults,
    fill_node_defaults,
    merge_edges,
    merge_nodes,
)
from rillmap.operators.relational import union_all
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed

Extractor = Callable[[DataFrame], Graph]

# Maps each extractor name to the crawl item kinds it enables.
EXTRACTOR_KINDS = {
    "topics": ("topic", "consumer_group"),
    "connectors": ("connector",),
    "ksql": ("ksql_query", "ksql_stream", "ksql_table"),
    "flink": ("flink_statement",),
    "schemas": ("schema_version",),
    "governance": ("governance",),
    "tableflow": ("tableflow_topic",),
}


@dataclass(frozen=True)
class Extraction:
    """Extraction settings. Everything is extracted by default.

    The cluster filter retains environment-level items. Each function in `custom_extractors` converts the
    crawl into node and edge rows with a `seq` column, which are merged after the built-in extractors' output.
    """

    environments: Collection[str] | None = None
    clusters: Collection[str] | None = None
    disabled: Collection[str] = ()
    console_url: str = CONSOLE_URL
    custom_extractors: Sequence[Extractor] = ()

    def __post_init__(self) -> None:
        if unknown := set(self.disabled) - set(EXTRACTOR_KINDS):
            raise ValueError(
                f"unknown extractors {sorted(unknown)}; choose from {list(EXTRACTOR_KINDS)}"
            )

    def in_scope(self, crawl: DataFrame) -> DataFrame:
        """Filter the crawl to the selected environments, clusters and enabled extractors."""
        if self.environments is not None:
            crawl = crawl.filter(col("environment_id").isin(list(self.environments)))
        if self.clusters is not None:
            crawl = crawl.filter(
                isnull("cluster_id") | col("cluster_id").isin(list(self.clusters))
            )
        for name in self.disabled:
            crawl = crawl.filter(~col("kind").isin(*EXTRACTOR_KINDS[name]))
        return crawl


def build_graph(
    crawl: DataFrame,
    clusters: DataFrame,
    as_of: datetime,
    extraction: Extraction = Extraction(),
) -> Graph:
    """Merge the extractors' observations, then apply governance metadata and fill in missing names.

    Dangling edges are left in the result for the caller to drop or report.
    """
    crawl = extraction.in_scope(crawl)
    # Later extractors take precedence when several emit the same node.
    extractors: list[Extractor] = [
        partial(observe_topics, console_url=extraction.console_url),
        observe_connectors,
        observe_ksql,
        observe_flink,
        observe_schemas,
        partial(observe_lake_tables, clusters=clusters),
        *extraction.custom_extractors,
    ]
    subgraphs = run_concurrently(
        crawl.sparkSession, *(partial(extractor, crawl) for extractor in extractors)
    )

    def build_nodes() -> DataFrame:
        merged = merge_nodes(
            fill_node_defaults(
                _union_with_phase_order(graph.nodes for graph in subgraphs), as_of
            )
        )
        return checkpointed(
            fill_missing_names(apply_governance(merged, crawl), clusters)
        )

    def build_edges() -> DataFrame:
        merged = merge_edges(
            fill_edge_defaults(
                _union_with_phase_order(graph.edges for graph in subgraphs), as_of
            )
        )
        return checkpointed(merged.select(*EDGE_COLUMNS))

    return Graph(*run_concurrently(crawl.sparkSession, build_nodes, build_edges))


def _union_with_phase_order(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        df.select("*", observation_order(phase=phase)) for phase, df in enumerate(dfs)
    )
