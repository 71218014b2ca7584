"""Node and edge lookups and filters."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, lower, when

from rillmap.model import EDGE_KEY, Graph
from rillmap.operators.graph.integrity import drop_dangling_edges
from rillmap.operators.relational import get_latest_by_key
from rillmap.sources.scratch import materialize


@dataclass(frozen=True)
class NodeFilter:
    """Node filter criteria, combined with AND.

    `search` is a literal, case-insensitive substring match on the display or qualified name. Other fields match exactly.
    """

    node_id: str | None = None
    node_type: str | None = None
    system_type: str | None = None
    environment_id: str | None = None
    catalog_type: str | None = None
    search: str | None = None

    def condition(self) -> Column:
        """Return the filter as a predicate on nodes."""
        criteria = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        predicates = [
            _names_contain(value) if name == "search" else col(name) == value
            for name, value in criteria.items()
        ]
        return reduce(and_, predicates, lit(True))


def _names_contain(text: str) -> Column:
    search_term = lower(lit(text))
    return lower("display_name").contains(search_term) | lower(
        "qualified_name"
    ).contains(search_term)


def filter_nodes_by_type(nodes: DataFrame, *node_types: str) -> DataFrame:
    """Return the nodes of the given types."""
    return nodes.filter(col("node_type").isin(*node_types))


def filter_catalog_tables(
    nodes: DataFrame, catalog_type: str | None = None, system_type: str | None = None
) -> DataFrame:
    """Return catalog table nodes, optionally filtered by catalog type and system type."""
    return nodes.filter(
        NodeFilter(
            node_type="catalog_table",
            catalog_type=catalog_type,
            system_type=system_type,
        ).condition()
    )


def find_nodes(nodes: DataFrame, requests: Sequence[NodeFilter]) -> DataFrame:
    """Run a batch of lookups in one scan, returning a row per 1-based `request_no` and matching node."""
    matches = array(
        *(
            when(request.condition(), request_no)
            for request_no, request in enumerate(requests, 1)
        )
    )
    return nodes.select(explode(array_compact(matches)).alias("request_no"), "*")


def find_edges(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up each distinct (source, target, type) in `keys`, adding a `found` flag and the edge's other columns.

    If several edges share a key, the one with the highest `seq` is returned.
    """
    keys = materialize(keys.select(EDGE_KEY).distinct())
    matches = get_latest_by_key(
        edges.join(keys, EDGE_KEY, "semi").selectExpr("true AS found", "*"),
        EDGE_KEY,
        "seq",
    )
    return keys.join(matches, EDGE_KEY, "left").fillna({"found": False})


def filter_graph(graph: Graph, node_filter: NodeFilter) -> Graph:
    """Return the subgraph of matching nodes and the edges between them."""
    return drop_dangling_edges(
        Graph(graph.nodes.filter(node_filter.condition()), graph.edges)
    )
