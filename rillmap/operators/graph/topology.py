"""Compact graph representation that replaces node ids with integer vertex ids.

Iterative algorithms shuffle the same ids dozens of times. 8-byte integers take a fraction of the space and
support hash aggregation, so node ids are encoded up front and joined back once at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    greatest,
    monotonically_increasing_id,
)

from rillmap.model import DATA_EDGE_TYPES, Graph, graph_scope
from rillmap.sources.scratch import checkpointed


@dataclass(frozen=True)
class Topology:
    """A graph encoded as `vertices(vertex, node_id, node_type)` and `arcs(tail, head, edge_type)`.

    Vertex ids are non-negative and follow node id order, so the smallest vertex has the smallest node id.
    Dangling edges are excluded from `arcs`.
    """

    vertices: DataFrame
    arcs: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> "Topology":
        """Build the topology of a graph or a collection of graphs, assigning each node a vertex id."""
        scope = graph_scope(graph.nodes)
        sorted_nodes = graph.nodes.select(*scope, "node_id", "node_type").orderBy(
            *scope, "node_id"
        )
        vertices = checkpointed(
            sorted_nodes.withColumn("vertex", monotonically_increasing_id())
        )
        tails = vertices.selectExpr(*scope, "node_id AS src_id", "vertex AS tail")
        heads = vertices.selectExpr(*scope, "node_id AS dst_id", "vertex AS head")
        arcs = graph.edges.join(tails, [*scope, "src_id"]).join(
            heads, [*scope, "dst_id"]
        )
        return cls(vertices, arcs.select("tail", "head", "edge_type"))

    @property
    def data_arcs(self) -> DataFrame:
        """The arcs that represent data flow."""
        return self.arcs.filter(col("edge_type").isin(*DATA_EDGE_TYPES))

    def of_type(self, node_type: str) -> DataFrame:
        """Return the vertices of the given node type."""
        return self.vertices.filter(col("node_type") == node_type)

    def among(self, nodes: DataFrame) -> DataFrame:
        """Return the vertices whose `node_id` is in `nodes`."""
        return self.vertices.join(nodes, "node_id", "semi")

    def named(
        self,
        df: DataFrame,
        vertex_column: str,
        id_column: str,
        type_column: str | None = None,
    ) -> DataFrame:
        """Replace `vertex_column` with the node id as `id_column` and, optionally, the node type as `type_column`."""
        type_exprs = [f"node_type AS {type_column}"] if type_column else []
        lookup = self.vertices.selectExpr(
            f"vertex AS {vertex_column}", f"node_id AS {id_column}", *type_exprs
        )
        return df.join(lookup, vertex_column).drop(vertex_column)


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    """Reverse the direction of each arc."""
    renames = {"tail": "head", "head": "tail"}
    return arcs.toDF(*(renames.get(name, name) for name in arcs.columns))


def mirror_vertex(vertex_column: str) -> Column:
    """Map a vertex id to its counterpart in the mirrored graph, or vice versa."""
    return bitwise_not(vertex_column)


def unmirror_vertex(vertex_column: str) -> Column:
    """Return the original id of a vertex that may be mirrored."""
    return greatest(vertex_column, mirror_vertex(vertex_column))


def explode_with_mirror(vertex_column: str) -> Column:
    """Explode each row into one for the vertex and one for its mirrored counterpart."""
    return explode(array(vertex_column, mirror_vertex(vertex_column)))


def with_mirrored_arcs(arcs: DataFrame) -> DataFrame:
    """Add a disjoint, reversed copy of the arcs so that one run of an algorithm covers both directions."""
    return arcs.selectExpr(
        "inline(array(struct(tail, head), struct(~head AS tail, ~tail AS head)))"
    )
