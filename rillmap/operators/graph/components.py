"""Compute connected components of an edge list with integer vertex IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rillmap.operators.relational import aggregate
from rillmap.sources.scratch import materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `(node, root)` for each vertex in the two-column `pairs`, where `root` is its component's minimum ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, and a path of n edges converges in about log n iterations.
    """
    edges = pairs.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    # Both steps only decrease endpoint IDs or merge edges, so an unchanged count and sum imply convergence.
    metric_exprs = {
        "size": count("*"),
        "total": expr("sum(CAST(node AS DECIMAL(20)) + root)"),
    }
    edges, metrics = materialize_with_metrics(edges, **metric_exprs)
    previous_metrics = None
    while metrics != previous_metrics and metrics["size"]:
        previous_metrics = metrics
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), **metric_exprs
        )
    return edges.selectExpr("explode(array(node, root)) AS node", "root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbors of each vertex to the minimum of that vertex and its neighbors."""
    min_neighbors = aggregate(edges, ["node"], least=F.min("root")).toDF(
        "root", "least"
    )
    return edges.join(min_neighbors, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbors to its minimum neighbor."""
    min_neighbors = aggregate(edges, ["node"], least=F.min("root"))
    return (
        edges.join(min_neighbors, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
