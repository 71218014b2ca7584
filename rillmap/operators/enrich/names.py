"""Look up human-readable environment and cluster names for nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nvl2

from rillmap.functions.text import filled, first_non_empty
from rillmap.operators.relational import aggregate


def fill_missing_names(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Fill in empty environment and cluster names. Existing names are preserved, even if stale."""
    environments = aggregate(
        clusters,
        ["environment_id"],
        listed_environment=F.min(filled("environment_name")),
    )
    cluster_names = clusters.selectExpr("cluster_id", "cluster_name AS listed_cluster")
    joined = nodes.join(environments, "environment_id", "left").join(
        cluster_names, "cluster_id", "left"
    )
    name_cols = {
        f"{level}_name": _coalesce_name(level) for level in ("environment", "cluster")
    }
    return joined.withColumns(name_cols).select(nodes.columns)


def _coalesce_name(level: str) -> Column:
    return nvl2(
        f"{level}_id",
        first_non_empty(f"{level}_name", f"listed_{level}"),
        f"{level}_name",
    )
