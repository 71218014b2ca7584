"""Apply enrichments to a full graph."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from rillmap.functions.json_text import (
    attribute,
    json_object,
    filter_json_keys,
    patch_json_object,
)
from rillmap.model import Graph
from rillmap.operators.enrich.activity import ACTIVITY_METRICS
from rillmap.operators.enrich.catalog_details import build_metadata_patches
from rillmap.operators.enrich.notebook_jobs import build_notebook_patches
from rillmap.operators.enrich.unity_lineage import (
    discover_unity_lineage,
    find_superseded_edges,
    extract_table_links,
)
from rillmap.operators.enrich.warehouse_queries import discover_warehouse_queries
from rillmap.operators.graph.merge import (
    fill_edge_defaults,
    fill_node_defaults,
    remove_edges,
)
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import aggregate, get_earliest_by_key, union_all
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed, checkpoint_graph

METRICS_PREFIX = "metrics_"


@dataclass(frozen=True)
class Enrichment:
    """An extended `graph`, the nodes used for catalog lookups (`looked_up`), and the pending `patches`.

    Each patch row is `(node_id, patch, new_name)`: the attributes to set and an optional new display name.
    """

    graph: Graph
    looked_up: DataFrame
    patches: Sequence[DataFrame] = ()


def with_catalog_data(
    graph: Graph, catalog_items: DataFrame, as_of: datetime
) -> Enrichment:
    """Add derived tables, notebooks, warehouse queries and catalog metadata.

    A direct table-to-table edge is replaced when the link is attributed to a notebook. Tables that appear only
    as warehouse query targets are placeholders and are excluded from catalog lookups.
    """
    links = extract_table_links(catalog_items)
    unity, warehouse, superseded_edges = run_concurrently(
        graph.spark,
        lambda: checkpoint_graph(discover_unity_lineage(graph.nodes, links)),
        lambda: checkpoint_graph(
            discover_warehouse_queries(graph.nodes, catalog_items)
        ),
        lambda: checkpointed(find_superseded_edges(graph, links)),
    )

    def get_new_nodes(discovered: Graph) -> DataFrame:
        return fill_node_defaults(
            discovered.nodes.join(graph.nodes, "node_id", "anti"), as_of
        )

    lookup_nodes = graph.nodes.unionByName(get_new_nodes(unity))
    notebooks = _coalesce_notebook_job_ids(graph.nodes, unity.nodes)
    patches = [
        build_metadata_patches(lookup_nodes, catalog_items),
        build_notebook_patches(notebooks, catalog_items),
    ]
    nodes = lookup_nodes.unionByName(get_new_nodes(warehouse))
    new_edges = fill_edge_defaults(
        remove_edges(unity.edges.unionByName(warehouse.edges), graph.edges), as_of
    )
    return Enrichment(
        Graph(
            nodes, remove_edges(graph.edges, superseded_edges).unionByName(new_edges)
        ),
        lookup_nodes,
        patches,
    )


def with_activity(
    enrichment: Enrichment, activity: DataFrame, lookback_hours: int
) -> Enrichment:
    """Drop existing `metrics_*` attributes and add patches that set them from per-node activity metrics."""
    metrics = {
        **{metric: metric for metric in ACTIVITY_METRICS},
        "window_hours": lit(lookback_hours),
    }
    patch = json_object(
        **{METRICS_PREFIX + name: value for name, value in metrics.items()}
    )
    non_metric_attrs = filter_json_keys(
        "attributes", lambda key: ~key.startswith(METRICS_PREFIX)
    )
    cleaned_attrs = when(
        col("attributes").contains(METRICS_PREFIX), non_metric_attrs
    ).otherwise(col("attributes"))
    graph = Graph(
        enrichment.graph.nodes.withColumn("attributes", cleaned_attrs),
        enrichment.graph.edges,
    )
    patches = [
        *enrichment.patches,
        activity.select("node_id", patch.alias("patch"), lit(None).alias("new_name")),
    ]
    return Enrichment(graph, enrichment.looked_up, patches)


def apply_enrichment(enrichment: Enrichment) -> Graph:
    """Return the patched graph. Narrow patch rows are merged first so wide node rows are joined and parsed once."""
    graph = enrichment.graph
    if not enrichment.patches:
        return graph
    # A node's patches have disjoint keys, so their JSON members can be concatenated as strings.
    members_sql = (
        "sort_array(collect_list(nullif(substr(patch, 2, length(patch) - 2), '')))"
    )
    merged_patch = expr(
        f"IF(count(patch) > 0, '{{' || concat_ws(',', {members_sql}) || '}}', NULL)"
    )
    patches = aggregate(
        union_all(enrichment.patches),
        ["node_id"],
        patch=merged_patch,
        new_name=F.max("new_name"),
    )
    nodes = graph.nodes.join(checkpointed(patches), "node_id", "left").withColumns(
        {
            "attributes": patch_json_object("attributes", "patch"),
            "display_name": coalesce("new_name", "display_name"),
        }
    )
    return Graph(nodes.select(graph.nodes.columns), graph.edges)


def _coalesce_notebook_job_ids(existing: DataFrame, discovered: DataFrame) -> DataFrame:
    """Return one row per notebook with a job id, preferring the existing id over a newly discovered one."""
    all_nodes = union_all(
        [
            existing.withColumn("is_new", lit(False)),
            discovered.withColumn("is_new", lit(True)),
        ]
    )
    notebooks_with_job = filter_nodes_by_type(all_nodes, "notebook").filter(
        isnotnull(attribute("job_id"))
    )
    return get_earliest_by_key(notebooks_with_job, ["node_id"], "is_new")
