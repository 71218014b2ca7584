"""Discover Unity Catalog lineage: tables derived from known tables and the notebooks that build them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode_outer,
    expr,
    lit,
    min_by,
    posexplode,
    split,
    struct,
)

from rillmap.functions.identifiers import catalog_table_id, node_id
from rillmap.functions.json_text import json_object, named_struct
from rillmap.functions.text import format_template
from rillmap.model import EDGE_KEY, UNITY, Graph
from rillmap.operators.graph.propagation import breadth_first_search
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.relational import aggregate, get_earliest_by_key, union_all
from rillmap.sources.scratch import checkpointed


def extract_table_links(catalog_items: DataFrame) -> DataFrame:
    """Return one row per reported link from a `source` table to a `target` table, with its associated notebooks.

    `downstream` is true when the link comes from the source table's own lineage record.
    """
    by_direction = catalog_items.filter("kind = 'table_lineage'").selectExpr(
        "seq",
        "item_name",
        "stack(2, false, lineage.upstreams, true, lineage.downstreams) AS (downstream, entries)",
    )
    entries = by_direction.select(
        "seq", "item_name", "downstream", posexplode("entries")
    ).select("*", "col.*")
    valid_entries = entries.filter(
        "catalog_name != '' AND schema_name != '' AND table_name != ''"
    )
    return valid_entries.withColumn(
        "other", format_template("{catalog_name}.{schema_name}.{table_name}")
    ).selectExpr(
        "IF(downstream, item_name, other) AS source",
        "IF(downstream, other, item_name) AS target",
        "downstream",
        "filter(coalesce(notebook_ids, array()), id -> id != '') AS notebook_ids",
        "get(filter(job_ids, id -> id != ''), 0) AS job_id",
        "struct(seq, downstream, pos) AS reported",
    )


def _get_unity_table_names(nodes: DataFrame) -> DataFrame:
    return filter_catalog_tables(nodes, UNITY).select(
        "qualified_name", "node_id", "environment_id", "cluster_id"
    )


def find_reachable_tables(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the graph's Unity tables (`hop` 0) and all tables transitively downstream of them.

    A table name already in the graph resolves to its lowest node id. Any other table inherits its environment and
    cluster from `parent_id`, the lowest id among its nearest parents, and derives its own id from that environment.
    """
    seeds = get_earliest_by_key(
        _get_unity_table_names(nodes), ["qualified_name"], "node_id"
    )
    seed_label = "struct(string(NULL) AS parent_id, node_id, environment_id, cluster_id) AS label"
    start_nodes = seeds.selectExpr("qualified_name AS node", seed_label)
    child_label = named_struct(
        parent_id="label.node_id",
        node_id=catalog_table_id(UNITY, "head", "label.environment_id"),
        environment_id="label.environment_id",
        cluster_id="label.cluster_id",
    )
    reachable = breadth_first_search(
        _get_downstream_pairs(links).toDF("tail", "head"),
        start_nodes,
        label=child_label,
    )
    return reachable.selectExpr("node AS qualified_name", "hop", "label.*")


def _get_downstream_pairs(links: DataFrame) -> DataFrame:
    return links.filter("downstream").select("source", "target").distinct()


def find_derived_tables(reachable: DataFrame, links: DataFrame) -> DataFrame:
    """Return the reachable tables not yet in the graph, each with its number of reachable parents."""
    reachable_links = _get_downstream_pairs(links).join(
        reachable.selectExpr("qualified_name AS source"), "source", "semi"
    )
    parent_counts = (
        reachable_links.groupBy("target").count().toDF("qualified_name", "parent_count")
    )
    return reachable.filter("hop > 0").join(parent_counts, "qualified_name")


def resolve_links(reachable: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve links between reachable tables to node ids, with one row per link and `notebook` (null if none)."""
    sources = reachable.selectExpr("qualified_name AS source", "node_id AS source_id")
    targets = reachable.selectExpr(
        "qualified_name AS target",
        "node_id AS target_id",
        "environment_id",
        "cluster_id",
    )
    resolved_links = (
        links.join(sources, "source")
        .join(targets, "target")
        .withColumn("notebook", explode_outer("notebook_ids"))
        .withColumn("notebook_id", node_id("databricks:notebook", "notebook"))
    )
    return checkpointed(resolved_links.drop("source", "target", "notebook_ids"))


def build_notebook_edges(resolved_links: DataFrame) -> DataFrame:
    """Build edges through each link's notebook, or a direct `transforms` edge if the table pair has none."""
    notebook_edges = resolved_links.filter("notebook IS NOT NULL").selectExpr(
        "reported.seq",
        """stack(2, source_id, notebook_id, 'consumes',
                    notebook_id, target_id, 'produces') AS (src_id, dst_id, edge_type)""",
    )
    table_pairs = resolved_links.groupBy("source_id", "target_id").agg(
        expr("min(reported.seq) AS seq"),
        expr("bool_or(downstream) AND count(notebook) = 0 AS is_direct"),
    )
    direct_edges = table_pairs.filter("is_direct").selectExpr(
        "seq", "source_id AS src_id", "target_id AS dst_id", "'transforms' AS edge_type"
    )
    return (
        notebook_edges.groupBy(EDGE_KEY)
        .agg(F.min("seq").alias("seq"))
        .unionByName(direct_edges)
    )


def build_notebook_nodes(resolved_links: DataFrame) -> DataFrame:
    """Build one node per referenced notebook, using the first `job_id` reported for it."""
    notebooks = aggregate(
        resolved_links.filter("notebook IS NOT NULL"),
        ["notebook_id"],
        first=min_by(struct("notebook", "environment_id", "cluster_id"), "reported"),
        job_id=expr(
            "min_by(try_cast(job_id AS BIGINT), IF(job_id IS NULL, NULL, reported))"
        ),
    ).select("notebook_id", "first.*", "job_id")
    attributes = json_object(
        notebook_id=expr("try_cast(notebook AS BIGINT)"), job_id="job_id"
    )
    return notebooks.withColumn("attributes", attributes).selectExpr(
        "notebook_id AS node_id",
        "'databricks' AS system_type",
        "'notebook' AS node_type",
        "notebook AS qualified_name",
        "'Notebook ' || notebook AS display_name",
        "environment_id",
        "cluster_id",
        "attributes",
    )


def find_superseded_edges(graph: Graph, links: DataFrame) -> DataFrame:
    """Return the keys of existing table-to-table edges that `links` attributes to a notebook."""
    notebook_links = (
        links.filter("size(notebook_ids) > 0").select("source", "target").distinct()
    )
    names = _get_unity_table_names(graph.nodes).select("node_id", "qualified_name")
    direct_edges = graph.edges.filter("edge_type = 'transforms'")
    edges_with_names = direct_edges.join(names.toDF("src_id", "source"), "src_id").join(
        names.toDF("dst_id", "target"), "dst_id"
    )
    return edges_with_names.join(notebook_links, ["source", "target"], "semi").select(
        EDGE_KEY
    )


def discover_unity_lineage(nodes: DataFrame, links: DataFrame) -> Graph:
    """Return derived table and notebook nodes, with the edges that connect them to the graph."""
    reachable = find_reachable_tables(nodes, links)
    resolved_links = resolve_links(reachable, links)
    parts = split("qualified_name", r"\.", 3)
    attributes = json_object(
        catalog_name=parts[0],
        schema_name=parts[1],
        table_name=parts[2],
        derived=lit(True),
    )
    derived_tables = reachable.filter("hop > 0").withColumn("attributes", attributes)
    table_nodes = derived_tables.drop("hop", "parent_id").selectExpr(
        "*",
        "'databricks' AS system_type",
        "'catalog_table' AS node_type",
        f"'{UNITY}' AS catalog_type",
        "qualified_name AS display_name",
    )
    return Graph(
        union_all([table_nodes, build_notebook_nodes(resolved_links)]),
        build_notebook_edges(resolved_links),
    )
