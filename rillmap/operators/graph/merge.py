"""Merge observations into nodes and edges, and apply upserts and deletes to a stored graph."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    inline_outer,
    lit,
    map_entries,
    max_by,
    min_by,
    struct,
    transform,
)

from rillmap.functions.json_text import json_to_map, map_to_json, named_struct
from rillmap.functions.text import compact_array
from rillmap.functions.times import timestamp_literal
from rillmap.model import (
    EDGE_COLUMNS,
    EDGE_KEY,
    NODE_COLUMNS,
    Graph,
    graph_scope,
    observation_order,
)
from rillmap.operators.relational import (
    aggregate,
    last_non_null,
    union_all,
    with_position,
)
from rillmap.session import run_concurrently
from rillmap.sources.scratch import checkpointed

_OVERWRITE_COLUMNS = (
    "system_type",
    "node_type",
    "qualified_name",
    "display_name",
    "last_seen",
)
_LAST_NON_NULL_COLUMNS = (
    "environment_id",
    "environment_name",
    "cluster_id",
    "cluster_name",
    "catalog_type",
    "url",
)
_STORED_PHASE = -1


def fill_node_defaults(nodes: DataFrame, seen_at: datetime | Column) -> DataFrame:
    """Add missing node columns and fill in default values."""
    return _fill_defaults(nodes, NODE_COLUMNS, seen_at, tags=array())


def fill_edge_defaults(edges: DataFrame, seen_at: datetime | Column) -> DataFrame:
    """Add missing edge columns and fill in default values."""
    return _fill_defaults(edges, EDGE_COLUMNS, seen_at, confidence=lit(1.0))


def _fill_defaults(
    df: DataFrame,
    column_types: dict[str, str],
    seen_at: datetime | Column,
    **defaults: Column,
) -> DataFrame:
    timestamp = timestamp_literal(seen_at) if isinstance(seen_at, datetime) else seen_at
    defaults.update(attributes=lit("{}"), first_seen=timestamp, last_seen=timestamp)
    missing_columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
        if name not in df.columns
    ]
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return df.selectExpr("*", *missing_columns).withColumns(filled_columns)


def merge_nodes(observations: DataFrame) -> DataFrame:
    """Merge observations into one node per ID.

    Names and types come from the latest observation, and `first_seen` from the earliest. Optional fields keep their
    last non-null value, tags are unioned, and each attribute keeps its latest value, even an explicit null.
    """
    scope = graph_scope(observations)
    observations = checkpointed(observations)
    merged = merge_node_fields(observations).join(
        _merge_attributes_and_tags(observations), [*scope, "node_id"]
    )
    return merged.select(*scope, *NODE_COLUMNS)


def merge_node_fields(observations: DataFrame) -> DataFrame:
    """Merge nodes like `merge_nodes`, but omit attributes and tags so that only one aggregation is needed."""
    keys = [*graph_scope(observations), "node_id"]
    merged = aggregate(
        observations,
        keys,
        last=max_by(struct(*_OVERWRITE_COLUMNS), "observed"),
        first_seen=min_by("first_seen", "observed"),
        **{name: last_non_null(name, "observed") for name in _LAST_NON_NULL_COLUMNS},
    )
    return merged.select(*keys, "last.*", "first_seen", *_LAST_NON_NULL_COLUMNS)


def _merge_attributes_and_tags(observations: DataFrame) -> DataFrame:
    """Merge each node's attributes and tags, deduplicating them first so that only final values are collected."""
    keys = [*graph_scope(observations), "node_id"]
    attributes = transform(
        map_entries(json_to_map("attributes")),
        lambda entry: named_struct(
            is_tag=lit(False), name=entry["key"], json=entry["value"]
        ),
    )
    tags = transform(
        compact_array("tags"),
        lambda tag: named_struct(is_tag=lit(True), name=tag, json=lit("")),
    )
    entries = observations.select(
        *keys, "observed", inline_outer(concat(attributes, tags))
    )
    entries = aggregate(
        entries, [*keys, "is_tag", "name"], json=max_by("json", "observed")
    )
    attribute_map = expr(
        "map_from_entries(sort_array(collect_list(struct(name, json)) FILTER (WHERE NOT is_tag)))"
    )
    return aggregate(
        entries,
        keys,
        attributes=map_to_json(attribute_map),
        tags=expr("sort_array(collect_list(name) FILTER (WHERE is_tag))"),
    )


def merge_edges(observations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Keep the latest observation per source, target and edge type, with `seq` and `first_seen` from the earliest.

    `extra_aggs` are additional aggregations over each edge's observations.
    """
    keys = [*graph_scope(observations), *EDGE_KEY]
    merged = aggregate(
        observations,
        keys,
        last=max_by(struct("confidence", "attributes", "last_seen"), "observed"),
        first=F.min(struct("observed", "first_seen")),
        **extra_aggs,
    )
    return merged.select(*keys, "first.observed.seq", "first.*", "last.*", *extra_aggs)


def get_max_seq(edges: DataFrame) -> int:
    """Return the maximum `seq`, or 0 if there are no edges. New edges are numbered after it."""
    return edges.agg(F.max("seq")).first()[0] or 0


def merge_affected_rows(
    stored: Graph, observations: Graph, seq_offset: int, **edge_aggs: Column
) -> Graph:
    """Merge observations with their matching stored rows and return only the affected nodes and edges."""
    nodes, edges = run_concurrently(
        stored.spark,
        lambda: _merge_affected_nodes(stored.nodes, observations.nodes),
        lambda: _merge_affected_edges(
            stored.edges, observations.edges, seq_offset, **edge_aggs
        ),
    )
    return Graph(nodes, edges)


def _merge_affected_nodes(stored: DataFrame, observations: DataFrame) -> DataFrame:
    affected = stored.join(observations.select("node_id").distinct(), "node_id", "semi")
    affected = affected.select(
        *NODE_COLUMNS, observation_order("0", phase=_STORED_PHASE)
    )
    return merge_nodes(affected.unionByName(observations.select(affected.columns)))


def _merge_affected_edges(
    stored: DataFrame, observations: DataFrame, seq_offset: int, **extra_aggs: Column
) -> DataFrame:
    """Merge the affected edges. Stored edges keep their `seq`; new ones are numbered in order after `seq_offset`."""
    affected = stored.join(observations.select(EDGE_KEY).distinct(), EDGE_KEY, "semi")
    affected = affected.select("*", observation_order(phase=_STORED_PHASE))
    merged = merge_edges(
        union_all([affected, observations.drop("graph_id")]), **extra_aggs
    )
    merged = with_position(merged, [], "observed", *EDGE_KEY)
    seq = expr(f"IF(observed.phase = {_STORED_PHASE}, seq, position + {seq_offset})")
    return merged.withColumn("seq", seq).select(*EDGE_COLUMNS, *extra_aggs)


def upsert_graph(stored: Graph, observations: Graph) -> Graph:
    """Upsert observations into the stored graph, treating them as newer. Unaffected rows pass through unchanged."""
    affected = merge_affected_rows(stored, observations, get_max_seq(stored.edges))
    unaffected_nodes = stored.nodes.join(
        observations.nodes.select("node_id").distinct(), "node_id", "anti"
    )
    unaffected_edges = remove_edges(stored.edges, affected.edges)
    return Graph(
        affected.nodes.unionByName(unaffected_nodes),
        affected.edges.unionByName(unaffected_edges),
    )


def union_graphs(base: Graph, incoming: Graph) -> Graph:
    """Merge `incoming` into `base`, treating the incoming rows as newer."""
    nodes = incoming.nodes.select("*", observation_order("0"))
    return upsert_graph(
        base, Graph(nodes, incoming.edges.select("*", observation_order()))
    )


def remove_edges(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete edges by source, target and type. Unmatched and duplicate keys are allowed."""
    return edges.join(keys.select(EDGE_KEY), EDGE_KEY, "anti")
