"""Detect changes between consecutive snapshots of a graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    isnull,
    lit,
    md5,
    posexplode,
    transform,
    when,
)

from rillmap.functions.json_text import (
    canonicalize_json_object,
    json_object,
    named_struct,
)
from rillmap.functions.text import sorted_distinct
from rillmap.operators.relational import aggregate, pair_consecutive_rows
from rillmap.sources.graph_files import edge_confidence, valid_files
from rillmap.sources.scratch import checkpointed

_ITEM_KEY = ["item", "item_id", "dst_id", "edge_type"]


def diff_snapshots(validated_files: DataFrame) -> DataFrame:
    """Return the nodes and edges `added`, `removed` or `modified` since the previous valid file of the same graph.

    Entries are hashed before any shuffle. Timestamps, tag order and the JSON formatting of attributes
    are ignored.
    """
    digests = concat(transform("nodes", _node_digest), transform("edges", _edge_digest))
    files = checkpointed(
        valid_files(validated_files).select(
            "graph_id", "file_id", digests.alias("entries")
        )
    )
    entries = pair_consecutive_rows(files, ["graph_id"], "file_id").select(
        "*", posexplode("entries")
    )
    digest_pairs = aggregate(
        entries.select("*", "col.*"),
        ["file_id", *_ITEM_KEY, "graph_id", "previous_file_id"],
        old=expr("max_by(digest, pos) FILTER (WHERE NOT is_later)"),
        new=expr("max_by(digest, pos) FILTER (WHERE is_later)"),
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("modified")
    )
    return (
        digest_pairs.filter("old IS DISTINCT FROM new")
        .withColumn("change", change_type)
        .drop("old", "new")
    )


def _node_digest(node: Column) -> Column:
    fields = {
        name: node[name]
        for name in ("node_type", "qualified_name", "display_name", "cluster_id")
    }
    digest = _digest(node, tags=sorted_distinct(node["tags"]), **fields)
    return named_struct(
        item=lit("node"),
        item_id=node["node_id"],
        dst_id=lit(""),
        edge_type=lit(""),
        digest=digest,
    )


def _edge_digest(edge: Column) -> Column:
    digest = _digest(edge, confidence=edge_confidence(edge["confidence"]))
    return named_struct(
        item=lit("edge"),
        item_id=edge["src_id"],
        dst_id=edge["dst_id"],
        edge_type=edge["edge_type"],
        digest=digest,
    )


def _digest(entry: Column, **fields: Column) -> Column:
    return md5(
        json_object(attributes=canonicalize_json_object(entry["attributes"]), **fields)
    )
