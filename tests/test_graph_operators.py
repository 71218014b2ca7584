"""Tests for graph operator options that the built-in queries do not use."""

import json

import pytest

from rillmap.operators.graph.integrity import (
    DanglingEdgeError,
    require_no_dangling_edges,
    drop_dangling_edges,
)
from rillmap.operators.graph.merge import union_graphs
from rillmap.operators.graph.selection import NodeFilter, filter_graph
from rillmap.operators.graph.subgraphs import ViewFilter, get_focus_subgraph
from rillmap.operators.graph.traversal import ancestors, find_neighbors
from rillmap.operators.publish.chains import chain_json, upstream_chain
from rillmap.sources.scratch import checkpointed, checkpoint_graph
from tests.comparison import assert_same_rows, collect_rows
from tests.landing import timestamp_at, make_edge, make_graph, node


@pytest.fixture(scope="module")
def small(spark):
    nodes = [node("é"), node("b"), node("alone"), node("table", "catalog_table")]
    return make_graph(
        spark,
        nodes,
        [make_edge("é", "b"), make_edge("b", "table"), make_edge("b", "missing")],
    )


def test_strict_mode_reports_dangling_edge(small):
    with pytest.raises(DanglingEdgeError, match="from b to missing"):
        require_no_dangling_edges(small)
    assert require_no_dangling_edges(drop_dangling_edges(small)).edges.count() == 2


def test_filter_graph_keeps_edges_between_matching_nodes(small):
    filtered = filter_graph(small, NodeFilter(node_type="kafka_topic"))
    assert filtered.nodes.count() == 3
    assert collect_rows(filtered.edges.select("src_id", "dst_id")) == [("é", "b")]


def test_finds_neighbors_of_seed_nodes(spark, small):
    neighbors_df = find_neighbors(
        small, spark.sql("VALUES ('b'), ('missing') AS t(node_id)")
    ).drop("neighbor_type")
    assert_same_rows(
        neighbors_df, [("b", "é", "upstream"), ("b", "table", "downstream")]
    )


def test_unknown_focus_node_is_ignored(small):
    assert get_focus_subgraph(small, "unknown").nodes.count() == 3
    assert (
        get_focus_subgraph(
            small, "unknown", view=ViewFilter(hide_disconnected=False)
        ).nodes.count()
        == 4
    )


def test_chain_json_is_truncated_only_above_byte_limit(small):
    tables_df = small.nodes.filter("node_id = 'table'")
    chain_df = checkpointed(upstream_chain(small, ancestors(small, tables_df)))
    size_bytes = len(chain_json(tables_df, chain_df).first().chain_json.encode())
    results = [
        chain_json(tables_df, chain_df, limit).first()[2:]
        for limit in (size_bytes, size_bytes - 1, 2)
    ]
    assert results == [(2, False), (1, True), (0, True)]


def test_union_graphs_prefers_incoming_rows_and_is_idempotent(spark):
    base = make_graph(
        spark,
        [
            node("a", attributes={"kept": 1, "erased": 2}, tags=["x"], url="u"),
            node("b"),
        ],
        [
            make_edge("b", "b"),
            make_edge("a", "b", attributes={"old": 1}, confidence=0.5),
        ],
    )
    later_timestamps = {"first_seen": timestamp_at(1), "last_seen": timestamp_at(2)}
    incoming = make_graph(
        spark,
        [
            node(
                "a",
                attributes={"erased": None},
                tags=["w"],
                display_name="A",
                cluster_id=None,
                **later_timestamps
            ),
            node("c"),
        ],
        [
            make_edge("c", "a"),
            make_edge("a", "b") | later_timestamps,
            make_edge("a", "c"),
        ],
    )
    merged = checkpoint_graph(union_graphs(base, incoming))

    columns = (
        "display_name",
        "cluster_id",
        "url",
        "tags",
        "attributes",
        "first_seen",
        "last_seen",
    )
    attributes = json.dumps({"kept": 1, "erased": None})
    expected = (
        "A",
        "lkc-core1",
        "u",
        ["w", "x"],
        attributes,
        timestamp_at(-500.000001),
        timestamp_at(2),
    )
    assert_same_rows(merged.nodes.filter("node_id = 'a'").select(*columns), [expected])
    edges = collect_rows(
        merged.edges.orderBy("seq").select(
            "src_id", "dst_id", "confidence", "attributes", "first_seen"
        )
    )
    assert edges == [
        (*endpoints, 1.0, "{}", timestamp_at(-400))
        for endpoints in ("bb", "ab", "ca", "ac")
    ]

    merged_twice = union_graphs(merged, incoming)
    assert_same_rows(merged_twice.nodes, collect_rows(merged.nodes))
    assert_same_rows(merged_twice.edges, collect_rows(merged.edges))
