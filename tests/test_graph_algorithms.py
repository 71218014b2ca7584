"""Tests for iterative graph algorithms using large-graph plans: shuffle joins and salting of high-degree nodes."""

import random
from functools import partial
from itertools import pairwise

import pytest

from rillmap.operators.graph import arrivals, propagation
from rillmap.operators.graph.topology import Topology
from rillmap.operators.graph.traversal import find_reachable_nodes
from rillmap.operators.skew import Salting
from rillmap.queries import get_all_queries
from rillmap.sources.graph_store import read_graph
from tests.brute_force import ANSWERS, Estate
from tests.brute_force.estate import compute_distances, group_by_key
from tests.comparison import assert_same_rows, run_reference_sql
from tests.landing import make_edge, write_landing_tables, node, make_run_event

NODE_TYPES = [
    "kafka_topic",
    "kafka_topic",
    "catalog_table",
    "external_dataset",
    "flink_job",
]


@pytest.fixture(scope="module")
def tangle(spark, tmp_path_factory):
    """Write a graph with random edges, a high-degree node, a long cycle with an outgoing path, and chained 2-cycles."""
    rng = random.Random(7)
    ids = [f"n{number}" for number in rng.sample(range(1000), 90)]
    pairs = {(rng.choice(ids[:45]), rng.choice(ids[:45])) for _ in range(50)}
    pairs |= {(ids[0], dst) for dst in ids[20:60]}
    pairs |= {*pairwise(ids[60:76]), (ids[71], ids[60])}
    pairs |= {*pairwise(ids[76:86]), *((ids[n + 1], ids[n]) for n in (76, 79, 82))}
    nodes = [node(node_id, rng.choice(NODE_TYPES)) for node_id in ids]
    events = [
        make_run_event(f"jobs {src}", [f"data {src}"], [f"data {dst}", "data hub"])
        for src, dst in sorted(pairs)
    ]
    edges = [make_edge(*pair) for pair in sorted(pairs)]
    return write_landing_tables(
        tmp_path_factory.mktemp("tangle"),
        graph_nodes=nodes,
        graph_edges=edges,
        run_events=events,
    )


@pytest.fixture(autouse=True)
def as_if_large(many_partitions, monkeypatch):
    monkeypatch.setattr(propagation, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(Salting, "measure", partial(Salting.measure, rows_per_salt=10))


@pytest.mark.parametrize(
    "name",
    [
        "flow_components",
        "stage_depth",
        "cycle_members",
        "source_paths",
        "dataset_lineage",
    ],
)
def test_algorithm_matches_brute_force(spark, tangle, name):
    assert_same_rows(
        get_all_queries()[name](spark, tangle), ANSWERS[name](Estate(tangle))
    )


def test_upstream_hops_matches_reference_sql(spark, tangle):
    assert_same_rows(
        get_all_queries()["upstream_hops"](spark, tangle),
        run_reference_sql("upstream_hops", tangle)[1],
    )


@pytest.mark.parametrize("max_hops", [3, None])
def test_origin_counts_are_exact_through_nodes_with_many_origins(
    spark, tangle, monkeypatch, max_hops
):
    monkeypatch.setattr(arrivals, "CROWD", 4)
    estate = Estate(tangle)
    topology = Topology.of(read_graph(spark, tangle))
    origins_df = topology.vertices.selectExpr(
        "vertex", "explode(array(node_type, 'any')) AS group"
    )
    counts_df = arrivals.count_reaching_origins(
        topology.arcs, origins_df, topology.vertices, max_hops
    )
    counts_df = topology.named(
        topology.named(counts_df, "node", "target"), "nearest", "origin"
    )
    origins_by_key = group_by_key(
        ((group, target), (hop, origin.node_id))
        for origin in estate.nodes.values()
        for target, hop in compute_distances(
            estate.successors(), [origin.node_id], max_hops
        ).items()
        for group in (origin.node_type, "any")
    )
    expected = [
        (*key, len(origins), *min(origins)) for key, origins in origins_by_key.items()
    ]
    assert_same_rows(
        counts_df.select("group", "target", "origin_count", "hop", "origin"), expected
    )


def test_upstream_traversal_handles_duplicate_unknown_and_null_seeds(spark, tangle):
    graph = read_graph(spark, tangle)
    estate = Estate(tangle)
    seeds_df = graph.nodes.select("node_id")
    seeds_df = seeds_df.union(seeds_df).union(spark.sql("VALUES ('unknown'), (NULL)"))
    distances = [
        (seed, *item)
        for seed in estate.nodes
        for item in compute_distances(estate.predecessors(), [seed], 7).items()
    ]
    assert_same_rows(
        find_reachable_nodes(graph, seeds_df, "upstream", 7).drop("node_type"),
        [row for row in distances if row[2]],
    )


@pytest.mark.parametrize(
    ("direction", "max_hops"), [("upstream", 0), ("downstream", 51), ("sideways", 3)]
)
def test_traversal_rejects_invalid_direction_or_max_hops(
    spark, tangle, direction, max_hops
):
    graph = read_graph(spark, tangle)
    with pytest.raises(ValueError):
        find_reachable_nodes(graph, graph.nodes, direction, max_hops)
