"""Validate approximate aggregates, model predictions and hash fingerprints against ground truth."""

import math
import random
from bisect import bisect_left, bisect_right

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rillmap.operators.analysis import suggestions
from rillmap.queries.analysis import impact_size_estimate, suggest_memberships
from rillmap.queries.changes import snapshot_fingerprints
from rillmap.queries.enrichment import throughput_profile
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import table_path
from tests.brute_force import Estate
from tests.brute_force.changes import poll_contents
from tests.brute_force.estate import group_by_key
from tests.brute_force.graph import compute_exact_impact
from tests.comparison import assert_same_rows, collect_rows
from tests.landing import make_edge, write_landing_tables, node, make_metric_point
from tests.odd_estate import EDGES, NODES, METRIC_POINTS


def test_impact_estimates_stay_within_tolerance_beyond_sketch_size(spark, tmp_path):
    fan_out_edges = [
        make_edge(f"n{child // 12}", f"n{child}") for child in range(1, 6000)
    ] + [make_edge("n5999", "n0"), make_edge("n1", "n2")]
    folder = write_landing_tables(
        tmp_path,
        graph_nodes=NODES + [node(f"n{n}") for n in range(6000)],
        graph_edges=EDGES + fan_out_edges,
    )
    expected = compute_exact_impact(Estate(folder))
    rows = collect_rows(impact_size_estimate(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(expected)
    for node_id, _, direct_count, impact_size in rows:
        expected_direct_count, expected_impact_size = expected[node_id]
        assert direct_count == expected_direct_count <= impact_size
        assert impact_size == pytest.approx(expected_impact_size, rel=0.1)


def test_throughput_profile_is_within_error_bounds(spark, tmp_path):
    rng = random.Random(3)
    random_points = [
        make_metric_point(
            f"key-{rng.randrange(9000)}", rng.expovariate(1), cluster_id="busy"
        )
        for _ in range(60_000)
    ]
    populated_points = [
        p
        for p in METRIC_POINTS + random_points
        if p["resource_key"] and p["metric_value"] is not None
    ]
    groups = group_by_key(
        ((p["cluster_id"], p["metric"]), p)
        for p in populated_points
        if not math.isnan(p["metric_value"])
    )
    rows = collect_rows(
        throughput_profile(
            spark,
            write_landing_tables(tmp_path, metric_points=METRIC_POINTS + random_points),
        )
    )
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for cluster, metric, count, peak, *quantiles, resource_count in rows:
        values = sorted(p["metric_value"] for p in groups[cluster, metric])
        assert (count, peak) == (len(values), values[-1])
        assert resource_count == pytest.approx(
            len({p["resource_key"] for p in groups[cluster, metric]}), rel=0.05
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            tolerance = 0.01 * count + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, value) + tolerance
            )


def test_fingerprints_match_if_and_only_if_contents_match(
    spark, odd_folder, sample_folder
):
    for folder in (odd_folder, sample_folder):
        contents = poll_contents(Estate(folder))
        polls = {
            row[:3]: row[4:]
            for row in collect_rows(snapshot_fingerprints(spark, folder))
            if row[3]
        }
        assert {poll: size for poll, (size, _) in polls.items()} == {
            poll: len(c) for poll, c in contents.items()
        }
        pairs = {
            (contents[poll], fingerprint) for poll, (_, fingerprint) in polls.items()
        }
        assert (
            len(pairs)
            == len({content for content, _ in pairs})
            == len({fingerprint for _, fingerprint in pairs})
        )


@pytest.fixture(scope="module")
def suggested(spark, sample_folder):
    return suggest_memberships(spark, sample_folder)


def test_recall_on_held_out_links_meets_threshold(spark, sample_folder, suggested):
    links = suggestions.get_membership_links(read_graph(spark, sample_folder))
    held_out = {
        (link.group_id, link.topic_id) for link in links.collect() if link.seq % 5 == 0
    }
    recall = len(held_out & {row[:2] for row in collect_rows(suggested)}) / len(
        held_out
    )
    assert len(held_out) >= 50 and recall >= 0.75
    assert suggestions.compute_recall(
        suggested, links.filter("seq % 5 = 0")
    ) == pytest.approx(recall)


def test_suggestions_are_ranked_new_links_within_same_environment(
    spark, sample_folder, odd_folder, suggested
):
    for folder, result in (
        (sample_folder, suggested),
        (odd_folder, suggest_memberships(spark, odd_folder)),
    ):
        estate = Estate(folder)
        training_links = {
            (e.src_id, e.dst_id)
            for e in estate.edges
            if e.edge_type == "member_of" and e.seq % 5
        }
        for group, group_suggestions in group_by_key(
            (row[0], row[1:]) for row in collect_rows(result)
        ).items():
            ranks = [
                rank
                for _, rank, _ in sorted(
                    group_suggestions, key=lambda row: (-row[2], row[0])
                )
            ]
            assert ranks == [1, 2, 3, 4, 5][: len(ranks)]
            for topic, _, score in group_suggestions:
                assert (group, topic) not in training_links and 0 <= score <= 1
                assert (
                    estate.nodes[topic].environment_id
                    == estate.nodes[group].environment_id
                    is not None
                )


def test_held_out_links_do_not_leak_into_training(
    spark, sample_folder, suggested, tmp_path
):
    nodes, edges = (
        pq.read_table(table_path(sample_folder, name))
        for name in ("graph_nodes", "graph_edges")
    )
    held_out = [
        row["seq"]
        for row in edges.to_pylist()
        if row["edge_type"] == "member_of" and row["seq"] % 5 == 0
    ]
    folder = write_landing_tables(
        tmp_path,
        graph_nodes=nodes,
        graph_edges=edges.filter(~pc.field("seq").isin(held_out)),
    )
    assert_same_rows(suggest_memberships(spark, folder), collect_rows(suggested))


def test_per_family_candidate_pruning_preserves_exact_top_five(
    spark, sample_folder, suggested
):
    graph = read_graph(spark, sample_folder)
    all_pairs = suggestions.suggest_memberships(
        graph, suggestions.get_membership_links(graph).filter("seq % 5 != 0"), 10_000
    )
    assert_same_rows(all_pairs.filter("rank_no <= 5"), collect_rows(suggested))
