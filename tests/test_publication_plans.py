"""Tests for publication job plans: scan and shuffle counts, recomputation, and correctness on edge-case rows."""

import json
import re

import pytest
from rillmap.operators.publish import assets
from rillmap.plans import publish
from rillmap.queries import publication
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from tests.comparison import assert_same_rows
from tests.landing import AS_OF, make_edge, make_graph, write_landing_tables, node


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_plan_operators(plans, pattern):
    return sum(
        bool(re.search(pattern, line)) for plan in plans for line in plan.splitlines()
    )


def named(node_id, node_type, name):
    return node(name, node_type) | {"node_id": node_id}


@pytest.fixture
def plans(spark, many_partitions, monkeypatch):
    """Capture the physical plan of every DataFrame that the test checkpoints or writes."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return captured_plans


def test_event_pairs_scan_edges_once_and_filter_facets_once(
    spark, odd_folder, output, plans
):
    publish.publish_event_pairs(read_graph(spark, odd_folder), output, AS_OF)
    assert count_plan_operators(plans, "FileScan parquet .*node_id") == 2
    assert count_plan_operators(plans, "FileScan parquet .*edge_type") == 1
    assert count_plan_operators(plans, "Exchange") <= 10
    assert count_plan_operators(plans, "Filter .*regexp_replace") == 0


def test_final_google_entries_are_shuffled_once(spark, odd_folder, output, plans):
    graph = read_graph(spark, odd_folder)
    report = publish.publish_google_lineage(
        graph, read_table(spark, odd_folder, "catalog_items"), output, AS_OF
    )
    assert not report.errors
    assert count_plan_operators(plans, "Exchange .*(entry_id|bucket)") == 1


@pytest.mark.usefixtures("many_partitions")
def test_entry_upsert_is_idempotent_with_null_duplicate_and_colliding_ids(
    spark, output
):
    nodes = [
        *[named("t", "kafka_topic", "a b")] * 2,
        named("s", "kafka_topic", "A_B"),
        named("t", "connector", "twin"),
        named(None, "kafka_topic", "no-id")
        | {"attributes": '{"description": "Its own"}'},
        node("no-name", qualified_name=None),
        node("no-cluster", cluster_id=""),
        node("schema", "schema", {"fields": [{"name": "f"}]}),
    ]
    entries_df = assets.catalog_entries(
        make_graph(spark, nodes, [make_edge("t", "schema", "has_schema")])
    )
    expected = [
        (
            "lkc-core1-a_b",
            "t",
            "Kafka topic on cluster lkc-core1",
            '{"fields":[{"name":"f"}]}',
        ),
        (
            "connector-lkc-core1-twin",
            "t",
            "Kafka connector on cluster lkc-core1",
            '{"fields":[{"name":"f"}]}',
        ),
        ("lkc-core1-no-id", None, "Its own", "{}"),
    ]
    assert publish.publish_catalog_entries(entries_df.limit(0), output) == 0
    for _ in range(2):
        assert publish.publish_catalog_entries(entries_df, f"{output}/full") == 3
        stored_df = spark.read.parquet(f"{output}/full/entries")
        assert_same_rows(
            stored_df.select("entry_id", "node_id", "description", "aspect"), expected
        )


def test_datazone_assets_are_computed_once_for_upsert_and_result(
    spark, odd_folder, plans
):
    result_df = publication.publish_datazone_lineage(spark, odd_folder)
    assert (
        count_plan_operators([get_executed_plan(result_df)], "Exchange|FileScan") == 0
    )
    assert sum("Schema fields:" in plan for plan in plans) == 1


def test_datazone_returns_all_topics_and_deduplicates_stored_assets_by_external_id(
    spark, tmp_path, output, monkeypatch
):
    nodes = [
        *(named(node_id, "kafka_topic", "shared") for node_id in ("a", "b", "b", None)),
        node("no-name", qualified_name=None),
        node("no-cluster", cluster_id=""),
        node("schema", "schema", {"fields": [{"name": "f"}]}),
    ]
    folder = write_landing_tables(
        tmp_path,
        graph_nodes=nodes,
        graph_edges=[
            make_edge(src_id, "schema", "has_schema") for src_id in ("a", None)
        ],
    )
    monkeypatch.setattr(publication, "scratch_folder", lambda *_: output)
    result_df = publication.publish_datazone_lineage(spark, folder)
    assert_same_rows(
        result_df.select("node_id", "field_count"),
        [("a", 1), ("b", 0), ("b", 0), (None, 0)],
    )
    stored_df = spark.read.parquet(f"{output}/assets")
    assert_same_rows(
        stored_df.select("external_id", "node_id"), [("kafka:lkc-core1.shared", "b")]
    )


def test_shared_asset_failure_does_not_block_datazone_events(
    spark, odd_folder, output, monkeypatch
):
    def fail(_):
        raise OSError("interrupted by the test")

    monkeypatch.setattr(assets, "datazone_assets", fail)
    monkeypatch.setattr(publication, "scratch_folder", lambda *_: output)
    with pytest.raises(OSError):
        publication.publish_datazone_lineage(spark, odd_folder)
    assert not spark.read.text(f"{output}/events").isEmpty()
