"""Tests for publication job outputs other than the tables returned by the queries."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name, xxhash64

from rillmap import Graph
from rillmap.operators.publish import assets
from rillmap.plans import publish
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from tests.brute_force import Estate
from tests.brute_force.publication import chain_summary, table_properties
from tests.comparison import assert_same_rows
from tests.landing import (
    AS_OF,
    make_catalog_item,
    catalog_table,
    make_edge,
    make_graph,
    node,
    table,
)


def read_exported_events(output):
    return [
        json.loads(line)
        for part in Path(output, "events").glob("part-*")
        for line in part.read_text().splitlines()
    ]


def fail(*_):
    raise OSError("the catalog is unreachable")


def test_unity_publish_writes_properties_and_comments_without_duplicates(
    spark, odd_folder, output
):
    graph = read_graph(spark, odd_folder)
    estate = Estate(odd_folder)
    first_report = publish.publish_unity_lineage(graph, output, AS_OF)
    rerun_report = publish.publish_unity_lineage(graph, output, AS_OF)
    rows = spark.read.parquet(f"{output}/lineage_ancestors").collect()
    assert first_report.counts == rerun_report.counts
    assert (
        first_report.counts["tables_updated"],
        first_report.counts["ancestor_rows"],
    ) == (3, len(rows))
    assert_same_rows(
        spark.read.parquet(f"{output}/properties").drop("qualified_name"),
        table_properties(estate),
    )
    comment = (
        spark.read.parquet(f"{output}/comments")
        .filter("table_id = 'unity'")
        .first()
        .comment
    )
    summary = dict(chain_summary(estate))["unity"]
    assert (
        comment
        == f"{summary}\nEnvironment: env-core\nLast synced: 2025-03-10T00:00:00+00:00"
    )


def test_glue_publish_preserves_definitions_reports_missing_tables_and_is_idempotent(
    spark, odd_folder, output
):
    graph = read_graph(spark, odd_folder)
    report = publish.publish_glue_lineage(
        graph, read_table(spark, odd_folder, "catalog_items"), output, AS_OF
    )
    assert report.counts == {"tables_updated": 1} and list(report.errors) == ["missing"]
    assert spark.read.parquet(f"{output}/missing").first().table_id == "glue-unknown"
    update = spark.read.parquet(f"{output}/updates").first()
    assert update.partition_keys == ["b", None, "a"] and update.description.startswith(
        "Upstream lineage:"
    )

    updated_items_df = table(
        spark,
        "catalog_items",
        [
            make_catalog_item(
                "glue_table",
                "glue://d/t",
                glue={"parameters": json.dumps(update.parameters)},
            )
        ],
    )
    publish.publish_glue_lineage(graph, updated_items_df, output, AS_OF)
    assert (
        spark.read.parquet(f"{output}/updates").first().parameters == update.parameters
    )


def test_google_entries_and_patches_include_aspects(spark, odd_folder, output):
    graph = read_graph(spark, odd_folder)
    report = publish.publish_google_lineage(
        graph, read_table(spark, odd_folder, "catalog_items"), output, AS_OF
    )
    assert not report.errors and report.counts["events"] == len(
        read_exported_events(output)
    )
    entry = spark.read.parquet(f"{output}/entries").filter("node_id = 'group'").first()
    assert (entry.display_name, entry.description) == (
        "group",
        "Kafka consumer group on cluster lkc-core1",
    )
    assert json.loads(entry.aspect) == {"state": "stable", "is_simple": "false"}
    assert list(
        json.loads(
            spark.read.parquet(f"{output}/patches")
            .filter("node_id = 'job'")
            .first()
            .attributes
        )
    ) == ["sql"]

    renamed_df = graph.nodes.filter("node_id = 'group'").replace(
        "group", "renamed", "display_name"
    )
    assert (
        publish.publish_catalog_entries(
            assets.catalog_entries(Graph(renamed_df, graph.edges)), output
        )
        == 1
    )
    entries_df = spark.read.parquet(f"{output}/entries")
    assert (
        entries_df.count() == report.counts["entries"]
        and entries_df.filter("display_name = 'renamed'").count() == 1
    )


def test_google_events_are_empty_without_bigquery_tables(spark, odd_folder):
    graph = read_graph(spark, odd_folder)
    assert publish.build_google_events(
        Graph(graph.nodes.filter("system_type != 'google'"), graph.edges), AS_OF
    ).isEmpty()


def test_failed_steps_do_not_block_events_or_other_catalogs(
    spark, odd_folder, output, monkeypatch
):
    for step in ("catalog_entries", "process_patches", "datazone_assets"):
        monkeypatch.setattr(assets, step, fail)
    monkeypatch.setitem(publish.PUBLISHERS, "glue", fail)
    graph = read_graph(spark, odd_folder)
    catalog_items_df = read_table(spark, odd_folder, "catalog_items")
    report = publish.publish_to_catalogs(
        ["glue", "google", "datazone"], graph, catalog_items_df, output, AS_OF
    )
    assert set(report.errors) == {
        "glue",
        "google.entries",
        "google.patches",
        "datazone.assets",
    }
    for catalog, schemes in (
        ("google", {"kafka", "bigquery"}),
        ("datazone", {"kafka", "bigquery", "aws"}),
    ):
        events = read_exported_events(f"{output}/{catalog}")
        assert all(event["inputs"] + event["outputs"] for event in events)
        assert {
            d["namespace"].split(":")[0]
            for event in events
            for d in event["inputs"] + event["outputs"]
        } == schemes


def test_start_event_immediately_precedes_matching_complete_event(
    spark, odd_folder, output
):
    publish.publish_event_pairs(read_graph(spark, odd_folder), output, AS_OF)
    events = read_exported_events(output)
    assert [event | {"eventType": "COMPLETE"} for event in events[::2]] == events[1::2]
    assert {event["eventType"] for event in events[::2]} == {"START"}
    assert '"facets": {}' not in json.dumps(
        events
    ) and "confluent_kafka" not in json.dumps(events)


def test_platform_only_export_overwrites_full_export(spark, odd_folder, output):
    graph = read_graph(spark, odd_folder)
    full_report = publish.export_run_events(graph, output, AS_OF)
    platform_report = publish.export_run_events(
        graph, output, AS_OF, platform_nodes_only=True
    )
    events = read_exported_events(output)
    assert (
        len(events) == platform_report.counts["events"] < full_report.counts["events"]
    )
    assert all(
        d["namespace"].startswith("confluent://")
        for event in events
        for d in event["inputs"] + event["outputs"]
    )


def test_skewed_ancestor_rows_are_written_across_tasks_with_full_chain(spark, output):
    topics = [f"topic-{n}" for n in range(4000)]
    nodes = [catalog_table("hot", "UNITY_CATALOG", "a.b.hot"), *map(node, topics)]
    publish.publish_unity_lineage(
        make_graph(spark, nodes, [make_edge(topic, "hot") for topic in topics]),
        output,
        AS_OF,
    )
    ancestors_df = spark.read.parquet(f"{output}/lineage_ancestors")
    rows = ancestors_df.select(
        input_file_name().alias("file"), xxhash64("chain_json").alias("chain")
    ).collect()
    assert (
        len({row.chain for row in rows}) == 1
        and len(json.loads(ancestors_df.first().chain_json)) == len(rows) == 4000
    )
    assert max(Counter(row.file for row in rows).values()) < 2000
    footers = map(pq.read_metadata, Path(output).glob("lineage_ancestors/*.parquet"))
    assert max(footer.row_group(0).num_rows for footer in footers) < 500
