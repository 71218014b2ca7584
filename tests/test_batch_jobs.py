"""Test batch job outputs, reports and rerun behavior."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rillmap import Graph
from rillmap.operators.extract.assemble import Extraction
from rillmap.operators.extract.crawl import filter_named_items, build_platform_nodes
from rillmap.plans import shop
from rillmap.plans.enrich import enrich_graph
from rillmap.plans.extract import extract_and_publish, extract_graph, read_ancestors
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from rillmap.sources.tables import CatalogSchema
from tests.comparison import assert_same_rows, collect_rows
from tests.landing import (
    AS_OF,
    make_avro_schema,
    make_connector,
    make_crawl_item,
    make_flink_statement,
    write_landing_tables,
    schema_version,
)
from tests.odd_estate import ACCOUNTS_TOPIC, CLUSTERS

CRAWL_ITEMS = [
    make_flink_statement("copy", "INSERT INTO out SELECT * FROM t"),
    make_crawl_item("topic", "t", topic={"partitions_count": 3}),
    make_crawl_item("topic", "idle"),
    make_crawl_item("topic", "other-cluster", cluster_id="lkc-2"),
    make_crawl_item("topic", "other-environment", environment_id="env-b"),
    make_crawl_item(
        "governance",
        "t",
        cluster_id=None,
        governance={"owner": "ada", "classifications": ["PII"]},
    ),
    make_connector(
        "sink",
        {"connector.class": "S3Sink", "s3.bucket.name": "b", "topics": "t"},
        resource_id="lcc-1",
    ),
    schema_version("t-value", 1, make_avro_schema(id="long")),
    schema_version("gone-value", 1, make_avro_schema(id="long")),
    make_crawl_item("tableflow_topic", "t"),
]


def collect_nodes_by_id(nodes):
    return {
        row.node_id: row.asDict() | {"attributes": json.loads(row.attributes)}
        for row in nodes.collect()
    }


def test_extraction_merges_observations_and_reports_counts(spark, tmp_path, output):
    report = extract_and_publish(
        spark,
        write_landing_tables(tmp_path, crawl_items=CRAWL_ITEMS, clusters=CLUSTERS),
        output,
        AS_OF,
    )
    counts_by_system = {"nodes.confluent": 11, "nodes.external": 1, "nodes.google": 1}
    totals = {
        "nodes": 13,
        "edges": 8,
        "warnings": 4,
        "ancestor_rows": 2,
        "tables_updated": 1,
    }
    assert (report.counts, report.errors) == (counts_by_system | totals, {})

    nodes = collect_nodes_by_id(read_graph(spark, output).nodes)
    topic = nodes["confluent:kafka_topic:env-a:t"]
    topic_config = {
        "partitions_count": 3,
        "replication_factor": None,
        "is_internal": False,
    }
    assert topic["attributes"] == topic_config | {"owner": "ada"}
    assert [topic[name] for name in ("tags", "environment_name", "cluster_name")] == [
        ["PII"],
        "Zürich",
        "one",
    ]
    assert nodes["confluent:kafka_topic:env-a:dlq-lcc-1"]["attributes"] == {
        "role": "dlq",
        "for_connector": "sink",
    }
    assert nodes["confluent:schema:env-a:t-value"]["attributes"]["fields"] == [
        {"name": "id", "type": "long"}
    ]
    dropped_edge_warnings = spark.read.parquet(f"{output}/warnings").filter(
        "warning = 'dropped_edge'"
    )
    assert collect_rows(dropped_edge_warnings.select("node_id")) == [
        ("confluent:kafka_topic:env-a:gone",)
    ]

    report = extract_and_publish(spark, str(tmp_path / "nothing-landed"), output, AS_OF)
    assert not any(report.counts.values()) and not report.errors
    assert (
        read_graph(spark, output).nodes.isEmpty()
        and read_ancestors(spark, output).isEmpty()
    )


def test_extraction_supports_scope_filters_and_disabled_or_custom_extractors(
    spark, tmp_path, output
):
    def extract_archives(crawl):
        topics = filter_named_items(crawl, "topic").filter("item_name = 'idle'")
        archives = build_platform_nodes(
            topics, "external_dataset", display_name=lit("archive")
        )
        return Graph(
            archives,
            archives.selectExpr(
                "seq",
                "node_id AS src_id",
                "node_id AS dst_id",
                "'transforms' AS edge_type",
            ),
        )

    config = Extraction(
        ["env-a"],
        ["lkc-1"],
        ["connectors", "schemas", "tableflow"],
        custom_extractors=[extract_archives],
    )
    report = extract_graph(
        spark,
        write_landing_tables(tmp_path, crawl_items=CRAWL_ITEMS * 2),
        output,
        AS_OF,
        config,
    )
    assert_same_rows(
        read_graph(spark, output).nodes.select("display_name"),
        zip(["t", "idle", "copy", "out", "archive"]),
    )
    assert report.counts["edges"] == 3
    with pytest.raises(ValueError, match="unknown extractors"):
        Extraction(disabled=["typo"])


def test_enrichment_adds_catalog_data_and_can_be_rerun_in_place(
    spark, odd_folder, output
):
    enrich_graph(spark, odd_folder, odd_folder, output, AS_OF)
    graph = read_graph(spark, output)
    unchanged_filter = (
        "node_id LIKE 'broken%' OR node_id IN ('indented', 'glue-unknown', 'jobless')"
    )
    assert sorted(collect_rows(graph.nodes.filter(unchanged_filter))) == sorted(
        collect_rows(read_graph(spark, odd_folder).nodes.filter(unchanged_filter))
    )

    nodes = collect_nodes_by_id(graph.nodes.filter(f"NOT ({unchanged_filter})"))
    assert nodes["glue"]["attributes"]["parameters"]["lineage.stale"] == "x"
    assert nodes["databricks:uc_table::c.s.new"]["attributes"].items() >= {
        ("derived", True),
        ("metrics_active", True),
    }
    assert nodes["stable"]["attributes"]["metrics_total_lag"] == 2**40
    notebook_id = "databricks:notebook:env-core:7"
    assert nodes[notebook_id]["attributes"].items() >= {
        ("job_id", 90071992547409931),
        ("last_run_state", "RUNNING"),
    }
    edges = collect_rows(graph.edges.select("src_id", "dst_id", "edge_type"))
    assert (
        len(edges) == len(set(edges)) and ("unity", "mart", "transforms") not in edges
    )
    query_id = "google:catalog_query:main:y"
    assert {
        ("unity", "mart", "materializes"),
        (notebook_id, "mart", "produces"),
        ("bq-t", query_id, "transforms"),
    } <= set(edges)

    report = enrich_graph(
        spark, output, odd_folder, output, AS_OF.replace(year=2026), catalogs=False
    )
    assert report.counts["edges"] == len(edges)
    (accounts_node,) = collect_nodes_by_id(
        read_graph(spark, output).nodes.filter(col("node_id") == ACCOUNTS_TOPIC)
    ).values()
    assert (
        "metrics_active" in nodes[ACCOUNTS_TOPIC]["attributes"]
        and "metrics_active" not in accounts_node["attributes"]
    )


def test_mirror_rerun_overwrites_data_and_schema(spark, odd_folder, output):
    sources = shop.build_shop_tables(
        *(
            read_table(spark, odd_folder, name)
            for name in ("shop_orders", "shop_customers")
        )
    )
    schema = CatalogSchema("mirror_test", output)
    first_report = shop.mirror_tables(sources, schema)
    rerun_report = shop.mirror_tables(sources, schema, {"orders_v2": ["price"]})
    assert rerun_report.counts == {"orders_v2": first_report.counts["orders_v2"]}
    assert spark.table("mirror_test.orders_v2").dtypes == [("price", "decimal(10,2)")]
