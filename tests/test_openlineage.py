"""Tests for OpenLineage run event serialization and conversion to and from graphs."""

import json

import pytest
from rillmap.operators.openlineage import event_log
from rillmap.operators.openlineage.dialects import normalize_namespaces
from rillmap.operators.openlineage.event_walk import (
    get_event_dataset_usage,
    traverse_events,
)
from rillmap.queries.publication import export_run_events
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from rillmap.sources.run_events import parse_valid_events, serialize_event
from tests.brute_force import Estate
from tests.brute_force import events as brute_force
from tests.comparison import assert_same_rows
from tests.landing import message, node, make_lineage_entity, make_run_event, table


def has_null(value):
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return value is None or any(map(has_null, children))


def test_exported_payloads_are_valid_and_complete(spark, odd_folder):
    estate = Estate(odd_folder)
    rows = export_run_events(spark, odd_folder).collect()
    facets_by_node_id = {row[0]: row[3] for row in brute_force.lineage_entities(estate)}
    runs_by_id = {run.run_id: run for run in brute_force.stored_runs(estate)}
    assert parse_valid_events(
        table(spark, "run_events", [message(row.payload) for row in rows])
    ).count() == len(rows)
    for row in rows:
        event, run = json.loads(row.payload), runs_by_id[row.run_id]
        assert not has_null(event) and event["producer"] and event["schemaURL"]
        assert (event["eventTime"], event["eventType"]) == (
            "2025-03-10T00:00:00Z",
            "COMPLETE",
        )
        assert ",".join(sorted(event["job"].get("facets", {}))) == (
            "" if run.identity else facets_by_node_id[run.node.node_id]
        )
        for role in ("input", "output"):
            actual = [
                (d["namespace"], d["name"], ",".join(sorted(d.get("facets", {}))))
                for d in event[f"{role}s"]
            ]
            expected = [
                (
                    brute_force.get_namespace(n),
                    n.qualified_name,
                    facets_by_node_id[n.node_id],
                )
                for n, _ in run[role]
            ]
            assert sorted(actual) == sorted(expected)
        for entity in (event["job"], *event["inputs"], *event["outputs"]):
            assert all(
                facet["_producer"] for facet in entity.get("facets", {}).values()
            )


def test_event_round_trip_preserves_all_facets(spark):
    output_dataset = make_lineage_entity("s3://b out", custom={"n": [1, "1"]}) | {
        "outputFacets": {"outputStatistics": {"rowCount": 5}}
    }
    raw_event = make_run_event(
        make_lineage_entity("jobs j", sql={"query": "SELECT 'größe 🌊'"}),
        ["s3://b in"],
        [output_dataset],
    )
    (payload,) = (
        parse_valid_events(table(spark, "run_events", [raw_event]))
        .select(serialize_event())
        .first()
    )
    assert {
        key: value for key, value in json.loads(payload).items() if key != "schemaURL"
    } == json.loads(raw_event["payload"])


@pytest.fixture(scope="module")
def log(spark, odd_folder):
    return parse_valid_events(read_table(spark, odd_folder, "run_events"))


@pytest.mark.parametrize("target", ["google", "datazone"])
def test_normalize_namespaces_is_idempotent(log, odd_folder, target):
    references_df = event_log.extract_dataset_references(
        normalize_namespaces(normalize_namespaces(log, target), target)
    )
    expected = [
        row[1:3] + row[4:]
        for row in brute_force.normalize_namespaces(Estate(odd_folder))
        if row[0] == target
    ]
    assert_same_rows(
        references_df.select("seq", "role", *event_log.DATASET_KEY), expected
    )


def test_job_and_dataset_listings_support_glob_filters(log):
    assert_same_rows(
        event_log.list_jobs(log, "pl*", "[!a-b]").select("job_name"), [("c",), ("d",)]
    )
    assert_same_rows(
        event_log.list_datasets(log, "?", "t*").select("dataset_name"),
        [("two",), ("three",)],
    )


def test_paginates_events_filtered_by_run_id(log):
    pages_df = event_log.paginate_events(
        log, event_log.EventFilter(run_id="run-2"), page_size=2
    )
    expected = [(1, 1, "COMPLETE"), (1, 2, "FAIL"), (2, 1, "COMPLETE")]
    assert_same_rows(pages_df.select("page_no", "position", "event_type"), expected)


def test_traverses_event_log_downstream(spark, log):
    seeds_df = spark.sql("VALUES ('x', 'two') AS t(dataset_namespace, dataset_name)")
    lineage = traverse_events(
        get_event_dataset_usage(log), seeds_df, "downstream", depth=2
    )
    assert_same_rows(
        lineage.jobs.select("job_name", "level_no"), [("a", 1), ("b", 2), ("c", 2)]
    )
    assert lineage.datasets.count() == 3
