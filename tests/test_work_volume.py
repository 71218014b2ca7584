"""Tests that checkpointed row counts stay linear in input and output size for high fan-in and deeply nested SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rillmap.queries import get_all_queries
from rillmap.sources.scratch import get_checkpoint_dir
from tests.brute_force import ANSWERS, Estate
from tests.comparison import assert_same_rows
from tests.landing import (
    make_avro_schema,
    make_edge,
    make_flink_statement,
    write_landing_tables,
    node,
    schema_version,
)

ORIGINS = [f"origin-{n}" for n in range(1500)]


def dead_ends():
    """Build a graph where many sources feed one job, and only one of that job's many outputs is a table."""
    topics = [f"topic-{n}" for n in range(1500)]
    nodes = [
        *(node(n, "external_dataset") for n in ORIGINS),
        *map(node, ["hub", *topics]),
        node("t", "catalog_table"),
    ]
    return nodes, [
        *((origin, "hub") for origin in ORIGINS),
        *(("hub", output) for output in ["t", *topics]),
    ]


def gradual_fan_out():
    """Build a graph where many tagged topics feed one job, then 30 jobs, then 900 tables, keeping out-degrees low."""
    nodes = [
        *(node(origin, tags=["PII"]) for origin in ORIGINS),
        *(node(f"t{n}", "catalog_table") for n in range(900)),
    ]
    nodes += [
        node(job, "flink_job") for job in ["hub", *(f"job-{n}" for n in range(30))]
    ]
    edges = [
        *((origin, "hub") for origin in ORIGINS),
        *(("hub", f"job-{n}") for n in range(30)),
    ]
    return nodes, edges + [(f"job-{n % 30}", f"t{n}") for n in range(900)]


def own_tables_too():
    """Extend `gradual_fan_out` with a dedicated table per topic, so each topic has a distinct downstream set."""
    nodes, edges = gradual_fan_out()
    tables = [node(f"table-of-{origin}", "catalog_table") for origin in ORIGINS]
    return nodes + tables, edges + [
        (origin, f"table-of-{origin}") for origin in ORIGINS
    ]


@pytest.mark.parametrize(
    ("query", "shape"),
    [
        ("source_paths", dead_ends),
        ("sensitive_tag_reach", gradual_fan_out),
        ("sensitive_tag_reach", own_tables_too),
    ],
)
def test_traversal_does_not_materialize_all_reachable_pairs(
    spark, tmp_path, query, shape
):
    nodes, edges = shape()
    folder = write_landing_tables(
        tmp_path, graph_nodes=nodes, graph_edges=[make_edge(*edge) for edge in edges]
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    expected = ANSWERS[query](Estate(folder))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert_same_rows(get_all_queries()[query](spark, folder), expected)
    checkpointed_row_count = sum(
        pq.read_metadata(path).num_rows
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < checkpointed_row_count < 10 * (len(nodes) + len(edges) + len(expected))


def test_deeply_nested_statement_does_not_recheckpoint_flat_statements(spark, tmp_path):
    fields = {f"f{n}": "int" for n in range(20)}
    flat_jobs = [f"flat{n}" for n in range(150)]
    crawl = [
        schema_version("a-value", 1, make_avro_schema(**fields)),
        schema_version("a-value", 2, make_avro_schema(**fields | {"f0": "string"})),
        make_flink_statement(
            "deep",
            "INSERT INTO deep SELECT * FROM "
            + "(SELECT * FROM " * 20
            + "(SELECT f0 FROM flat0"
            + ")" * 21,
        ),
        *(
            make_flink_statement(
                name, f"INSERT INTO {name} SELECT {', '.join(fields)} FROM a"
            )
            for name in flat_jobs
        ),
    ]
    topic_prefix = "confluent:kafka_topic:env-a:"
    job_prefix = "confluent:flink_job:env-a:"
    hops = dict.fromkeys(flat_jobs, 1) | {"deep": 2}
    expected = [
        (topic_prefix + "a", "f0", topic_prefix + name, "f0", 2, hop, job_prefix + name)
        for name, hop in hops.items()
    ]
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert_same_rows(
        get_all_queries()["breaking_change_impact"](
            spark, write_landing_tables(tmp_path, crawl_items=crawl)
        ),
        expected,
    )
    checkpointed_row_count = sum(
        pq.read_metadata(path).num_rows
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < checkpointed_row_count < 15 * len(fields) * len(flat_jobs)
