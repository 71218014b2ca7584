"""Tests that queries tolerate JSON type mismatches and duplicate keys. The corrupted rows are synthetic."""

import json
import random
from itertools import pairwise
from types import SimpleNamespace

import pytest

from rillmap.functions.compatibility import breaks
from rillmap.queries import get_all_queries
from rillmap.sources.scratch import get_checkpoint_dir
from tests.brute_force.estate import parse
from tests.landing import make_avro_schema, write_landing_tables
from tests.odd_estate import EDGE_CASE_TABLES

INVALID_VALUES = [
    "7",
    "1e400",
    "true",
    '""',
    '"{"',
    '["x", null]',
    '{"a": 1, "a": {"b": 2, "b": 3}}',
    "[[]]",
    "null",
]

# Together, these queries cover every expression that parses JSON.
JSON_PARSING_QUERIES = """extract_graph schema_compatibility enrich_graph import_graph_files export_graph graph_diff merge_edges
    schema_drift unused_topics stream_lineage list_datasets list_jobs publish_glue_lineage publish_google_lineage
    publish_event_pairs catalog_entries audit_events flatten_poll_pages""".split()


def corrupt_json(value, rng):
    if rng.random() < 0.07:
        return rng.choice(INVALID_VALUES)
    if isinstance(value, dict):
        entries = [
            *value.items(),
            *(entry for entry in value.items() if rng.random() < 0.1),
        ]
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{corrupt_json(item, rng)}" for key, item in entries
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(corrupt_json(item, rng) for item in value)}]"
    return json.dumps(value)


def corrupt_value(value, rng):
    if isinstance(value, dict):
        return {key: corrupt_value(item, rng) for key, item in value.items()}
    return corrupt_json(parse(value), rng) if isinstance(parse(value), dict) else value


def get_identity_columns(row):
    """Return the key columns that must differ between copies of a row, or deduplication would keep only the last."""
    return (
        {"item_name"}
        if "subject" in row
        else {"node_id", "src_id", "dst_id"} & set(row)
    )


@pytest.fixture(scope="module")
def corrupted_folder(spark, tmp_path_factory):
    rng = random.Random(11)
    tables = dict(EDGE_CASE_TABLES)
    for name in sorted(set(tables) - {"clusters"}):
        tables[name] = [
            corrupt_value(row, rng)
            | {key: f"{copy_index}{row[key]}" for key in get_identity_columns(row)}
            for copy_index in range(25)
            for row in tables[name]
        ]
    return write_landing_tables(tmp_path_factory.mktemp("corrupted"), **tables)


@pytest.mark.parametrize("name", JSON_PARSING_QUERIES)
def test_query_tolerates_corrupted_json(spark, corrupted_folder, name):
    assert get_all_queries()[name](spark, corrupted_folder).toArrow().num_rows


def test_compatibility_check_tolerates_corrupted_schemas():
    array_schema = {
        "type": "array",
        "items": [
            "null",
            make_avro_schema(kind={"type": "enum", "symbols": ["A", "\ud800"]}),
        ],
    }
    schemas = [
        make_avro_schema(id="long", lines=array_schema),
        {"type": ["object"], "properties": {"a": array_schema}, "required": ["a"]},
    ]
    rng = random.Random(3)
    corrupted_schemas = [corrupt_json(rng.choice(schemas), rng) for _ in range(3000)]
    breaking_changes = [
        breaks("AVRO", old, "AVRO", new) for old, new in pairwise(corrupted_schemas)
    ]
    assert "".join(
        path + reason for changes in breaking_changes for path, reason in changes
    ).encode()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
