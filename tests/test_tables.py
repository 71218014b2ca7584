"""Tests for tables that are updated in place."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from rillmap import Graph
from rillmap.sources import versions
from rillmap.sources.graph_store import read_graph, write_graph
from rillmap.sources.tables import CatalogSchema, KeyedTable, overwrite_table
from rillmap.sources.versions import Table, Version
from tests.comparison import assert_same_rows, collect_rows
from tests.landing import make_edge, make_graph, node

SCHEMA = "key STRING, value INT, part INT"


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT string(key), value, part FROM VALUES {values} AS t(key, value, part)"
    )


@pytest.fixture
def table(rows, output):
    keyed_table = KeyedTable(output, SCHEMA, ["key"], "part")
    keyed_table.upsert(rows("('a', 1, 0), (NULL, 1, 0), ('b', 1, 1), ('c', 1, 2)"))
    return keyed_table


def test_upsert_matches_null_keys_and_adds_partitions(spark, rows, table):
    table.upsert(rows("(NULL, 2, 0), ('d', 2, 3)"))
    expected = [("a", 1, 0), (None, 2, 0), ("b", 1, 1), ("c", 1, 2), ("d", 2, 3)]
    assert_same_rows(spark.read.parquet(table.path), expected)


def test_crash_during_partition_overwrite_loses_no_data(
    spark, rows, table, monkeypatch
):
    def truncate_partition_and_fail(self, partitions_df):
        overwrite_table(partitions_df.drop("part").limit(0), f"{self.path}/part=0")
        raise OSError("interrupted by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "_write_partitions", truncate_partition_and_fail)
        table.upsert(rows("('a', 2, 0)"))
    assert_same_rows(
        table.read(spark), [("a", 2, 0), (None, 1, 0), ("b", 1, 1), ("c", 1, 2)]
    )
    table.upsert(rows("('c', 3, 2)"))
    assert_same_rows(
        spark.read.parquet(table.path),
        [("a", 2, 0), (None, 1, 0), ("b", 1, 1), ("c", 3, 2)],
    )


def test_replace_table_overwrites_files_not_registered_in_catalog(rows, output):
    overwrite_table(rows("('left', 1, 1), ('behind', 1, 1)"), f"{output}/t")
    assert (
        CatalogSchema("forgetful", output).replace_table("t", rows("('new', 1, 1)"))
        == 1
    )


def test_merged_segments_match_reference_dict_across_compactions(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_SEGMENTS", 3)
    keyed_table = Table("keyed", SCHEMA, ["key"])
    summed_table = Table(
        "summed", "key STRING, value BIGINT", ["key"], ["sum(value) AS value"]
    )
    rng = random.Random(1)
    expected_state = {}
    expected_totals = Counter()
    for step in range(9):
        version = Version(spark, output)
        deleted_key, *upserted_keys = rng.sample([None, *"abcdefgh"], 3) + [
            f"old-{n}" for n in range(40 * (step == 0))
        ]
        updates_df = rows(f"('', {step}, 0)").withColumn(
            "key", explode(lit(upserted_keys))
        )
        version.add(
            keyed_table,
            updates_df,
            outdated=spark.range(1).select(
                lit(deleted_key).cast("string").alias("key")
            ),
        )
        version.add(summed_table, updates_df.selectExpr("key", "bigint(value)"))
        version.commit()
        expected_state.pop(deleted_key, None)
        expected_state.update(dict.fromkeys(upserted_keys, step))
        expected_totals.update(dict.fromkeys(upserted_keys, step))
    assert version.number == Version(spark, output).number == 9
    assert_same_rows(version.read(keyed_table).drop("part"), expected_state.items())
    assert_same_rows(version.read(summed_table), expected_totals.items())
    matched_df = version.look_up(
        keyed_table, rows("('a', 0, 0), (NULL, 0, 0), ('old-7', 0, 0), ('never', 0, 0)")
    )
    assert_same_rows(
        matched_df.drop("part"),
        [item for item in expected_state.items() if item[0] in ("a", None, "old-7")],
    )
    segments = json.loads(max(Path(output, "_versions").glob("*.json")).read_text())[
        "tables"
    ]["keyed"]["segments"]
    assert len(segments) <= 4 and segments[0]["rows"] == 43


def test_uncommitted_changes_are_isolated_and_conflicting_commit_fails(
    spark, rows, output
):
    table = Table("t", SCHEMA)
    first_writer = Version(spark, output)
    second_writer = Version(spark, output)
    first_writer.add(table, rows("('a', 1, 1)"))
    assert (
        first_writer.read(table).count() == 1
        and Version(spark, output).read(table).isEmpty()
    )
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Version(spark, output).read(table).count() == 1


def test_in_place_graph_overwrite_survives_failure_between_table_writes(spark, output):
    write_graph(
        make_graph(spark, [node("a"), node("b")], [make_edge("a", "b")]), output
    )
    original_graph = read_graph(spark, output)
    renamed_nodes_df = original_graph.nodes.withColumn("display_name", lit("new"))
    with pytest.raises(Exception, match="interrupted by the test"):
        write_graph(
            Graph(
                renamed_nodes_df,
                original_graph.edges.filter(
                    "raise_error('interrupted by the test') IS NULL"
                ),
            ),
            output,
        )
    assert_same_rows(
        read_graph(spark, output).nodes.select("display_name"), [("a",), ("b",)]
    )
    assert write_graph(
        Graph(renamed_nodes_df, read_graph(spark, output).edges), output
    ) == {"nodes": 2, "edges": 1}
    assert_same_rows(read_graph(spark, output).nodes, collect_rows(renamed_nodes_df))
