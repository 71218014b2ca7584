"""Tests that queries with exact expected results match their SQL or brute-force reference on edge-case and sample data."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rillmap.queries import get_all_queries
from rillmap.queries.sql import list_sql_queries
from rillmap.sources.landed import table_path
from tests.brute_force import ANSWERS, Estate
from tests.comparison import assert_same_rows, run_reference_sql
from tests.landing import write_landing_tables
from tests.odd_estate import EDGE_CASE_TABLES

QUERIES = get_all_queries()
PROPERTY_TESTED_QUERIES = {
    "breaking_change_impact",
    "column_lineage",
    "impact_size_estimate",
    "schema_compatibility",
    "snapshot_fingerprints",
    "suggest_memberships",
    "throughput_profile",
}


@pytest.fixture(scope="module")
def estate(spark, sample_folder, tmp_path_factory):
    """Combine the sample data with all edge-case rows, which take precedence on node or cluster ID conflicts."""
    folder = tmp_path_factory.mktemp("mixed")
    for name, edge_case_rows in EDGE_CASE_TABLES.items():
        sample = pq.read_table(table_path(sample_folder, name))
        if key := {"graph_nodes": "node_id", "clusters": "cluster_id"}.get(name):
            sample = sample.filter(
                ~pc.field(key).isin([row[key] for row in edge_case_rows])
            )
        write_landing_tables(folder, **{name: sample})
    return Estate(write_landing_tables(folder, **EDGE_CASE_TABLES))


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, estate, odd_folder, name):
    for folder in (estate.folder, odd_folder):
        result_df = QUERIES[name](spark, folder)
        expected_columns, expected_rows = run_reference_sql(name, folder)
        assert result_df.columns == expected_columns
        assert expected_rows
        assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_query_matches_brute_force(spark, estate, name):
    expected_rows = ANSWERS[name](estate)
    assert expected_rows
    assert_same_rows(QUERIES[name](spark, estate.folder).drop("payload"), expected_rows)
