"""Helpers for comparing query results as multisets of rows."""

import json
from collections import Counter
from pathlib import Path

import duckdb

from rillmap.queries.sql import read_sql


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    """Assert that the result contains exactly the expected rows, in any order.

    Floats are compared to ten significant digits, and `attributes` is compared as parsed JSON.
    """
    table = result.toArrow() if hasattr(result, "toArrow") else result

    def normalize_value(column_name, value):
        if isinstance(value, float):
            return f"{value:.10g}"
        if column_name == "attributes" and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return (
            json.dumps(value, default=str) if isinstance(value, list | dict) else value
        )

    def to_multiset(rows):
        return Counter(
            tuple(
                normalize_value(*cell)
                for cell in zip(table.column_names, row, strict=True)
            )
            for row in rows
        )

    actual_rows = to_multiset(collect_rows(table))
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:2]}\n{len(missing)} missing rows: {missing[:2]}"
        )


def run_reference_sql(query, data_dir):
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(read_sql(query))
        return list(result.columns), result.fetchall()
