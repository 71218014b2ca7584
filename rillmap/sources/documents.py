"""Shared helpers for parsing JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column from an expensive expression, ensuring it is evaluated only once per row.

    Catalyst pushes filters through projections by inlining the projected expression, so a filter on five
    parsed fields would parse each payload six times. Wrapping it in a generator blocks this predicate pushdown.
    """
    return df.withColumn(name, explode(array(parse_expr)))
