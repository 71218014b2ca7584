"""Relational operators that preserve parallelism under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from rillmap.functions.text import ColumnOrName
from rillmap.sources.scratch import checkpointed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(rows: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Run `groupBy(keys).agg(...)` with a hash of the key as the first grouping column.

    The hash serves two purposes. Spark uses sort-based aggregation for strings and structs, which is fast only when
    keys differ in their first eight bytes, and node IDs share a common prefix. It also forces a later join on the key
    to reshuffle this side, which adaptive query execution (AQE) requires to split a hot key on the other side.
    """
    grouped = rows.groupBy(xxhash64(*keys).alias("key_hash"), *keys)
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).drop(
        "key_hash"
    )


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, suitable for joining to a table that is skewed on those keys."""
    return aggregate(rows, keys, size=count("*")).drop("size")


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorting first. Aggregates map-side before the shuffle."""
    return aggregate(
        rows, keys, row=max_by(_non_key_struct(rows, keys), struct(*order_by))
    ).select(*keys, "row.*")


def get_earliest_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key by `order_by`, with nulls sorting first. Aggregates map-side before the shuffle."""
    return aggregate(
        rows, keys, row=min_by(_non_key_struct(rows, keys), struct(*order_by))
    ).select(*keys, "row.*")


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def last_non_null(value: ColumnOrName, order_by: str) -> Column:
    """Return an aggregate expression for the last non-null value, ordered by `order_by`."""
    return max_by(value, when(isnotnull(value), col(order_by)))


def with_position(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Add `position`, a 1-based row number within each key, ordered by `order_by`. Keys must not be null.

    Equivalent to `row_number`, without sending all rows for a key to one task. A global sort splits the rows into
    evenly sized range partitions, and the window then runs over just one count per key and partition.
    """
    sorted_rows = rows.orderBy(*keys, *order_by).selectExpr(
        "*", "spark_partition_id() AS block", "monotonically_increasing_id() AS ordinal"
    )
    sorted_rows = checkpointed(sorted_rows)
    partition_stats = sorted_rows.groupBy(*keys, "block").agg(
        F.expr("count(*) AS size"), F.expr("max(ordinal) AS last_ordinal")
    )
    last_position = F.sum("size").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = partition_stats.select(
        *keys, "block", (last_position - col("last_ordinal")).alias("shift")
    )
    return sorted_rows.join(offsets, [*keys, "block"]).select(
        *rows.columns, F.expr("ordinal + shift AS position")
    )


def with_previous(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add `previous`, a struct of the preceding row for the same key, or null. This is a skew-resistant `lag`."""
    numbered = with_position(rows, keys, order_by)
    lagged = numbered.select(
        *keys,
        F.expr("position + 1 AS position"),
        _non_key_struct(rows, keys).alias("previous"),
    )
    return numbered.join(lagged, [*keys, "position"], "left").drop("position")


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return both rows of each consecutive pair within a key, for comparing wide rows such as snapshots.

    Each row has the pair's later `order_by` value, the earlier value as `previous_<order_by>`, and an `is_later` flag.
    """
    pairs = with_previous(rows.select(*keys, order_by), keys, order_by).filter(
        "previous IS NOT NULL"
    )
    pair_members = pairs.selectExpr(
        *keys,
        order_by,
        f"previous.{order_by} AS previous_{order_by}",
        f"stack(2, {order_by}, true, previous.{order_by}, false) AS (member, is_later)",
    )
    return (
        rows.withColumnRenamed(order_by, "member")
        .join(pair_members, [*keys, "member"])
        .drop("member")
    )
