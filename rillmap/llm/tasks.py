"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from rillmap.llm.arrays import balanced_slices, byte_lengths, find_run_offsets
from rillmap.sources.shipping import distribute_library

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per batch. A task's intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 2**20


def encode_utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column).cast("binary"), lit(b""))


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return rows.select(column).dtypes[0][1]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors and apply `function` with `mapInArrow`."""
    distribute_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_values(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    """Apply `function` to a column as a vectorized Arrow UDF.

    The UDF is marked nondeterministic so that it is evaluated once, however many filters and fields reference it.
    """
    distribute_library(spark)

    def apply_to_array(array: pa.Array) -> pa.Array:
        return function(array)

    return arrow_udf(apply_to_array, return_type).asNondeterministic()(values)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *order: str
) -> DataFrame:
    """Apply a function to batches of complete groups, sorted by `key` and `order`. Groups must be of bounded size.

    Unlike `applyInArrow`, this processes thousands of small groups in a single call.
    """

    def apply_to_complete_groups(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield function(batch[:last_group_start])
            carryover = [batch[last_group_start:]]
        yield from map(function, carryover)

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, *order),
        apply_to_complete_groups,
        schema,
    )


def bounded_sample(rows: DataFrame, row_hash: Column, size: int) -> pa.RecordBatch:
    """Collect the `size` rows with the smallest 64-bit `row_hash`, in ascending hash order.

    Rows are prefiltered by hash so that each task emits only about its share of the sample.
    """
    fraction = (size + 8 * math.sqrt(size) + 32) / max(rows.count(), 1)
    sample = (
        rows.filter(row_hash / float(2**64) + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.schema
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each holds about `target_bytes` in its `text` column, or a single oversized text."""
    for batch in batches:
        for chunk in balanced_slices(byte_lengths(batch["text"]), target_bytes):
            yield batch[chunk]
