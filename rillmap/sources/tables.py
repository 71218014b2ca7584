"""Idempotent table writes: a rerun overwrites its output instead of appending to it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, lit, pmod
from pyspark.sql.types import StructType

from rillmap.sources.files import path_exists, get_size_bytes, write_bytes
from rillmap.sources.scratch import checkpointed

# Number of hash buckets in a keyed table. Controls how much data an upsert rewrites, not write parallelism.
DEFAULT_BUCKETS = 8

_READER_BATCH_ROWS = 4096
_DECODED_BYTES = 128 * 2**20


def _set_flag(spark: SparkSession, path: str, raised: bool) -> None:
    write_bytes(spark, path, b"1" if raised else b"")


def _is_flag_set(spark: SparkSession, path: str) -> bool:
    return get_size_bytes(spark, path) > 0


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that records the row count as the `rows` metric during the next action."""
    observation = Observation()
    return rows.observe(observation, expr("count(*) AS rows")), observation


def overwrite_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Overwrite the table at `path` and return the number of rows written."""
    rows, observation = observe_row_count(rows)
    rows.write.save(
        path, file_format, "overwrite", partitionOverwriteMode="static", **options
    )
    return observation.get["rows"]


def wide_value_options(max_value_bytes: int) -> dict[str, int]:
    """Return Parquet write options for a column of large, repeated values.

    Dictionary encoding stores each value once. Row groups, the most a reader decodes at a time, are capped so that
    their decoded size stays bounded.
    """
    if max_value_bytes * _READER_BATCH_ROWS <= _DECODED_BYTES:
        return {}
    return {
        "parquet.block.row.count.limit": max(_DECODED_BYTES // max_value_bytes, 1),
        "parquet.dictionary.page.size": min(16 * max_value_bytes, 2**30),
        "parquet.page.size.row.check.min": 1,
    }


def hash_bucket(keys: Sequence[str], num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return a deterministic hash bucket for partitioning tables that have no time column."""
    return pmod(F.hash(*keys), lit(num_buckets))


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in a Spark catalog, such as `lake.sales`, with an optional storage location."""

    name: str
    location: str | None = None
    table_format: str = "parquet"

    def replace_table(self, table: str, rows: DataFrame, **options) -> int:
        """Create or replace a table, creating the schema if needed, and return the table's row count."""
        spark = rows.sparkSession
        ddl = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)" + (
            " LOCATION :location" if self.location else ""
        )
        spark.sql(ddl, {"name": self.name, "location": self.location})
        # An explicit path also overwrites files the catalog no longer tracks, as happens with an in-memory catalog.
        options |= {"path": f"{self.location}/{table}"} if self.location else {}
        rows.write.saveAsTable(
            f"{self.name}.{table}", self.table_format, "overwrite", **options
        )
        return self.read_table(spark, table).count()

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table from this schema."""
        return spark.table(f"{self.name}.{table}")


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports upserts by key, rewriting only the affected partitions.

    Data is stored as plain Parquet for tools that cannot read versioned tables. `partition` is a non-null column of
    `schema` whose value never changes for a key, such as a hash bucket. All writes are idempotent.

    Spark overwrites a partition by deleting it and then moving the new one in. To avoid data loss from a crash in
    between, new partitions are first staged in `<path>.pending` and are read from there until they have been applied.
    """

    path: str
    schema: StructType | str
    keys: Sequence[str]
    partition: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with pending partitions taking precedence over stored ones."""
        stored_df = read_or_empty(spark, self.path, self.schema)
        pending_df = self._pending(spark)
        if pending_df is None:
            return stored_df
        unchanged_df = stored_df.filter(
            ~col(self.partition).isin(self._partitions(pending_df))
        )
        return unchanged_df.unionByName(pending_df)

    def upsert(self, rows: DataFrame, balanced: bool = False) -> None:
        """Insert `rows`, replacing any stored rows with matching keys.

        Set `balanced` if the rows are already evenly distributed across tasks. The initial write then skips the shuffle
        and emits one file per task and partition, which suits a few hash buckets. A partition's next upsert compacts it.
        """
        spark = rows.sparkSession
        if not path_exists(spark, self.path):
            self._write_partitions(rows, balanced)
            return
        rows = checkpointed(rows)
        self._apply_pending(spark)
        overwrite_table(self._neighbors_of(rows).unionByName(rows), self._pending_path)
        _set_flag(spark, self._pending_flag, raised=True)
        self._apply_pending(spark)

    @property
    def _pending_path(self) -> str:
        return f"{self.path}.pending"

    @property
    def _pending_flag(self) -> str:
        return f"{self._pending_path}/_UNAPPLIED"

    def _pending(self, spark: SparkSession) -> DataFrame | None:
        return (
            spark.read.parquet(self._pending_path)
            if _is_flag_set(spark, self._pending_flag)
            else None
        )

    def _apply_pending(self, spark: SparkSession) -> None:
        pending_df = self._pending(spark)
        if pending_df is not None:
            self._write_partitions(pending_df)
            _set_flag(spark, self._pending_flag, raised=False)

    def _partitions(self, rows: DataFrame) -> set:
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def _neighbors_of(self, updates_df: DataFrame) -> DataFrame:
        """Return the stored rows in the affected partitions whose keys are not in `updates_df`."""
        stored_df = self.read(updates_df.sparkSession).filter(
            col(self.partition).isin(self._partitions(updates_df))
        )
        join_condition = reduce(
            and_, (equal_null(f"stored.{key}", f"changed.{key}") for key in self.keys)
        )
        changed_keys_df = (
            updates_df.select(*dict.fromkeys([self.partition, *self.keys]))
            .distinct()
            .alias("changed")
        )
        return stored_df.alias("stored").join(changed_keys_df, join_condition, "anti")

    def _write_partitions(self, rows: DataFrame, balanced: bool = False) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        balanced_df = rows if balanced else rows.hint("rebalance", self.partition)
        writer = balanced_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partition)
