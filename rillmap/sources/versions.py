"""Versioned, merge-on-read Parquet tables with atomic multi-table commits.

Each change to a table is written to a new folder, a *segment*, and merged with older segments on read. A numbered
manifest in `_versions` lists the segments of every table in a folder, and writing it commits the change. A failed job
therefore leaves the last version intact, and readers are isolated from the single writer.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from rillmap.sources.files import path_exists, write_bytes_atomic, read_bytes
from rillmap.sources.scratch import generate_scratch_name
from rillmap.sources.tables import observe_row_count

# Once a table has this many segments, the newest ones are compacted before another is added.
MAX_SEGMENTS = 8

# Files are sorted by slot, a hash bucket of the first key column, so that lookups can skip unrelated Parquet pages.
_NUM_SLOTS = 1024
_METADATA_DDL = "_slot INT, _removed BOOLEAN"


@dataclass(frozen=True)
class Table:
    """A table definition, including how its segments are merged.

    The rows for a key replace all rows with that key in older segments; key matching is null-safe. If `totals` provides
    SQL aggregates for all non-key columns, new rows are aggregated with the older ones instead. A table without keys
    is append-only.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    totals: Sequence[str] = ()


class Version:
    """The latest snapshot of a folder's tables, plus uncommitted changes. `marks` is metadata committed with them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        upper_bound = 1
        while path_exists(spark, self._listing(upper_bound)):
            upper_bound *= 2
        self.number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not path_exists(spark, self._listing(n)),
        )
        manifest = (
            json.loads(read_bytes(spark, self._listing(self.number)))
            if self.number
            else {}
        )
        self.marks = manifest.get("marks", {})
        self._tables = manifest.get("tables", {})

    def table(self, name: str) -> Table | None:
        """Return the named table's definition, or None if it has never been written."""
        return Table(**self._tables[name]["table"]) if name in self._tables else None

    def holds(self, table: Table) -> bool:
        """Return whether the table is stored with exactly this definition."""
        return json.dumps(self._tables.get(table.name, {}).get("table")) == json.dumps(
            asdict(table)
        )

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the current rows. `where` is a predicate on the key columns, applied before segments are merged."""
        return self._current(
            table, lambda rows: rows if where is None else rows.filter(where)
        )

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, a materialized DataFrame with at least the first key column."""
        join_keys = [key for key in table.keys if key in keys.columns]
        slots = [
            str(slot) for (slot,) in keys.select(_slot(table)).distinct().collect()
        ]
        slot_filter = f"_slot IN ({', '.join(slots)})" if slots else "false"
        lookup_df = keys.select(struct(*join_keys).alias("_key")).distinct()
        join_condition = struct(*join_keys) == col("_key")
        return self._current(
            table,
            lambda rows: rows.filter(slot_filter).join(
                lookup_df, join_condition, "semi"
            ),
        )

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the row count."""
        segment = self._write(table, rows.withColumn("_removed", lit(False)))
        self._tables[table.name] = {"table": asdict(table), "segments": [segment]}
        return segment["rows"]

    def add(
        self, table: Table, rows: DataFrame, outdated: DataFrame | None = None
    ) -> DataFrame:
        """Write `rows`, tombstone older rows whose keys are in `outdated`, and return the rows as written."""
        changes_df = rows.withColumn("_removed", lit(False))
        if outdated is not None:
            changes_df = changes_df.unionByName(
                outdated.selectExpr(*table.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        segment = self._write(table, changes_df)
        segments = (
            [*self._compacted(table), segment]
            if segment["rows"]
            else self._segments(table)
        )
        self._tables[table.name] = {"table": asdict(table), "segments": segments}
        return _drop_tombstones(self._scan(table, [segment]))

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        manifest = json.dumps({"marks": self.marks, "tables": self._tables}, indent=1)
        write_bytes_atomic(
            self.spark, self._listing(self.number + 1), manifest.encode()
        )
        self.number += 1

    def _listing(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:010}.json"

    def _segments(self, table: Table) -> list[dict]:
        return self._tables.get(table.name, {}).get("segments", [])

    def _write(self, table: Table, rows: DataFrame) -> dict:
        path = f"{table.name}/{generate_scratch_name('segment')}"
        rows, observation = observe_row_count(rows)
        if table.keys:
            rows = rows.withColumn("_slot", _slot(table)).sortWithinPartitions("_slot")
        rows.write.parquet(f"{self.folder}/{path}")
        return {"path": path, "rows": observation.get["rows"]}

    def _compacted(self, table: Table) -> list[dict]:
        """Compact a segment only once newer ones total half its row count, so each row is rewritten O(log n) times."""
        segments = self._segments(table)
        if len(segments) < MAX_SEGMENTS:
            return segments
        start = len(segments) - 1
        while start and segments[start - 1]["rows"] <= 2 * sum(
            segment["rows"] for segment in segments[start:]
        ):
            start -= 1
        if start == len(segments) - 1:
            return segments
        df = self._merged(table, segments[start:], lambda rows: rows)
        return [
            *segments[:start],
            self._write(
                table, (df if start else df.filter("NOT _removed")).hint("rebalance")
            ),
        ]

    def _current(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return _drop_tombstones(self._merged(table, self._segments(table), filter_fn))

    def _merged(
        self,
        table: Table,
        segments: Sequence[dict],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if len(segments) < 2 or not table.keys:
            return filter_fn(self._scan(table, segments))
        if table.totals:
            partial_aggs_df = filter_fn(self._scan(table, segments))
            return partial_aggs_df.groupBy(*table.keys, "_removed").agg(
                *map(expr, table.totals)
            )
        dfs = (
            self._scan(table, [segment]).withColumn("_age", lit(-i))
            for i, segment in enumerate(segments)
        )
        base_df = filter_fn(next(dfs))
        changes_df = filter_fn(reduce(DataFrame.union, dfs))
        key = struct(*table.keys)
        min_age_df = changes_df.groupBy(key.alias("_changed")).agg(
            F.min("_age").alias("_least_age")
        )
        key_matches = key == col("_changed")
        latest_changes_df = changes_df.join(
            min_age_df, key_matches & expr("_age = _least_age"), "semi"
        )
        return (
            base_df.join(min_age_df, key_matches, "anti")
            .union(latest_changes_df)
            .drop("_age")
        )

    def _scan(self, table: Table, segments: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.schema}, {_METADATA_DDL}")
        df = reader.parquet(
            *(f"{self.folder}/{segment['path']}" for segment in segments)
        )
        return df if segments else df.limit(0)


def _slot(table: Table) -> Column:
    return pmod(xxhash64(table.keys[0]), lit(_NUM_SLOTS)).cast("int")


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _removed").drop("_slot", "_removed")
