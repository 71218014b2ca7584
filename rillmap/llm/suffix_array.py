"""Distributed generalized suffix array, built by prefix doubling (Manber and Myers, 1993) with the DataFrame API.

Each row is a suffix. The suffixes of a sequence have consecutive `position` values, and `length` is the number of
symbols to the end of the sequence. Every step is a sort of distinct keys, an aggregation or a join that Spark can
split, so even a heavily skewed symbol is never processed by a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from rillmap.operators.relational import aggregate, union_all
from rillmap.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class SuffixArray:
    """Holds `suffixes(position, length, ranks)`, where `ranks[i]` orders suffixes by their first `depths[i]` symbols.

    Sorting by `ranks` gives the suffix array. A rank list ends once its sequence has no ties left to resolve.
    """

    suffixes: DataFrame
    depths: Sequence[int]

    @classmethod
    def build(cls, symbols: DataFrame, through_depth: int = 1) -> "SuffixArray":
        """Build the suffix array of `symbols(position, length, symbol)`. Doubling never skips `through_depth`."""
        depths, resolved = [1], []
        initial = symbols.selectExpr(
            "position", "length", "CAST(array() AS ARRAY<BIGINT>) AS ranks", "symbol"
        )
        ranked = _rank_suffixes(initial, ["symbol"])
        while True:
            depth = depths[-1]
            step = min(depth, through_depth - depth) if depth < through_depth else depth
            sequence_window = Window.partitionBy(expr("position + length"))
            paired = ranked.select(
                "position",
                "length",
                "ranks",
                lead("rank", step, -1)
                .over(sequence_window.orderBy("position"))
                .alias("following"),
                bool_or(expr(f"is_tied AND length > {depth}"))
                .over(sequence_window)
                .alias("is_open"),
            )
            level, metrics = materialize_with_metrics(paired, open=count_if("is_open"))
            resolved.append(
                level.filter("NOT is_open").select("position", "length", "ranks")
            )
            if not metrics["open"]:
                return cls(materialize(union_all(resolved)), depths)
            unresolved = level.filter("is_open").withColumn(
                "leading", element_at("ranks", -1)
            )
            ranked = _rank_suffixes(unresolved, ["leading", "following"])
            depths.append(depth + step)

    def members(self, *depths: int) -> DataFrame:
        """Return a row per suffix and `depth`, where suffixes with the same first `depth` symbols share an `interval`.

        Suffixes that are too short, or whose prefix is known to be unique, may be omitted.
        """
        if skipped := [
            depth
            for depth in depths
            if depth not in self.depths and depth < self.depths[-1]
        ]:
            raise ValueError(f"the array was not built through the depths {skipped}")
        members = self.suffixes.withColumn("depth", explode(lit(sorted(set(depths)))))
        level = array_position(lit(self.depths), col("depth")).cast("int") - 1
        return members.withColumn("interval", get("ranks", level)).filter(
            "`interval` IS NOT NULL AND length >= depth"
        )

    def lcp_intervals(self, members: DataFrame) -> DataFrame:
        """Return `(depth, interval, copies, earliest, lcp)` for each interval with more than one row in `members`.

        An interval is a contiguous range of the suffix array, so the longest common prefix of its members (`lcp`
        symbols) is that of its first and last suffix. It is computed iteratively: each step advances by the greatest
        depth at which the ranks match, which covers more than half of the remaining common prefix.
        """
        suffix = struct("ranks", "position", "length")
        interval_cols = ["depth", "interval", "copies", "earliest"]
        pending = (
            aggregate(
                members,
                interval_cols[:2],
                copies=count("*"),
                earliest=F.min("position"),
                low=F.min(suffix),
                high=F.max(suffix),
            )
            .filter("copies > 1")
            .withColumn("lcp", lit(0))
        )
        resolved = []
        while True:
            advanced = pending.withColumn("jump", self._jump()).selectExpr(
                *interval_cols,
                "lcp + jump AS lcp",
                "array(low.position + jump, high.position + jump) AS places",
                "jump > 1 AND jump < least(low.length, high.length) AS is_open",
            )
            advanced, metrics = materialize_with_metrics(
                advanced, open=count_if("is_open")
            )
            resolved.append(
                advanced.filter("NOT is_open").select(*interval_cols, "lcp")
            )
            if not metrics["open"]:
                return union_all(resolved)
            endpoints = (
                advanced.filter("is_open")
                .withColumn("position", explode("places"))
                .join(self.suffixes, "position")
            )
            pending = endpoints.groupBy(*interval_cols, "lcp").agg(
                F.min(suffix).alias("low"), F.max(suffix).alias("high")
            )

    def _jump(self) -> Column:
        matching_levels = expr(
            "size(filter(zip_with(low.ranks, high.ranks, (one, other) -> one = other), same -> same))"
        )
        return least(
            get(lit([0, *self.depths]), matching_levels), "low.length", "high.length"
        )


def _rank_suffixes(suffixes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Assign a `rank` that increases with the key, append it to `ranks`, and flag duplicate keys with `is_tied`.

    The ranks are deterministic across task retries because the sorted keys are distinct.
    """
    distinct_keys = suffixes.groupBy(*key_columns).agg(expr("count(*) > 1 AS is_tied"))
    ranked_keys = distinct_keys.orderBy(*key_columns).withColumn(
        "rank", monotonically_increasing_id()
    )
    return suffixes.join(ranked_keys, list(key_columns)).withColumn(
        "ranks", array_append("ranks", col("rank"))
    )
