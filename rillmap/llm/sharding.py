"""Assign rows to shards with weighted rendezvous hashing over a tree of regions, racks and shards.

At each level every child scores `-ln(u) / weight`, where u is a hash of the row's key and the child's name, and the
lowest score is selected (Weil et al., "CRUSH", 2006). A child is therefore selected in proportion to its weight, and
its score changes only if its weight does, so rows never move between two subtrees whose weights are unchanged.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby, product
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    ln,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum of its shard weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A weighted hierarchy of regions, racks and shards. Shards may be listed in any order."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        numbers = {shard.number for shard in self.shards}
        weights = [shard.weight for shard in self.shards]
        if numbers != set(range(len(self.shards))):
            raise ValueError("shards must be numbered from 0, without gaps or repeats")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards."""
        locations = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack, _) in enumerate(locations)
            )
        )

    def grown(
        self, region: str | None = None, rack: str = "rack-0", weight: float = 1.0
    ) -> "ShardTree":
        """Return a copy of the tree with one additional shard.

        By default the shard gets its own region, so rows only move to the new shard. Adding it to an existing region
        increases that region's weight, and the rows the region gains are distributed across all of its shards.
        """
        number = len(self.shards)
        return ShardTree(
            (
                *self.shards,
                Shard(number, region or f"region-of-shard-{number}", rack, weight),
            )
        )

    def reweighted(self, number: int, weight: float) -> "ShardTree":
        """Return a copy of the tree with the given shard's weight updated."""
        return ShardTree(
            tuple(
                replace(shard, weight=weight) if shard.number == number else shard
                for shard in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        node_type = "STRUCT<name STRING, weight DOUBLE, content {}>"
        tree_type = "INT"
        for _ in _LEVELS:
            tree_type = f"ARRAY<{node_type.format(tree_type)}>"
        active_shards = [shard for shard in self.shards if shard.weight]
        subtree = from_json(
            lit(json.dumps(_build_subtrees(active_shards, _LEVELS, ""))), tree_type
        )
        for _ in _LEVELS:
            subtree = array_min(
                transform(
                    subtree, lambda child: _rendezvous_score(key.cast("string"), child)
                )
            )["content"]
        return subtree


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> list[dict] | int:
    if not levels:
        return shards[0].number
    level_key = attrgetter(levels[0])
    children = {
        f"{path}/{name}": list(group)
        for name, group in groupby(sorted(shards, key=level_key), level_key)
    }
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in child_shards),
            "content": _build_subtrees(child_shards, levels[1:], name),
        }
        for name, child_shards in children.items()
    ]


def _rendezvous_score(key: Column, child: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(child["name"], key), 12) + 0.5) / 2**52
    return struct(
        (-ln(uniform) / child["weight"]).alias("draw"),
        child["content"].alias("content"),
    )


def with_shards(
    df: DataFrame,
    tree: ShardTree,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row index within the shard in a deterministic pseudorandom order.

    Rows with the same key, including null, share a shard but get distinct slots. To avoid sorting a shard in a single
    task, it is range-partitioned by its sort hash, and each partition is offset by the row count of those before it.
    """
    df = df.drop("shard", "slot")
    partitions_per_shard = math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / len(tree.shards)
    )
    assigned = df.select(
        struct("*").alias("row"),
        tree.shard_of(col(key_column)).alias("shard"),
        shiftrightunsigned(xxhash64(key_column, text_column), 2).alias("turn"),
    ).withColumn(
        "part",
        expr(
            f"int(shard * {partitions_per_shard} + turn DIV {2**62 // partitions_per_shard + 1})"
        ),
    )
    partition_counts = assigned.groupBy("shard", "part").count()
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - col("count")
    # Safe to broadcast: one row per partition, roughly the shard or shuffle partition count, regardless of table size.
    offsets = broadcast(partition_counts.select("part", start_offset.alias("earlier")))
    window = Window.partitionBy("part").orderBy("turn", col("row")[key_column])
    partitioned = assigned.repartitionById(
        len(tree.shards) * partitions_per_shard, "part"
    ).join(offsets, "part")
    return partitioned.select(
        "row.*", "shard", (col("earlier") + row_number().over(window) - 1).alias("slot")
    )


def write_shards(
    df: DataFrame,
    tree: ShardTree,
    path: str,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the output of `with_shards` to a new folder as Parquet partitioned by `shard`, and read it back."""
    sharded = with_shards(df, tree, key_column, text_column)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)
