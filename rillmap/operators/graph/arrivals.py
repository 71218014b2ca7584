"""Compute exact counts of the origins that reach each target, without enumerating all origin-target pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lit

from rillmap.operators.graph.propagation import (
    vertices_to_seeds,
    prune_arcs_to_targets,
    propagate_values,
    breadth_first_search,
)
from rillmap.operators.relational import aggregate, union_all
from rillmap.session import run_concurrently
from rillmap.sources.scratch import materialize, materialize_with_metrics

# A node reached by roughly this many seeds or more is a hub. This threshold affects the plan, never the result.
CROWD = 16


def count_reaching_origins(
    arcs: DataFrame, origins: DataFrame, targets: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return `(group, node, origin_count, hop, nearest)` for `targets(vertex)` reachable from `origins(group, vertex)`.

    `hop` is the shortest distance and `nearest` is the smallest origin at that distance. Both use one BFS per group.
    """
    arcs = prune_arcs_to_targets(arcs, targets, max_hops)
    seeds = origins.selectExpr("group AS seed", "vertex AS node", "vertex AS label")
    nearest, counts = run_concurrently(
        arcs.sparkSession,
        lambda: breadth_first_search(arcs, seeds, max_hops, label=col("label")),
        lambda: _count_origins_per_node(arcs, origins, max_hops),
    )
    nearest = nearest.selectExpr("seed AS group", "node", "hop", "label AS nearest")
    return counts.join(targets.selectExpr("vertex AS node"), "node", "semi").join(
        nearest, ["group", "node"]
    )


def _count_origins_per_node(
    arcs: DataFrame, origins: DataFrame, max_hops: int | None
) -> DataFrame:
    """Return `(group, node, origin_count)` for each reachable node.

    Each origin starts as its own seed, and its BFS stops at the first hub nodes it reaches, its *entry hubs*. Every
    node downstream of a hub is also a hub, so seeds with the same entry hubs share the remaining traversal and merge
    into one weighted seed. This repeats until at most `CROWD` seeds remain or no more seeds merge.
    """
    weights = origins.selectExpr("vertex AS seed", "group", "1L AS weight")
    seeds, metrics = materialize_with_metrics(
        vertices_to_seeds(origins).distinct().withColumn("hop", lit(0)), n=count("*")
    )
    seed_count = metrics["n"]
    has_merged = True
    partial_counts = []
    while seed_count > CROWD and has_merged:
        hubs = _find_hub_nodes(arcs, seeds)
        reached = _resume_bfs(
            arcs.join(hubs.toDF("tail"), "tail", "anti"), seeds, max_hops
        )
        partial_counts.append(reached.join(hubs, "node", "anti").join(weights, "seed"))
        entry_hubs = reached.join(hubs, "node", "semi")
        if max_hops is None:
            entry_hubs = entry_hubs.withColumn("hop", lit(0))
        representatives, metrics = materialize_with_metrics(
            _find_representative_seeds(entry_hubs),
            seeds=count("*"),
            n=expr("count_if(seed = leader)"),
        )
        seed_count = metrics["n"]
        has_merged = metrics["n"] < metrics["seeds"]
        weights = materialize(
            weights.join(representatives, "seed")
            .groupBy("leader", "group")
            .sum("weight")
            .toDF(*weights.columns)
        )
        seeds = materialize(
            entry_hubs.join(representatives.filter("seed = leader"), "seed", "semi")
        )
    if seed_count or not partial_counts:
        partial_counts.append(_resume_bfs(arcs, seeds, max_hops).join(weights, "seed"))
    return (
        union_all(partial_counts)
        .groupBy("group", "node")
        .agg(F.sum("weight").alias("origin_count"))
    )


def _find_hub_nodes(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find hubs by hashing each seed to one of 64 bits, propagating with bitwise OR, and counting the set bits."""
    bitmasks = seeds.groupBy("node").agg(
        expr("bit_or(shiftleft(1L, int(xxhash64(seed) & 63))) AS value")
    )
    return (
        propagate_values(arcs, bitmasks, bit_or)
        .filter(bit_count("value") >= CROWD)
        .select("node")
    )


def _find_representative_seeds(entry_hubs: DataFrame) -> DataFrame:
    """Map each `seed` to its `leader`, the smallest seed with the same entry hubs, compared by 128-bit digest."""
    digests = entry_hubs.groupBy("seed").agg(
        *(
            expr(f"bit_xor(xxhash64({salt}, node, hop)) AS digest_{salt}")
            for salt in (0, 1)
        )
    )
    digest_columns = digests.columns[1:]
    return digests.join(
        aggregate(digests, digest_columns, leader=F.min("seed")), digest_columns
    ).select("seed", "leader")


def _resume_bfs(arcs: DataFrame, seeds: DataFrame, max_hops: int | None) -> DataFrame:
    """Resume `breadth_first_search` from seeds at depth `hop` by prepending that many virtual nodes to each."""
    if max_hops is None:
        return breadth_first_search(arcs, seeds.select("seed", "node"))

    def virtual_node_sql(offset: str) -> str:
        return f"IF({offset} = 0, node, ~(node * {max_hops + 1} + {offset}))"

    offsets = (
        seeds.filter("hop > 0")
        .selectExpr("node", "explode(sequence(1, hop)) AS away")
        .distinct()
    )
    virtual_arcs = offsets.selectExpr(
        f"{virtual_node_sql('away')} AS tail", f"{virtual_node_sql('away - 1')} AS head"
    )
    start_nodes = seeds.selectExpr("seed", f"{virtual_node_sql('hop')} AS node")
    return breadth_first_search(
        arcs.select("tail", "head").union(virtual_arcs), start_nodes, max_hops
    ).filter("node >= 0")
