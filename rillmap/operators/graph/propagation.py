"""Iterative algorithms for multi-hop graph queries, propagating rows along arcs with one join per hop.

Several hops run as a single query (a *step*) before the result is materialized to shared scratch storage. This
bounds both plan size and recomputation after an executor failure. Only metrics and skewed keys reach the driver.
"""

import operator
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    nvl2,
)

from rillmap.functions.json_text import named_struct
from rillmap.operators.graph.topology import reverse_arcs
from rillmap.operators.relational import union_all
from rillmap.operators.skew import Salting
from rillmap.sources.scratch import materialize, materialize_with_metrics

HOPS_PER_STEP = 5

# Arcs are broadcast only if their measured size does not exceed this threshold.
BROADCAST_BYTES = 32 * 2**20

# With broadcast arcs, a seed's rows can stay in one partition across hops, since their count is bounded by the
# number of arcs. Each hop holds a hash table in the same task, which limits how many hops can share a shuffle.
_HOPS_PER_SHUFFLE = 4


def _seed_column(rows: DataFrame) -> list[str]:
    return ["seed"] if "seed" in rows.columns else []


class Router:
    """Prepares arcs `(tail, head)` for repeated joins: broadcasts them if small, otherwise salts skewed keys."""

    def __init__(self, arcs: DataFrame) -> None:
        size_bytes = expr(
            "coalesce(sum(octet_length(string(tail)) + octet_length(string(head)) + 16), 0)"
        )
        arcs, metrics = materialize_with_metrics(
            arcs.select("tail", "head"), bytes=size_bytes
        )
        self.is_broadcast = metrics["bytes"] <= BROADCAST_BYTES
        if self.is_broadcast:
            self._arcs = broadcast(arcs)
        else:
            self._salting = Salting.measure(arcs, "tail")
            self._arcs = arcs.withColumn(
                "arc_salt", self._salting.one_salt(col("tail"))
            )

    def advance(
        self,
        rows: DataFrame,
        hops: int,
        aggregations: Sequence[Column],
        **updates: Column,
    ) -> DataFrame:
        """Propagate each `fresh` row along the outgoing arcs of its `node`, repeating `hops` times.

        Propagated rows are marked `fresh` and have `updates` applied. The original rows are retained, possibly
        duplicated, with `fresh` set to false. Each hop then groups by `node` (and `seed`, if present) and applies
        `aggregations`. Emitting both sets of rows from one join instead of a union keeps plan size linear in `hops`.
        """
        seed_columns = _seed_column(rows)
        passthrough = {name: name for name in rows.columns if name != "seed"}
        retained = named_struct(**{**passthrough, "fresh": lit(False)})
        propagated = named_struct(
            **{**passthrough, "fresh": lit(True), "node": "head", **updates}
        )
        expanded = inline(nvl2("head", array(retained, propagated), array(retained)))
        for hop in range(hops):
            if seed_columns and self.is_broadcast and hop % _HOPS_PER_SHUFFLE == 0:
                rows = rows.repartition(
                    rows.sparkSession.sparkContext.defaultParallelism, "seed"
                )
            rows = (
                self._with_leaving_arcs(rows)
                .select(*seed_columns, expanded)
                .groupBy(*seed_columns, "node")
                .agg(*aggregations)
            )
        return rows

    def leaving(self, nodes: DataFrame) -> "Router":
        """Return a router restricted to the outgoing arcs of `nodes`, for iterations that no longer need the rest."""
        return Router(self._arcs.join(nodes.selectExpr("node AS tail"), "tail", "semi"))

    def _with_leaving_arcs(self, rows: DataFrame) -> DataFrame:
        if self.is_broadcast:
            return rows.join(self._arcs, expr("fresh AND node = tail"), "left")
        salted = rows.withColumn(
            "salt", self._salting.every_salt(expr("IF(fresh, node, NULL)"))
        )
        return salted.join(
            self._arcs, expr("fresh AND node = tail AND salt = arc_salt"), "left"
        )


def breadth_first_search(
    arcs: DataFrame,
    start_nodes: DataFrame,
    max_hops: int | None = None,
    label: Column | None = None,
) -> DataFrame:
    """Run a breadth-first search from all `start_nodes(seed, node)` at once and return `(seed, node, hop)`.

    Each reached node appears once per seed with its minimum hop count; start nodes are at hop 0. Without a
    `seed` column, this is a single multi-source search. To propagate a value, add a non-null `label` column to
    `start_nodes` and pass its next value as an expression over `label`, `node` and `head`. Ties between shortest
    paths are broken by the smallest label.
    """
    router = Router(arcs)
    updates = {"hop": expr("hop + 1")}
    aggregations = [expr("min(hop) AS hop"), expr("bool_and(fresh) AS fresh")]
    if label is not None:
        updates["label"] = label
        aggregations.append(
            expr("coalesce(min(IF(fresh, NULL, label)), min(label)) AS label")
        )
    hops_per_step = 3 * _HOPS_PER_SHUFFLE if router.is_broadcast else HOPS_PER_STEP

    frontier = start_nodes.selectExpr("*", "0 AS hop", "true AS fresh")
    visited: list[DataFrame] = []
    for completed_hops in count(step=hops_per_step):
        hops = (
            hops_per_step
            if max_hops is None
            else min(hops_per_step, max_hops - completed_hops)
        )
        reached = router.advance(frontier, hops, aggregations, **updates)
        # A path that revisits a node from an earlier step is never shortest, so one anti-join per step is enough.
        if visited:
            reached = reached.join(
                union_all(visited), [*_seed_column(start_nodes), "node"], "anti"
            )
        new_nodes, metrics = materialize_with_metrics(reached, open=count_if("fresh"))
        visited.append(new_nodes)
        frontier = new_nodes.filter("fresh")
        if not metrics["open"] or completed_hops + hops == max_hops:
            break
    return union_all(visited).drop("fresh")


def vertices_to_seeds(vertices: DataFrame) -> DataFrame:
    """Return `(seed, node)` rows that start a separate search from each vertex."""
    return vertices.selectExpr("vertex AS seed", "vertex AS node")


def prune_arcs_to_targets(
    arcs: DataFrame, targets: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Keep the arcs on paths to any of `targets(vertex)`. One reverse search lets later searches skip dead ends."""
    upstream_nodes = breadth_first_search(
        reverse_arcs(arcs), targets.selectExpr("vertex AS node"), max_hops
    )
    return materialize(
        arcs.join(upstream_nodes.selectExpr("node AS head"), "head", "semi").select(
            "tail", "head"
        )
    )


def propagate_values(
    arcs: DataFrame,
    values: DataFrame,
    agg_func: Callable[[str], Column],
    has_changed: Callable[[Column, Column], Column] = operator.ne,
) -> DataFrame:
    """Return `(node, value)`, aggregating each node's entry in `values`, if any, with those of all its ancestors.

    `agg_func` must be insensitive to order and duplicates, such as a minimum or a union of sketches.
    A node keeps propagating its value while `has_changed(old, new)` is true.
    """
    router = Router(arcs)
    aggregations = [agg_func("value").alias("value"), expr("bool_or(fresh) AS fresh")]
    is_active = (
        col("fresh") & (isnull("before") | has_changed(col("before"), col("value")))
    ).alias("fresh")
    state = values.selectExpr("node", "value", "true AS fresh")
    while True:
        previous = state.selectExpr(
            "node", "value", "false AS fresh", "value AS before"
        )
        propagated = router.advance(state.filter("fresh"), HOPS_PER_STEP, aggregations)
        updated = (
            union_all([previous, propagated])
            .groupBy("node")
            .agg(*aggregations, expr("max(before) AS before"))
        )
        state, metrics = materialize_with_metrics(
            updated.select("node", "value", is_active), open=count_if("fresh")
        )
        if not metrics["open"]:
            return state.drop("fresh")


def compute_longest_paths(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(node, depth)`, where `depth` is the number of arcs on the longest path ending at the node.

    Depth is null for nodes in or downstream of a cycle. After n hops, the `fresh` nodes are those that end a path
    of n arcs. That set never grows, and once a hop fails to shrink it, every remaining node is reachable from a cycle.
    """
    router = Router(arcs)
    aggregations = [expr("max(depth) AS depth"), expr("bool_or(fresh) AS fresh")]
    pending = nodes.selectExpr("node", "0 AS depth", "true AS fresh")
    finalized = []
    for hops in count(HOPS_PER_STEP, HOPS_PER_STEP):
        state, metrics = materialize_with_metrics(
            router.advance(
                pending, HOPS_PER_STEP, aggregations, depth=expr("depth + 1")
            ),
            open=count_if("fresh"),
            shrunk_by=expr(f"count_if(depth = {hops - 1})"),
        )
        finalized.append(state.filter("NOT fresh").drop("fresh"))
        pending = state.filter("fresh")
        if not metrics["open"] or not metrics["shrunk_by"]:
            break
        if not router.is_broadcast:
            router = router.leaving(pending)
    return union_all([*finalized, pending.select("node")])
