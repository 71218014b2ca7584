"""Approximate nearest neighbor search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. The leaves are concatenated and
partitioned into equal-sized *cells*, so a skewed leaf spans multiple cells and every cell fits in a task. A query is
routed once to each cell that contains any of the leaves it probes, and is scored exactly against those leaves.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, mode, row_number, size, xxhash64

from rillmap.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    pack_matrix_rows,
    concat_ranges,
    find_run_offsets,
    mix64,
    unpack_binary,
)
from rillmap.llm.kmeans_tree import KMeansTree
from rillmap.llm.tasks import Batches, bounded_sample, map_batches
from rillmap.sources.scratch import materialize

# Size limits for the training sample and for each cell, in vector components: 32 MB and 8 MB.
MAX_SAMPLE_VALUES = 2**22
VALUES_PER_CELL = 2**20

# Number of queries that are also answered by brute force to measure recall.
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95

_PROBE_GROWTH_FACTOR = 1.2
_QUERY_BATCH_SIZE = 128
_NEIGHBORS_SCHEMA = "query_id BIGINT, id BIGINT, leaf INT, score DOUBLE"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query and the resulting recall on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors: `entries(id, vector, leaf)`, their `KMeansTree`, and each leaf's start offset.

    An entry or query is ignored if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension differs from the most common one among the entries. Rows are deduplicated by id,
    keeping the lexicographically greatest vector.
    """

    entries: DataFrame
    dimension: int
    tree: Broadcast
    leaf_bounds: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        branching: int = 32,
        leaf_size: int = 32,
        max_sample_values: int = MAX_SAMPLE_VALUES,
        seed: int = 0,
    ) -> "VectorIndex":
        """Fit the tree on a sample of at most `max_sample_values` components and assign every vector to a leaf."""
        spark = rows.sparkSession
        vectors = materialize(_select_valid_vectors(rows, id_column, vector_column))
        dimension = (
            vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
        )
        vectors = vectors.filter(size("vector") == dimension)
        sample = bounded_sample(
            vectors, xxhash64("id", lit(seed)), max(max_sample_values // dimension, 1)
        )
        tree = KMeansTree.fit(
            np.unique(_l2_normalize(_to_scaled_matrix(sample, dimension)), axis=0),
            branching,
            leaf_size,
            seed,
        )
        broadcast_tree = spark.sparkContext.broadcast(tree)
        entries = materialize(
            map_batches(
                vectors,
                partial(_file, broadcast_tree, dimension),
                "id BIGINT, vector BINARY, leaf INT",
            )
        )
        leaves, sizes = (
            column.to_numpy()
            for column in entries.groupBy("leaf").count().toArrow().columns
        )
        return cls(
            entries,
            dimension,
            broadcast_tree,
            lengths_to_offsets(
                np.bincount(leaves, sizes, tree.leaves).astype(np.int64)
            ),
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Calibration:
        """Increase the probe count until recall on sampled queries meets the target by two standard errors."""
        valid_queries = self._asked(queries, id_column, vector_column)
        sample = bounded_sample(valid_queries, xxhash64("id"), CALIBRATION_QUERIES)
        tree = self.tree.value
        ids = sample["id"].to_numpy()
        vectors = _to_scaled_matrix(sample, self.dimension)
        scan = partial(
            _scan,
            queries.sparkSession.sparkContext.broadcast((ids, vectors)),
            self.dimension,
            k,
        )
        ground_truth = _best(
            map_batches(self.entries, scan, _NEIGHBORS_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        probe_ranks = [
            np.argsort(list(tree.best_bins(vector)))[leaves[query_ids == query]]
            for query, vector in zip(ids, _l2_normalize(vectors))
            if query in query_ids
        ]
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in probe_ranks] or [1]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= target_recall
                or visits >= tree.leaves
            ):
                return Calibration(min(visits, tree.leaves), float(recalls.mean()))
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)

    def search(
        self,
        queries: DataFrame,
        k: int,
        visits: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        cell_values: int = VALUES_PER_CELL,
    ) -> DataFrame:
        """Return `(query_id, rank, id, score)` for each query's top `k` neighbors in its probed leaves.

        Results are ranked by cosine similarity, with ties broken by smaller id, and exclude the query's own id. More
        than `visits` leaves are probed if needed, until there are `k` other candidates or the index is exhausted.
        """
        cell_rows = max(cell_values // self.dimension, 1)
        schema = "cell BIGINT, id BIGINT, vector BINARY, leaves ARRAY<INT>"
        cell_entries = map_batches(
            self.entries, partial(_assign_cells, self.leaf_bounds, cell_rows), schema
        )
        route = partial(
            _route_queries,
            self.tree,
            self.leaf_bounds,
            cell_rows,
            self.dimension,
            visits,
            k + 1,
        )
        routed_queries = map_batches(
            self._asked(queries, id_column, vector_column), route, schema
        )
        combined = cell_entries.withColumn("is_query", lit(0)).union(
            routed_queries.withColumn("is_query", lit(1))
        )
        partitioned = combined.repartition("cell").sortWithinPartitions(
            "cell", "is_query"
        )
        neighbors = _best(
            map_batches(
                partitioned,
                partial(_search_cells, self.dimension, k),
                _NEIGHBORS_SCHEMA,
            ),
            k,
        )
        return neighbors.select("query_id", "rank", col("id").alias(id_column), "score")

    def _asked(
        self, queries: DataFrame, id_column: str, vector_column: str
    ) -> DataFrame:
        return _select_valid_vectors(queries, id_column, vector_column).filter(
            size("vector") == self.dimension
        )


def find_nearest_neighbors(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index the rows, calibrate on the queries, and return each query's `k` nearest neighbors. See `VectorIndex`."""
    index = VectorIndex.build(rows, id_column, vector_column)
    calibration = index.calibrate(queries, k, target_recall, id_column, vector_column)
    return index.search(queries, k, calibration.visits, id_column, vector_column)


class _Candidates:
    """Index entries held in memory by one task, sorted by leaf."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray
    ) -> None:
        order = np.argsort(leaves, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaves = leaves[order]
        self._norms = _norms(self._vectors)

    def nearest(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        probed_leaves: pa.ListArray | None = None,
    ) -> Batches:
        """Yield the top `k` entries for each query, restricted to its `probed_leaves` if given."""
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            units = _l2_normalize(vectors[chunk])
            scored = (
                self._with_all(units)
                if probed_leaves is None
                else self._with_leaves(units, probed_leaves[chunk])
            )
            neighbors = [
                self._best(*query, *cosines, k)
                for query, cosines in zip(zip(ids[chunk], vectors[chunk]), scored)
            ]
            yield pa.record_batch(
                list(map(np.concatenate, zip(*neighbors))),
                ["query_id", "id", "leaf", "score"],
            )

    def _with_all(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and cosine similarities of all entries for each query."""
        return (
            (np.arange(len(self._ids)), cosines)
            for cosines in units @ self._vectors.T / self._norms
        )

    def _with_leaves(
        self, units: np.ndarray, probed_leaves: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and cosine similarities for each query's probed leaves, using one matmul per leaf."""
        leaves = probed_leaves.flatten().to_numpy()
        offsets = lengths_to_offsets(probed_leaves.value_lengths().to_numpy())
        starts = np.searchsorted(self._leaves, leaves)
        ends = np.searchsorted(self._leaves, leaves, "right")
        products = np.empty((len(units), len(self._ids)))
        query_indices = offsets_to_parent_indices(offsets)
        leaf_order = np.argsort(leaves)
        for probes in np.split(leaf_order, find_run_offsets(leaves[leaf_order])[1:-1]):
            rows = slice(starts[probes[0]], ends[probes[0]])
            products[query_indices[probes], rows] = (
                units[query_indices[probes]] @ self._vectors[rows].T
            )
        for query, probe_slice in enumerate(map(slice, offsets[:-1], offsets[1:])):
            rows = concat_ranges(
                starts[probe_slice], ends[probe_slice] - starts[probe_slice]
            )
            yield rows, products[query, rows] / self._norms[rows]

    def _best(
        self,
        query: int,
        vector: np.ndarray,
        rows: np.ndarray,
        cosines: np.ndarray,
        k: int,
    ) -> tuple:
        """Select the top `k` entries, rescoring the shortlist because matmul rounding can vary between rows."""
        if len(rows) > k + 1:
            rows = rows[cosines >= np.partition(cosines, -k - 1)[-k - 1] - 1e-9]
        rows = rows[self._ids[rows] != query]
        scores = (self._vectors[rows] * vector).sum(axis=1) / (
            self._norms[rows] * _norms(vector)
        )
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return (
            np.full(len(top_k), query),
            self._ids[rows[top_k]],
            self._leaves[rows[top_k]],
            scores[top_k],
        )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("ARRAY<DOUBLE>").alias("vector"),
    )
    # Spark orders NaN above all other numbers, so the infinity check also rejects NaN.
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    has_no_nulls = "size(array_compact(vector)) = size(vector)"
    valid_vectors = vectors.filter(
        f"id IS NOT NULL AND {has_no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _best(found: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return found.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_scaled_matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    """Return vectors as matrix rows, each scaled by a power of two to avoid overflow without changing cosines."""
    vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unpack_matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    return unpack_binary(batch["vector"], np.float64)[0].reshape(-1, dimension)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _file(tree: Broadcast, dimension: int, batches: Batches) -> Batches:
    for batch in batches:
        vectors = _to_scaled_matrix(batch, dimension)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "vector": pack_matrix_rows(vectors),
                "leaf": tree.value.leaves_of(vectors),
            }
        )


def _scan(queries: Broadcast, dimension: int, k: int, batches: Batches) -> Batches:
    for batch in batches:
        candidates = _Candidates(
            batch["id"].to_numpy(),
            _unpack_matrix(batch, dimension),
            batch["leaf"].to_numpy(),
        )
        yield from candidates.nearest(*queries.value, k)


def _assign_cells(leaf_bounds: np.ndarray, cell_rows: int, batches: Batches) -> Batches:
    """Assign each entry to a cell by hashing its id to an offset within its leaf."""
    sizes = np.diff(leaf_bounds)
    for batch in batches:
        leaves = batch["leaf"].to_numpy()
        id_hashes = mix64(batch["id"].to_numpy().view(np.uint64)).view(np.int64)
        cells = (leaf_bounds[leaves] + id_hashes % sizes[leaves]) // cell_rows
        leaf_lists = to_list_array(leaves, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "cell": cells,
                "id": batch["id"],
                "vector": batch["vector"],
                "leaves": leaf_lists,
            }
        )


def _route_queries(
    tree: Broadcast,
    leaf_bounds: np.ndarray,
    cell_rows: int,
    dimension: int,
    visits: int,
    least_rows: int,
    batches: Batches,
) -> Batches:
    """Yield one row per query and cell, listing the leaves to probe in that cell."""
    sizes = np.diff(leaf_bounds)
    first_cells = leaf_bounds[:-1] // cell_rows
    cells_per_leaf = np.where(
        sizes > 0, (leaf_bounds[1:] - 1) // cell_rows - first_cells + 1, 0
    )

    def route_query(query: int, vector: np.ndarray) -> pa.RecordBatch:
        ranked_leaves = tree.value.best_bins(vector / _norms(vector))
        leaves = list(islice(ranked_leaves, visits))
        while sizes[leaves].sum() < min(least_rows, leaf_bounds[-1]):
            leaves.append(next(ranked_leaves))
        leaves = np.sort(np.array(leaves, np.int32))
        cells = concat_ranges(first_cells[leaves], cells_per_leaf[leaves])
        cell_offsets = find_run_offsets(cells)
        columns = {
            "cell": cells[cell_offsets[:-1]],
            "id": np.full(len(cell_offsets) - 1, query),
            "vector": pack_matrix_rows(np.tile(vector, (len(cell_offsets) - 1, 1))),
            "leaves": to_list_array(
                np.repeat(leaves, cells_per_leaf[leaves]), cell_offsets
            ),
        }
        return pa.record_batch(columns)

    for batch in batches:
        yield from map(
            route_query, batch["id"].to_numpy(), _to_scaled_matrix(batch, dimension)
        )


def _search_cells(dimension: int, k: int, batches: Batches) -> Batches:
    """Buffer each cell's entries and stream its queries against them. Entries must be sorted before queries."""
    buffered_cell = candidates = None
    for (cell, is_query), runs in groupby(_iter_runs(batches), _get_run_key):
        if not is_query:
            entries = pa.concat_batches(list(runs))
            leaves = entries["leaves"].flatten().to_numpy()
            buffered_cell = cell
            candidates = _Candidates(
                entries["id"].to_numpy(), _unpack_matrix(entries, dimension), leaves
            )
        elif cell == buffered_cell:
            for run in runs:
                yield from candidates.nearest(
                    run["id"].to_numpy(),
                    _unpack_matrix(run, dimension),
                    k,
                    run["leaves"],
                )


def _get_run_key(run: pa.RecordBatch) -> tuple[int, int]:
    return run["cell"][0].as_py(), run["is_query"][0].as_py()


def _iter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = find_run_offsets(
            batch["cell"].to_numpy(), batch["is_query"].to_numpy()
        )
        yield from (batch[start:end] for start, end in zip(offsets[:-1], offsets[1:]))
