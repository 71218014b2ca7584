"""Test k-means tree search against brute-force nearest neighbor search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rillmap.llm import neighbors
from rillmap.llm.kmeans_tree import KMeansTree
from rillmap.llm.neighbors import VectorIndex, find_nearest_neighbors
from rillmap.llm.queries import nearest_vectors
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, read_sample_rows


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array([np.divide(vec, math.hypot(*vec)) for vec in vectors.values()])
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        nearest = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(nearest, 1)
        )


def recall(actual, expected):
    true_scores = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row[0], row[2]) in true_scores]
    assert len(actual) == len(true_scores) and all(
        row[3] == pytest.approx(true_scores[row[0], row[2]], abs=1e-14) for row in hits
    )
    return len(hits) / len(true_scores)


def generate_clustered_vectors(count, clusters, dimension=16):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(clusters, dimension))
    return centers[np.arange(count) % clusters] + rng.normal(
        0, 0.35, (count, dimension)
    )


def test_best_bins_yields_each_leaf_once_and_assigned_leaf_early():
    vectors = generate_clustered_vectors(3000, 40)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = KMeansTree.fit(vectors, branching=8, leaf_size=20, seed=0)
    visit_orders = [list(tree.best_bins(vector)) for vector in vectors[:100]]
    assert tree.leaves > 150 and all(
        sorted(order) == list(range(tree.leaves)) for order in visit_orders
    )
    assert (
        np.median(
            [
                order.index(leaf)
                for order, leaf in zip(visit_orders, tree.leaves_of(vectors))
            ]
        )
        < 3
    )


def test_calibrated_recall_generalizes_to_full_dataset_with_few_leaf_visits(spark):
    vectors = dict(enumerate(generate_clustered_vectors(12_000, 61).tolist()))
    df = make_embeddings(spark, list(vectors.items()))
    queries = df.filter("vec_id % 10 = 0")
    index = VectorIndex.build(df, max_sample_values=16 * 4000)
    calibration = index.calibrate(queries, k=5)
    assert index.entries.count() == len(vectors)
    assert (
        calibration.recall >= 0.95 and calibration.visits < index.tree.value.leaves / 8
    )
    actual = collect_rows(
        index.search(queries, 5, calibration.visits, cell_values=16 * 500)
    )
    assert (
        recall(actual, brute_force_knn(vectors, range(0, len(vectors), 10), 5)) >= 0.93
    )


def test_query_recall_is_at_least_90_percent(spark, sample_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_folder, "embeddings")
    }
    result = nearest_vectors(spark, sample_folder)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            collect_rows(result),
            brute_force_knn(vectors, [n for n in vectors if n % 50 == 0], 5),
        )
        >= 0.9
    )


def test_skewed_vectors_are_split_across_cells_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    vectors = {
        n: vector if n % 3 else [1.0, 2.0] * 8
        for n, vector in enumerate(generate_clustered_vectors(1500, 10).tolist())
    }
    df = make_embeddings(spark, list(vectors.items()))
    original_map_batches = neighbors.map_batches
    cell_sizes = []

    def spy_map_batches(input_df, *args):
        if "is_query" in input_df.columns:
            cell_sizes.extend(
                size
                for _, size in input_df.filter("is_query = 0")
                .groupBy("cell")
                .count()
                .collect()
            )
        return original_map_batches(input_df, *args)

    monkeypatch.setattr(neighbors, "map_batches", spy_map_batches)
    index = VectorIndex.build(df)
    result = index.search(
        df.filter("vec_id % 50 = 0"), 5, index.tree.value.leaves, cell_values=16 * 60
    )
    assert_same_rows(result, brute_force_knn(vectors, range(0, 1500, 50), 5))
    assert max(cell_sizes) < 100


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.5],
        1: [2.0, 1.0],
        2: [-1e300, 1e300],
        3: [1e-300, 0.0],
        4: [-3.0, -1.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = make_embeddings(
        spark,
        [
            *valid.items(),
            *enumerate(invalid, 10),
            (None, [1.0, 1.0]),
            (1, valid[1]),
            (4, [-4.0, 9.0]),
        ],
    )
    df = df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    assert_same_rows(
        find_nearest_neighbors(df, df, 5), brute_force_knn(valid, valid, 5)
    )
    assert find_nearest_neighbors(
        df.filter("vec_id = 0"), df.filter("vec_id = 0"), 5
    ).isEmpty()
    assert find_nearest_neighbors(
        df.filter("vec_id = 10"), make_embeddings(spark, [(0, [1.0])]), 5
    ).isEmpty()
    assert find_nearest_neighbors(df, df.limit(0), 5).isEmpty()
