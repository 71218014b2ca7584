"""Test HyperMinHash's theoretical properties, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rillmap.llm import hyperminhash, near_duplicates
from rillmap.llm.arrays import lengths_to_offsets
from rillmap.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from rillmap.llm.similar_sets import SimilarityConfig
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_long_text,
    generate_text,
)


def sketch_pairs(num_pairs, shared, left_only, right_only):
    """Generate random set pairs and return their left and right sketches, then their left and right sizes."""
    values = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, left_only + shared + right_only), np.uint64
    )
    sides = np.sort(values[:, : left_only + shared]), np.sort(values[:, left_only:])
    sizes = [np.full(num_pairs, side.shape[1]) for side in sides]
    return (
        *(
            hyperminhash.compute_sketches(side.ravel(), lengths_to_offsets(size))
            for side, size in zip(sides, sizes)
        ),
        *sizes,
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101011 << 42
    registers = hyperminhash.compute_sketches(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64), np.array([0, 2])
    )
    assert registers[0, 7] == (3 + 1) << 10 | 0b1010101011
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize(
    ("shared", "own", "other_own"), [(8, 1, 1), (160, 40, 0), (3000, 1000, 2000)]
)
def test_jaccard_estimate_is_unbiased(shared, own, other_own):
    estimates, _ = hyperminhash.estimate_jaccard(
        *sketch_pairs(500, shared, own, other_own)
    )
    assert estimates.mean() == pytest.approx(
        shared / (shared + own + other_own), abs=0.005
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, *sizes = sketch_pairs(6000, 0, 1500, 700)
    collisions = np.count_nonzero((left == right) & (left > 0))
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(*sizes).sum(), rel=0.2
    )


@pytest.mark.parametrize("fifth", [1, 2, 10, 100])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(fifth):
    left, right, *sizes = sketch_pairs(2000, 4 * fifth, fifth, 0)
    width = hyperminhash.choose_band_width(0.8)
    left_keys = hyperminhash.compute_band_keys(left, width)
    right_keys = hyperminhash.compute_band_keys(right, width)
    assert (left_keys == right_keys).any(axis=1).all()
    assert not (left_keys[1:] == right_keys[:-1]).any()
    assert hyperminhash.may_reach_threshold(
        0.8, *hyperminhash.estimate_jaccard(left, right, *sizes)
    ).all()


def brute_force_near_duplicates(rows, similarity):
    shingle_size, roots = similarity.shingle_words, {
        doc_id: doc_id for doc_id, _ in rows
    }
    tokenized = [
        (doc_id, (text or "").encode().lower().split()) for doc_id, text in rows
    ]
    shingle_sets = [
        (
            doc_id,
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            - {()},
        )
        for doc_id, w in tokenized
    ]
    for (doc_id, shingles), (other_id, other_shingles) in combinations(shingle_sets, 2):
        if (
            shingles
            and None not in (doc_id, other_id)
            and 100 * len(shingles & other_shingles)
            >= similarity.percent * len(shingles | other_shingles)
        ):
            low, high = sorted([roots[doc_id], roots[other_id]])
            roots = {
                member: low if root == high else root for member, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(2, 80), SimilarityConfig(5, 60)]
)
def test_duplicate_groups_match_brute_force(spark, similarity):
    rng = random.Random(3)
    base = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(4, 9)))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base, rng.randint(0, 14)) for _ in range(150)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}"
            for _ in range(80)
        ),
        *(generate_text(rng, rng.randint(0, 8), vocabulary=4) for _ in range(80)),
        *(generate_text(rng, 100) for _ in range(40)),
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    groups = find_duplicate_groups(
        make_documents(spark, texts, ids), similarity, block_documents=8
    )
    assert_same_rows(
        groups, brute_force_near_duplicates(list(zip(ids, texts)), similarity)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_long_text()
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                long_text[: len(long_text) // 2],
            ]
        )
    ]
    rows += [
        (50, "a b c d e"),
        (51, "A b c d e f"),
        (52, "b c d e f g"),
        (None, "a b c d e"),
        (None, None),
    ]
    rows += [
        (60, "twice over"),
        (60, "twice over"),
        (70, "p q"),
        (71, "r s"),
        (72, "p q"),
        (72, "r s"),
    ]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids, clashing=True)
    similarity = SimilarityConfig(2)
    expected = brute_force_near_duplicates(rows, similarity)
    assert (51, 5, 50, False) in expected and (71, 1, 70, False) in expected
    assert_same_rows(find_duplicate_groups(docs, similarity), expected)

    deduped_df = drop_near_duplicates(docs, similarity)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row, result in zip(rows, expected) if result[-1]},
    )


@pytest.mark.parametrize(
    ("own_words", "kept", "tiles_each"),
    [(1, 1, 2), (30, 3000, 3)],
    ids=["near copies", "one template"],
)
def test_large_bucket_avoids_quadratic_comparisons(
    spark, monkeypatch, own_words, kept, tiles_each
):
    """An all-pairs block comparison would put each document in 60 tiles."""
    rng = random.Random(4)
    original_map_groups = near_duplicates.map_groups
    tile_sizes = []

    def spy_map_groups(df, key, *args):
        tile_sizes.extend(size for _, size in df.groupBy(key).count().collect())
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    base = generate_text(rng, 200)
    texts = [
        " ".join([base, *(f"{doc_id}-{n}" for n in range(own_words))])
        for doc_id in range(3000)
    ]
    assert (
        find_duplicate_groups(make_documents(spark, texts), block_documents=50)
        .filter("kept")
        .count()
        == kept
    )
    assert max(tile_sizes) < 100 and sum(tile_sizes) < tiles_each * 3000


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
