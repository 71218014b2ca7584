"""Test that shard sizes match their weights, slots are contiguous, and rows move only where weights change."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, input_file_name, lit

from rillmap.llm.sharding import Shard, ShardTree, with_shards, write_shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_long_text

TREE = ShardTree.regular(regions=3, racks_per_region=3, shards_per_rack=3)
NUM_KEYS = 60_000


def assign_shards(spark, *trees):
    return collect_rows(
        spark.range(NUM_KEYS).select(
            *(tree.shard_of(col("id")).alias(f"s{n}") for n, tree in enumerate(trees))
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = (
        TREE.reweighted(0, 4).reweighted(13, 0).grown("region-1", "rack-new", weight=2)
    )
    counts = Counter(shard for (shard,) in assign_shards(spark, tree))
    assert [counts[shard.number] for shard in tree.shards] == pytest.approx(
        [NUM_KEYS * s.weight / 31 for s in tree.shards], rel=0.1
    )


def test_adding_shard_moves_proportional_share_of_rows_only_to_new_shard(spark):
    rows = assign_shards(spark, TREE, TREE.grown(), TREE.grown().grown())
    assert all(
        second in (first, 27) and third in (second, 28) for first, second, third in rows
    )
    assert sum(second == 27 for _, second, _ in rows) == pytest.approx(
        NUM_KEYS / 28, rel=0.1
    )


@pytest.mark.parametrize("weight", [0, 3])
def test_rows_do_not_move_between_subtrees_with_unchanged_weights(spark, weight):
    moves = {
        move
        for move in assign_shards(spark, TREE, TREE.reweighted(4, weight))
        if move[0] != move[1]
    }
    assert moves
    for old, new in moves:
        # Shards are numbered in tree order, so dividing by 9, 3 or 1 gives the region, rack or shard where paths split.
        subtree_size = next(size for size in (9, 3, 1) if old // size != new // size)
        assert (new if weight else old) // subtree_size == 4 // subtree_size


def test_slots_are_contiguous_regardless_of_input_rows_and_partitioning(spark, output):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *map(str, range(600)),
        "twice",
        "twice",
    ]
    ids = [None, *range(413), *[7] * 202]
    docs = make_documents(spark, texts, ids, clashing=True).withColumn(
        "shard", lit("old")
    )
    tree = ShardTree.regular(1, 1, 2)
    written_df = write_shards(docs, tree, output)
    assert_same_rows(written_df.drop("shard", "slot"), collect_rows(docs.drop("shard")))
    assignments = collect_rows(written_df.select("shard", "slot"))
    assert sorted(assignments) == [
        (shard, slot)
        for shard, size in sorted(Counter(s for s, _ in assignments).items())
        for slot in range(size)
    ]
    assert written_df.filter("doc_id = 7").select("shard").distinct().count() == 1
    assert (
        written_df.filter("doc_id = 7").select(input_file_name()).distinct().count() > 1
    )
    assert sorted(path.name for path in Path(output).glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "9")
    recomputed_df = with_shards(
        make_documents(other_session, texts, ids).coalesce(1), tree
    )
    assert_same_rows(
        recomputed_df, collect_rows(written_df.select(recomputed_df.columns))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, tree, output)


@pytest.mark.parametrize(
    "shards",
    [(), (Shard(1, "a", "b"),), (Shard(0, "a", "b", 0),), (Shard(0, "a", "b", -1),)],
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
