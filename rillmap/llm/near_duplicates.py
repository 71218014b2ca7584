"""Group near-duplicate documents using LSH banding of HyperMinHash sketches, verified on the full shingle sets.

Bucket sizes are not capped, and candidate pairs are never shuffled:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket selects its most central member. Buckets with the same center, which in a duplicate group is nearly all
   of them, are merged into a *candidate cluster* so that their members are not compared once per band.
3. Each document is assigned a *leader*, the center of its primary cluster. A leader's documents are split into bounded
   *blocks*, and each block is compared internally and with the leader. This fully resolves close duplicates in linear
   time.
4. Large unresolved clusters, such as pages generated from one template, are pruned of members that have too many unique
   shingles to match any other member.
5. In the remaining unresolved clusters, members outside the largest connected component are screened against all
   members, tile by tile, using only their sketches. Only those that pass are verified on their full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from rillmap.llm.similar_sets import SimilarityConfig, shingle_holders
from rillmap.llm.tasks import map_batches, map_groups, encode_utf8
from rillmap.operators.graph.components import connected_components
from rillmap.operators.relational import aggregate, union_all
from rillmap.sources.scratch import materialize, materialize_with_metrics

# Target number of documents on each side of a tile. A long document counts once per `_SHINGLES_PER_DOCUMENT` shingles.
DOCUMENTS_PER_BLOCK = 256
_SHINGLES_PER_DOCUMENT = 2048

_VERIFIED_SCHEMA = "tile BIGINT, block BIGINT, root BIGINT, joined BIGINT"


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `(id, n_shingles, component_id, kept)` for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` marks the rows with that id.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text without
    words matches nothing. Ids must be integers. Rows that share an id count as one document with the matches of all
    their texts. A row with a null id is kept and belongs to no component.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc"), encode_utf8(text_column).alias("text")
    )
    signatures = materialize(
        map_batches(
            texts,
            similarity.banded,
            "doc BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
        )
    )
    valid_signatures = signatures.filter("doc IS NOT NULL AND size > 0")
    distinct = materialize(
        aggregate(
            valid_signatures,
            ["digest", "size"],
            doc=F.min("doc"),
            buckets=first("buckets"),
        )
    )
    exact_edges = valid_signatures.join(
        distinct.selectExpr("digest", "doc AS original"), "digest"
    ).select("doc", "original")

    clusters = _build_candidate_clusters(distinct)
    candidates = materialize(
        map_batches(
            texts.join(_assign_blocks(clusters, block_documents), "doc").distinct(),
            similarity.spelled_out,
            "doc BIGINT, leader BIGINT, block BIGINT, size BIGINT, registers BINARY, shingles BINARY",
        ).filter("size > 0")
    )
    block_edges = materialize(
        map_groups(
            _build_leader_tiles(candidates),
            "tile",
            similarity.verified,
            _VERIFIED_SCHEMA,
            "follows",
            "root",
        )
    )
    block_components = block_edges.filter("tile = block").selectExpr(
        "root AS doc", "block", "joined AS root"
    )
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_members(
            clusters.join(block_components, "doc"), block_documents
        ),
        most=F.max("minor"),
    )
    if (metrics["most"] or 0) > 1:
        matchable = unresolved.join(
            _find_unmatchable_members(
                unresolved.filter("minor > 1"), candidates, similarity
            ),
            ["center", "doc"],
            "anti",
        )
        unresolved = _find_unresolved_members(
            materialize(matchable.drop("largest", "major", "minor")), block_documents
        )
    tile_sketches = _build_cluster_tiles(unresolved).join(
        candidates.select("doc", "size", "registers"), "doc"
    )
    screened = map_groups(
        tile_sketches,
        "tile",
        similarity.screened,
        "tile BIGINT, doc BIGINT, side BIGINT, root BIGINT",
    )
    cross_block_edges = map_groups(
        screened.join(candidates, "doc"),
        "tile",
        similarity.verified,
        _VERIFIED_SCHEMA,
        "root",
    )

    edges = (
        block_edges.union(cross_block_edges)
        .select("root", "joined")
        .union(exact_edges)
        .filter("root != joined")
    )
    return signatures.join(
        connected_components(edges), expr("doc = node"), "left"
    ).select(
        col("doc").alias(id_column),
        col("size").alias("n_shingles"),
        expr("coalesce(root, doc) AS component_id"),
        expr("coalesce(root = doc, true) AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all columns, deduplicated by id and text."""
    duplicate_ids = (
        find_duplicate_groups(docs, similarity, id_column, text_column)
        .filter("NOT kept")
        .select(id_column)
    )
    return docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids[id_column], "anti"
    ).dropDuplicates([id_column, text_column])


def _build_candidate_clusters(signatures: DataFrame) -> DataFrame:
    """Return `(center, doc, load, votes)` for documents that share a bucket.

    A bucket's center is the member whose shared buckets have the largest total size.
    """
    entries = signatures.select("doc", "size", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(expr("count(*) AS crowd")).filter("crowd > 1")
    )
    members = (
        entries.join(bucket_sizes, "bucket")
        .groupBy("doc")
        .agg(
            expr(f"ceil(max(size) / {_SHINGLES_PER_DOCUMENT}) AS load"),
            expr("sum(crowd) AS company"),
            expr("collect_list(struct(bucket, crowd)) AS buckets"),
        )
    )
    members = materialize(members).select("doc", "load", "company", inline("buckets"))
    centers = aggregate(
        members, ["bucket"], center=expr("max_by(doc, struct(company, doc))")
    )
    return materialize(
        members.join(centers, "bucket")
        .groupBy("center", "doc", "load")
        .agg(expr("sum(crowd) AS votes"))
    )


def _assign_blocks(clusters: DataFrame, block_documents: int) -> DataFrame:
    """Assign each document a leader and hash it into one of that leader's blocks. Return `(doc, leader, block)`."""
    assignments = clusters.groupBy("doc", "load").agg(
        expr("max_by(center, struct(votes, center)) AS leader")
    )
    block_counts = aggregate(
        assignments, ["leader"], ways=ceil(F.sum("load") / block_documents)
    )
    return assignments.join(block_counts, "leader").select(
        "doc", "leader", xxhash64("leader", _doc_hash_bucket("ways")).alias("block")
    )


def _doc_hash_bucket(ways: str) -> Column:
    return pmod(xxhash64("doc"), ways)


def _build_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader into the tile if it belongs to another block."""
    leader_tiles = candidates.selectExpr("leader AS doc", "block AS tile").distinct()
    replicated_leaders = (
        candidates.join(leader_tiles, "doc")
        .filter("tile != block")
        .withColumn("follows", lit(False))
    )
    block_members = candidates.selectExpr(
        "*", "block AS tile", "doc != leader AS follows"
    )
    return block_members.unionByName(replicated_leaders).selectExpr(
        "*", "doc AS side", "doc AS root"
    )


def _find_unresolved_members(members: DataFrame, block_documents: int) -> DataFrame:
    """Return the members of clusters that still have unresolved pairs.

    Each cluster is split into tile sides: first the `minor` sides, then the `major` sides, which hold its `largest`
    component.
    """
    component_stats = members.groupBy("center", "root").agg(
        expr("sum(load) AS load"), expr("min(block) AS low"), expr("max(block) AS high")
    )
    cluster_stats = aggregate(
        component_stats,
        ["center"],
        is_open=expr("count(*) > 1 AND min(low) < max(high)"),
        largest=expr("max_by(root, struct(load, root))"),
        major=ceil(F.max("load") / block_documents),
        minor=ceil((F.sum("load") - F.max("load")) / block_documents),
    )
    return members.join(cluster_stats.filter("is_open").drop("is_open"), "center")


def _find_unmatchable_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(center, doc)` for members that cannot reach the similarity threshold within their cluster.

    The upper bound assumes that the cluster's smallest member contains every shingle that the document shares with any
    other member.
    """
    shingle_sets = materialize(
        candidates.join(members, "doc", "semi").select("doc", "size", "shingles")
    )
    by_shingle = map_batches(
        shingle_sets, shingle_holders, "shingle BIGINT, doc BIGINT, holders BIGINT"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        expr("min(doc) AS doc"), expr("sum(holders) AS holders")
    ).filter("holders = 1")
    # The overlap bound does not apply to an id with multiple texts.
    overlap_bounds = (
        union_all(
            [
                unique_shingles.select("doc", "holders"),
                shingle_sets.select("doc", "size"),
            ]
        )
        .groupBy("doc")
        .agg(
            expr("min(size) AS size"),
            expr("IF(count(size) = 1, min(size) - count(holders), NULL) AS shared"),
        )
    )
    member_bounds = materialize(
        members.select("center", "doc").join(overlap_bounds, "doc")
    )
    can_match = f"coalesce(100 * shared >= {similarity.percent} * size, true)"
    min_sizes = aggregate(
        member_bounds, ["center"], smallest=expr(f"min(IF({can_match}, size, NULL))")
    )
    min_union_size = "size + greatest(smallest - shared, 0)"
    return member_bounds.join(min_sizes, "center").filter(
        f"100 * shared < {similarity.percent} * ({min_union_size})"
    )


def _build_cluster_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each minor side with every side. Major sides share a component, so they are not paired."""
    side = when(
        expr("root = largest"), col("minor") + _doc_hash_bucket("major")
    ).otherwise(_doc_hash_bucket("minor"))
    opposite = explode(
        expr("sequence(0, IF(root = largest, minor, minor + major) - 1)")
    )
    with_sides = members.select("*", side.alias("side"), opposite.alias("opposite"))
    tile = "xxhash64(center, least(side, opposite), greatest(side, opposite)) AS tile"
    return with_sides.selectExpr(
        tile, "doc", "IF(side = opposite, doc, side) AS side", "root"
    )
