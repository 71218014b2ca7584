"""Predefined queries that each apply one operator, with production settings, to a full table in a corpus folder."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length

from rillmap.llm.corpus import (
    SENTENCEPIECE_MODEL,
    QUALITY_FOLDS,
    WORD_TOKENIZER,
    is_held_out,
    train_quality_classifier,
    read_corpus_table,
)
from rillmap.llm.decontamination import find_benchmark_overlap
from rillmap.llm.language_model import LanguageModel
from rillmap.llm.line_dedup import with_lines_deduplicated
from rillmap.llm.near_duplicates import find_duplicate_groups
from rillmap.llm.neighbors import find_nearest_neighbors
from rillmap.llm.pieces import with_token_ids
from rillmap.llm.quality import with_quality_score
from rillmap.llm.segments import tokenizer_path
from rillmap.llm.sharding import ShardTree, write_shards
from rillmap.llm.similar_sets import SimilarityConfig
from rillmap.llm.tasks import get_column_type, encode_utf8
from rillmap.llm.token_counts import with_token_counts
from rillmap.llm.warc import extract_captured_pages, read_warc, write_warc
from rillmap.sources.scratch import scratch_folder

SHARDS = ShardTree.regular(regions=2, racks_per_region=4, shards_per_rack=5)
ROW_OVERHEAD_BYTES = 16
LANGUAGE_MODEL_FOLDS = 5
NUM_NEIGHBORS = 5
QUERY_ID_DIVISOR = 50
CAPTURED_AT = datetime(2025, 3, 10, tzinfo=timezone.utc)
CONTEXT_TOKENS = 2048


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on word bigrams and mark each group's first as kept."""
    return find_duplicate_groups(
        read_corpus_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching benchmark items."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained without the labels of the held-out third."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_quality_score(docs, train_quality_classifier(docs, folder)).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to 40 shards by id and return their shard assignments before and after adding a shard."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_shards(docs, SHARDS, scratch_folder(spark, "shards")).select(
        "doc_id",
        (_text_bytes() + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        SHARDS.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids, checking the round trip and parity with the reference library."""
    encoded = with_token_ids(
        read_corpus_table(spark, folder, "documents"),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "round_trip",
        "has_parity",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-likelihood under an RNN and a token-count baseline, fitted on an 80% training split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.total).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbors(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), NUM_NEIGHBORS
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with duplicate lines of any length removed, keeping the first occurrence."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_lines_deduplicated(docs.select("doc_id", "text"), min_lines=1)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, and read back the record metadata."""
    pages = read_corpus_table(spark, folder, "pages")
    archive_dir = scratch_folder(spark, "archives")
    write_warc(pages, archive_dir, CAPTURED_AT)
    id_type = get_column_type(pages, "page_id")
    return extract_captured_pages(read_warc(spark, archive_dir)).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2,048-token context window."""
    counted = with_token_counts(
        read_corpus_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
