"""Test the built-in queries against reference SQL and on empty tables, and the pipeline on known bad documents."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rillmap.llm import queries, query_sql
from rillmap.llm.corpus import SENTENCEPIECE_MODEL, read_corpus_table
from rillmap.llm.segments import tokenizer_path
from rillmap.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    generate_text,
    read_sample_rows,
    write_tables,
)

TABLES = ["documents", "labels", "benchmark", "pages", "embeddings"]
QUERIES = [
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.shard_placement,
    queries.piece_encoding,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.line_deduplication,
    queries.warc_round_trip,
    queries.token_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, query_sql.NEAR_DUPLICATES),
        (queries.benchmark_contamination, query_sql.BENCHMARK_CONTAMINATION),
        (queries.warc_round_trip, query_sql.WARC_ROUND_TRIP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    result, (columns, rows) = query(spark, sample_folder), run_duckdb_query(
        sql, sample_folder
    )
    assert result.columns == columns
    assert_same_rows(result, rows)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, sample_folder, tmp_path, query):
    empty_tables = {
        name: pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table()
        for name in TABLES
    }
    assert query(spark, write_tables(tmp_path, **empty_tables)).collect() == []


def test_shard_placement_preserves_documents_and_rebalances_only_to_new_shard(
    spark, sample_folder
):
    placement_df = queries.shard_placement(spark, sample_folder)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_folder, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        placement_df.select("doc_id", "size", "text_crc32", "law"), expected
    )
    assert {row.shard for row in placement_df.collect()} == set(range(40))
    assert {
        row.grown_shard for row in placement_df.filter("shard != grown_shard").collect()
    } == {40}


def corpus(folder, texts, labels, items, ids=None):
    columns = {"doc_id": pa.array(ids or range(len(texts)), pa.int64()), "text": texts}
    columns |= {"n_chars": [len(text or "") for text in texts]} | {
        name: [name] * len(texts) for name in CONFLICTING_COLUMNS
    }
    labels_table = pa.table(
        {
            "doc_id": pa.array(labels.keys(), pa.int64()),
            "quality": pa.array(labels.values(), pa.int32()),
        }
    )
    benchmark = pa.table({"item_id": range(len(items)), "text": items})
    return write_tables(
        folder, documents=pa.table(columns), labels=labels_table, benchmark=benchmark
    )


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(6)
    clean = [f"{generate_text(rng, 150)}\n{generate_text(rng, 60)}" for _ in range(30)]
    low_quality = [
        generate_text(rng, 90).upper().replace(" ", "!! ") for _ in range(20)
    ]
    question = generate_text(rng, 15)
    unique_line = generate_text(rng, 70)
    exact_duplicate = clean[0]
    line_duplicate = f"{unique_line}\n{clean[1].splitlines()[1]}"
    near_duplicate = clean[2].replace("\n", " again\nand ")
    texts = [
        *clean,
        *low_quality,
        exact_duplicate,
        line_duplicate,
        near_duplicate,
        f"{generate_text(rng, 99)} {question} {generate_text(rng, 9)}",
    ]
    folder = corpus(tmp_path, texts, {n: int(n < 30) for n in range(5, 45)}, [question])

    docs, dropped_ids = read_corpus_table(spark, folder, "documents"), {}
    input_dtypes = docs.dtypes
    remaining_ids = set(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        dropped_ids[name] = remaining_ids - {row.doc_id for row in docs.collect()}
        remaining_ids -= dropped_ids[name]
    assert list(dropped_ids.values()) == [set(range(30, 50)), {50}, {52}, {53}, set()]
    encode = SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_MODEL)
    ).encode
    expected = [
        (doc_id, len(text), encode(text), True)
        for doc_id, text in [*enumerate(clean), (51, unique_line)]
    ]
    assert_same_rows(
        docs.select("doc_id", "n_chars", "token_ids", "round_trip"), expected
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "no id", "twice", "twice"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50]
    result = corpus_pipeline.run(
        spark, corpus(tmp_path, texts, {}, [None, "found nowhere"], ids)
    )
    assert_same_rows(
        result.select("doc_id", "round_trip"), [(doc_id, True) for doc_id in set(ids)]
    )
