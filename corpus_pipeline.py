"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. Results are materialized as Parquet, so a stage failure or a lost
executor does not recompute earlier stages. Run `python corpus_pipeline.py CORPUS OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from rillmap.llm.corpus import (
    SENTENCEPIECE_MODEL,
    train_quality_classifier,
    read_corpus_table,
)
from rillmap.llm.decontamination import drop_contaminated
from rillmap.llm.line_dedup import drop_repeated_lines
from rillmap.llm.near_duplicates import drop_near_duplicates
from rillmap.llm.pieces import with_token_ids
from rillmap.llm.quality import drop_low_quality
from rillmap.llm.segments import tokenizer_path
from rillmap.session import build_session
from rillmap.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, all documents are kept."""
    return drop_low_quality(docs, train_quality_classifier(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of any length, keeping the first occurrence, and drop documents that contain only duplicates."""
    return drop_repeated_lines(docs, min_lines=1).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with SentencePiece token ids, the token count and the validation results."""
    encoded = with_token_ids(docs, tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
