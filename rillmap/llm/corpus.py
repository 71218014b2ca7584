"""Corpus table loading, and settings shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from rillmap.llm.byte_cnn import ByteConvNet
from rillmap.llm.quality import train_classifier
from rillmap.sources.files import get_size_bytes
from rillmap.sources.landed import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

QUALITY_FOLDS = 3

# Tables in this size range benefit from parallelism, but may have a single row group, which only one task can read.
_REPARTITION_BYTES_RANGE = range(2**20, 2**24)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from `<corpus_dir>/<name>.parquet`."""
    path = table_path(corpus_dir, name)
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and get_size_bytes(spark, path) in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold, the one of `num_folds` that is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


def train_quality_classifier(docs: DataFrame, corpus_dir: str) -> ByteConvNet:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    labels = read_corpus_table(docs.sparkSession, corpus_dir, "labels")
    return train_classifier(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))
