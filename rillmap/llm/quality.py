"""Score document quality with a byte-level CNN trained on labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, first, lit, xxhash64

from rillmap.llm.byte_cnn import ByteConvNet
from rillmap.llm.tasks import bounded_sample, map_values, encode_utf8
from rillmap.sources.scratch import materialize

# The training sample is capped because training runs in a single process. Scoring covers every byte of every row.
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32 * 2**20

TRAINING_STEPS = 500


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteConvNet:
    """Train on `labels(id, label)`, using a deterministic sample of full texts within `max_rows` and `max_bytes`.

    Labels other than 0 and 1 and rows with a null id are ignored. Duplicate rows count once, and a document with both
    labels is an example of both classes. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    texts = texts.withColumn("draw", xxhash64("id", "text", lit(seed)))
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    labelled = texts.selectExpr("id", "draw", "length(text) AS bytes").join(
        doc_labels.filter("label IN (0, 1)"), "id"
    )
    sample = bounded_sample(
        materialize(labelled.distinct()), xxhash64("draw", "label"), max_rows
    )
    sample = sample.filter(sample["bytes"].to_numpy() <= max_bytes)
    sample = sample.filter(np.cumsum(sample["bytes"].to_numpy()) <= max_bytes)

    keys = docs.sparkSession.createDataFrame(pa.table({"draw": sample["draw"]}))
    text_lookup = (
        texts.join(broadcast(keys), "draw", "semi")
        .groupBy("draw")
        .agg(first("text").alias("text"))
        .toArrow()
    )
    examples = (
        text_lookup["text"]
        .take(pc.index_in(sample["draw"], text_lookup["draw"]))
        .combine_chunks()
    )
    return ByteConvNet.fit(examples, sample["label"].to_numpy(), steps, seed)


def with_quality_score(
    docs: DataFrame, model: ByteConvNet, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability of label 1, computed from the row's full text only."""
    return docs.withColumn("score", _predict_quality(docs, model, text_column))


def drop_low_quality(
    docs: DataFrame,
    model: ByteConvNet,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(_predict_quality(docs, model, text_column) >= threshold)


def _predict_quality(docs: DataFrame, model: ByteConvNet, text_column: str) -> Column:
    return map_values(
        docs.sparkSession, model.probabilities, encode_utf8(text_column), "DOUBLE"
    )
