"""Test the byte-level CNN's chunking, gradient and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from rillmap.llm import quality
from rillmap.llm.byte_cnn import CHUNK_BYTES, FILTER_BYTES, ByteConvNet, Chunks
from rillmap.llm.quality import drop_low_quality, train_classifier, with_quality_score
from rillmap.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_documents,
    generate_long_text,
    generate_text,
    read_sample_rows,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


def make_random_network():
    rng = np.random.default_rng(0)
    weights = ByteConvNet.untrained(rng).weights
    return ByteConvNet(weights + rng.normal(0, 0.1, len(weights)))


@pytest.mark.parametrize(
    "length",
    [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - FILTER_BYTES + 1, 10_001],
)
def test_chunks_overlap_and_cover_the_whole_text(length):
    chunks = Chunks.of(to_binary_array(["x" * length]))
    ends = chunks.starts + chunks.sizes
    assert (chunks.starts[0], ends[-1]) == (0, length)
    assert (ends[:-1] - chunks.starts[1:] >= FILTER_BYTES).all()


def test_gradient_matches_finite_differences():
    net = make_random_network()
    labels = np.array([0, 1])
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 257, (4, CHUNK_BYTES))

    def compute_loss(weights):
        log_odds = ByteConvNet(weights).log_odds(symbols).reshape(2, 2).mean(axis=1)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for direction in rng.normal(0, 1e-7, (5, len(net.weights))):
        difference = compute_loss(net.weights + direction) - compute_loss(
            net.weights - direction
        )
        assert 2 * net.gradient(symbols, labels) @ direction == pytest.approx(
            difference, rel=1e-4
        )


def test_score_depends_on_end_of_text_but_not_on_other_texts_in_batch():
    net = make_random_network()
    long_text = generate_long_text(20_000)
    batch_scores = net.probabilities(
        to_binary_array(["short", long_text, long_text[:-3] + "!#!", ""])
    ).to_pylist()
    assert batch_scores[1] != batch_scores[2]
    assert batch_scores[:2] == pytest.approx(
        [
            net.probabilities(to_binary_array([text]))[0].as_py()
            for text in ("short", long_text)
        ]
    )


def test_classifies_held_out_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(sample_folder, "labels")
    }
    rows = quality_scores(spark, sample_folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 80).replace(" ", " " if n % 2 else " $$$ ")
        for n in range(40)
    ] + [*EDGE_CASE_TEXTS, generate_long_text()]
    docs = make_documents(
        spark,
        [*texts, texts[0], texts[1]],
        [*range(len(texts)), None, 1],
        clashing=True,
    )
    labels = [
        *((n, n % 2) for n in range(30)),
        (1, 1),
        (None, 1),
        (31, None),
        (32, 7),
        (40, 0),
        (999, 0),
    ]
    net = train_classifier(docs, make_labels(spark, labels), steps=60)
    assert np.array_equal(
        net.weights,
        train_classifier(
            docs.coalesce(1), make_labels(spark, labels[::-1]), steps=60
        ).weights,
    )

    scores = {row.text: row.score for row in with_quality_score(docs, net).collect()}
    assert scores[None] == pytest.approx(scores[""]) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[text] >= 0.5 for text in texts[:40]] == [False, True] * 20
    filtered_df = drop_low_quality(docs, net)
    assert filtered_df.columns == docs.columns
    assert {row.text for row in filtered_df.collect()} == {
        text for text, score in scores.items() if score >= 0.5
    }


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_documents(spark, ["a", "b", None])
    scored_df = with_quality_score(
        docs, train_classifier(docs, make_labels(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_rows": 7}, 7), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(quality.ByteConvNet, "fit", lambda texts, *_: len(texts))
    docs = make_documents(spark, [f"{n:10}" for n in range(50)])
    assert (
        train_classifier(
            docs, make_labels(spark, [(n, n % 2) for n in range(50)]), **bounds
        )
        == examples
    )
