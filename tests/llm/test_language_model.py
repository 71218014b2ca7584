"""Test the GRU language model against a sequential reference and a unigram baseline, including on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from rillmap.llm.arrays import lengths_to_offsets
from rillmap.llm.gru import UNITS_PER_CLASS, NUM_UNITS, WINDOW_STEPS, Gru, Window
from rillmap.llm.language_model import LanguageModel
from rillmap.llm.queries import language_model_scores
from rillmap.llm.vocabulary import NUM_SUFFIX_BUCKETS
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_long_text,
    generate_text,
    read_sample_rows,
)

HIDDEN_SIZE = 5


@pytest.fixture(scope="module")
def network():
    return Gru(
        HIDDEN_SIZE,
        np.random.default_rng(0).normal(0, 0.7, len(Gru(HIDDEN_SIZE).weights)),
    )


def score_tokens_sequentially(network, units):
    layers = network.layers
    state = np.zeros(HIDDEN_SIZE)
    prev_unit = NUM_UNITS
    log_likelihood = 0
    for unit in units:
        input_proj = np.split(
            layers.reading @ np.append(layers.embedding[:, prev_unit], 1), 3
        )
        hidden_proj = np.split(layers.recurrence @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        prev_unit = unit
        for weights, target in (
            (layers.classes, unit // UNITS_PER_CLASS),
            (layers.members[unit // UNITS_PER_CLASS], unit % UNITS_PER_CLASS),
        ):
            logits = weights @ np.append(state, 1)
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
    return log_likelihood


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    rng = np.random.default_rng(1)
    lengths = [1, 5 * WINDOW_STEPS + 3, 7, WINDOW_STEPS, 1, 40, 33, 60, 21]
    sequences = [
        rng.integers(0, NUM_UNITS, length).astype(np.int16) for length in lengths
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(lengths)
    )
    assert actual == pytest.approx(
        [score_tokens_sequentially(network, units) for units in sequences]
    )


def test_next_unit_probabilities_sum_to_one(network):
    pairs = np.column_stack([np.full(NUM_UNITS, 77), np.arange(NUM_UNITS)]).astype(
        np.int16
    )
    log_marginal = np.logaddexp.reduce(
        network.log_likelihoods(pairs.ravel(), np.arange(NUM_UNITS + 1) * 2)
    )
    assert log_marginal == pytest.approx(score_tokens_sequentially(network, [77]))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = Window(*rng.integers(0, NUM_UNITS, (2, 6, 4)).astype(np.int16))
    state = rng.normal(size=(HIDDEN_SIZE, 4))
    window.inputs[3, 1], window.targets[5, 2] = NUM_UNITS, -1
    gradient = network.gradient(window, state)[1]
    for direction in rng.normal(0, 1e-6, (5, len(gradient))):
        loss_plus, loss_minus = (
            Gru(HIDDEN_SIZE, network.weights + step).gradient(window, state)[0]
            for step in (direction, -direction)
        )
        assert 2 * gradient @ direction == pytest.approx(
            loss_plus - loss_minus, rel=1e-4
        )


def tokens_of(text):
    return [*(text or "").encode().lower().split(), "end"]


def compute_count_based_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in texts}
    baseline = compute_count_based_scores(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], texts.values()
    )
    scores = language_model_scores(spark, sample_folder).toArrow()
    assert_same_rows(
        scores.drop("score"),
        [(doc_id, held_out[doc_id], *row) for doc_id, row in zip(texts, baseline)],
    )
    held_out_pdf = scores.filter(scores["held_out"]).to_pandas()
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.1
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9


def test_model_learns_word_order(spark):
    cycle = "red green blue cyan black white".split()
    model = LanguageModel.train(
        make_documents(
            spark, [" ".join((cycle * 30)[n % 6 : 100 + n % 50]) for n in range(400)]
        )
    )
    forward, backward = (
        model.score(
            make_documents(spark, [" ".join(cycle * 9), " ".join(cycle[::-1] * 9)])
        )
        .sort("doc_id")
        .collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < 3 * forward.score


@pytest.mark.usefixtures("many_partitions")
def test_broadcast_and_joined_counts_agree_on_edge_case_rows(spark):
    rng = random.Random(3)
    training_texts = [
        *EDGE_CASE_TEXTS,
        "end",
        "end",
        *(generate_text(rng, 50) for _ in range(40)),
    ]
    texts = [*EDGE_CASE_TEXTS, generate_long_text(30_000), "end", "end", "unseen"]
    ids = [None, *range(13), 20, 20, 20]
    docs = make_documents(spark, texts, ids, clashing=True)
    scores = []
    expected = [
        (doc_id, *row[:2], row[3])
        for doc_id, row in zip(ids, compute_count_based_scores(training_texts, texts))
    ]
    for max_frequent in (20, 10**6):
        model = LanguageModel.train(
            make_documents(spark, training_texts), max_frequent=max_frequent
        )
        frequent = model.vocabulary.frequent.value
        assert len(frequent.tokens) <= max_frequent
        assert frequent.masses.sum() == model.vocabulary.total + 0.5 * (
            model.vocabulary.size + NUM_SUFFIX_BUCKETS
        )
        scores.append(model.score(docs).toArrow())
        assert_same_rows(scores[-1].drop("score"), expected)
        assert all(-math.inf < score < 0 for score in scores[-1]["score"].to_pylist())


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    row = (
        LanguageModel.train(make_documents(spark, []))
        .score(make_documents(spark, ["two words"]))
        .first()
    )
    assert row == (
        0,
        3,
        0,
        pytest.approx(0),
        pytest.approx(-3 * math.log10(NUM_SUFFIX_BUCKETS)),
    )
