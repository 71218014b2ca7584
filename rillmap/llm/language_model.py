"""Train a recurrent language model on every token of a corpus and compute document log-likelihoods.

A token's probability is the product of three factors: the probability of its unit's class and of its unit within that
class, both predicted from the hidden state, and the token's relative frequency within its unit, estimated from corpus
counts. Each frequent token has a unit of its own.

Training uses iterative parameter mixing (McDonald et al., 2010): each task starts from the shared weights and trains on
its own partition, and the resulting weights are averaged. A single epoch is split into phases of increasing size, so
that tasks synchronize early, before their weights can diverge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from rillmap.llm.adam import Adam
from rillmap.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    to_list_array,
    pack_matrix_rows,
    unpack_binary,
)
from rillmap.llm.gru import Gru
from rillmap.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    get_column_type,
    encode_utf8,
)
from rillmap.llm.vocabulary import (
    MAX_FREQUENT_TOKENS,
    PSEUDO_COUNT,
    FrequentTokens,
    Vocabulary,
    tokenize,
)
from rillmap.sources.scratch import materialize

HIDDEN_SIZE = 16

# The cumulative corpus fractions at which task weights are averaged, and the learning rate for each phase.
PHASE_ENDS = (1 / 32, 1 / 8, 3 / 8, 1)
LEARNING_RATES = (0.01, 0.01, 0.008, 0.005)

# Target number of tokens that a task feeds to the network in one batch.
_TOKENS_PER_BATCH = 2**22
_AVERAGING_TASKS = 16
_WEIGHTS_SCHEMA = "tokens BIGINT, weights BINARY"


@dataclass(frozen=True)
class LanguageModel:
    """Token counts and a recurrent network fitted on the same corpus."""

    vocabulary: Vocabulary
    network: Gru

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        hidden_size: int = HIDDEN_SIZE,
        max_frequent: int = MAX_FREQUENT_TOKENS,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. With empty input, all endings are equally likely.

        Token counts depend only on the data. The weights also vary slightly with partitioning.
        """
        texts = docs.select(encode_utf8(text_column).alias("text"))
        vocabulary = Vocabulary.count(texts, max_frequent)
        network = Gru.from_frequencies(
            vocabulary.frequent.value.masses, hidden_size, seed
        )
        hash_fraction = shiftrightunsigned(xxhash64("text", lit(seed)), 32) / 2**32
        for (start, end), rate in zip(pairwise([0, *PHASE_ENDS]), LEARNING_RATES):
            train_fn = partial(_train_partition, vocabulary.frequent, network, rate)
            task_weights = map_batches(
                texts.filter((hash_fraction >= start) & (hash_fraction < end)),
                train_fn,
                _WEIGHTS_SCHEMA,
            )
            partial_averages = map_batches(
                task_weights.repartition(_AVERAGING_TASKS),
                _average_weights,
                _WEIGHTS_SCHEMA,
            ).toArrow()
            for average in _average_weights(partial_averages.to_batches()):
                network = Gru(
                    hidden_size,
                    unpack_binary(average["weights"], np.float64)[0].astype(np.float32),
                )
        return cls(vocabulary, network)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `(id, n_tokens, n_known, base_score, score)` for every row, even if its id is null or duplicated.

        `score` is the model's log10 probability of the full text, including its end. `base_score` is the same
        probability under the smoothed unigram counts alone. `n_known` is the number of tokens seen in training.
        """
        scored = map_batches(
            docs.select(
                col(id_column).alias("id"), encode_utf8(text_column).alias("text")
            ),
            partial(_score_partition, self.vocabulary.frequent, self.network),
            f"""id {get_column_type(docs, id_column)}, n_tokens BIGINT, n_frequent BIGINT, log_counts DOUBLE, log_masses DOUBLE,
            rare ARRAY<BIGINT>, log_units DOUBLE""",
        )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        known_rare_tokens = scored.select("row", explode("rare").alias("token")).join(
            self.vocabulary.counts, "token"
        )
        rare_token_stats = known_rare_tokens.groupBy("row").agg(
            count("*").alias("n_seen"),
            F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("log_gains"),
        )
        log_counts = expr("log_counts + coalesce(log_gains, 0)")
        return scored.join(rare_token_stats, "row", "left").select(
            col("id").alias(id_column),
            "n_tokens",
            expr("n_frequent + coalesce(n_seen, 0) AS n_known"),
            (log_counts - col("n_tokens") * self.vocabulary.log10_mass).alias(
                "base_score"
            ),
            (log_counts - col("log_masses") + col("log_units")).alias("score"),
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Coalesce batches to the target token count. Yield the other columns, the flattened `units` and their offsets."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(len(part["units"].values) for part in buffered) >= _TOKENS_PER_BATCH:
            yield _concat_batches(buffered)
            buffered = []
    if buffered:
        yield _concat_batches(buffered)


def _concat_batches(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    batch = pa.concat_batches(batches)
    return (
        batch.drop_columns("units"),
        batch["units"].values.to_numpy(),
        batch["units"].offsets.to_numpy(),
    )


def _train_partition(
    frequent: Broadcast, start: Gru, rate: float, batches: Batches
) -> Batches:
    def encode_units(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = tokenize(batch["text"])
        return pa.record_batch(
            {"units": to_list_array(frequent.value.units_of(tokens), offsets)}
        )

    network = Gru(start.hidden, start.weights)
    total_tokens = 0
    optimizer = Adam(network.weights)
    for _, units, offsets in _coalesce_batches(
        map(encode_units, split_batches_by_bytes(batches))
    ):
        network.learn(units, offsets, optimizer, rate)
        total_tokens += len(units)
    if total_tokens:
        yield _build_weights_batch(total_tokens, network.weights)


def _average_weights(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Average the model weights, weighting each row by its training token count."""
    total_tokens, weighted_sum = 0, 0
    for batch in filter(len, batches):
        token_counts = batch["tokens"].to_numpy()
        weighted_sum += token_counts @ unpack_binary(batch["weights"], np.float64)[
            0
        ].reshape(len(batch), -1)
        total_tokens += token_counts.sum()
    if total_tokens:
        yield _build_weights_batch(total_tokens, weighted_sum / total_tokens)


def _build_weights_batch(n_tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "tokens": [n_tokens],
            "weights": pack_matrix_rows(weights[None].astype(np.float64)),
        }
    )


def _score_partition(frequent: Broadcast, network: Gru, batches: Batches) -> Batches:
    for batch, units, offsets in _coalesce_batches(
        _lookup_token_counts(frequent.value, batch)
        for batch in split_batches_by_bytes(batches)
    ):
        yield batch.append_column(
            "log_units", pa.array(network.log_likelihoods(units, offsets) / np.log(10))
        )


def _lookup_token_counts(
    frequent: FrequentTokens, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute token count statistics per text, treating `rare` tokens as unseen until their counts are joined in."""
    tokens, offsets = tokenize(batch["text"])
    indices = frequent.places_of(tokens)
    units = frequent.units_of(tokens)
    is_rare = indices < 0
    counts = np.zeros(len(tokens))
    counts[~is_rare] = frequent.counts[indices[~is_rare]]
    n_rare = list_sums(is_rare, offsets)
    columns = {
        "id": batch["id"],
        "n_tokens": np.diff(offsets),
        "n_frequent": np.diff(offsets) - n_rare,
        "log_counts": list_sums(np.log10(counts + PSEUDO_COUNT), offsets),
        "log_masses": list_sums(np.log10(frequent.masses[units]), offsets),
        "rare": to_list_array(tokens[is_rare], lengths_to_offsets(n_rare)),
        "units": to_list_array(units, offsets),
    }
    return pa.record_batch(columns)
