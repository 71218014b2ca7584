"""Corpus-wide token counts, and the mapping from tokens to the units (vocabulary IDs) of a recurrent network.

A token is either a word delimited by ASCII whitespace, with A-Z lowercased, or an end-of-text marker. Its ID is a
64-bit hash whose lowest byte is its *suffix bucket*, a hash of its last two bytes. The most frequent tokens get
dedicated units. All others share the unit of their suffix bucket, a strong signal of language and syntactic role.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, pmod

from rillmap.llm.arrays import list_sums, find_run_offsets, mix64
from rillmap.llm.gru import NUM_UNITS
from rillmap.llm.tasks import Batches, split_batches_by_bytes, map_batches
from rillmap.llm.words import Words
from rillmap.sources.scratch import materialize

NUM_SUFFIX_BUCKETS = 256

# Additive smoothing constant, applied to every count including that of an unseen token.
PSEUDO_COUNT = 0.5

# Maximum number of token counts to broadcast. Rarer tokens are looked up with a join, where none is a hot key.
MAX_FREQUENT_TOKENS = 2**19

_END_TOKEN = 0
_SUFFIX_BUCKET_LOOKUP = mix64(np.arange(2**16, dtype=np.uint64)) % NUM_SUFFIX_BUCKETS
_COUNTS_PER_FLUSH = 2**21


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize binary texts into a flat token array and per-text offsets."""
    words = Words.of(texts)
    byte_pairs = np.ndarray(len(words.data) - 1, "<u2", words.data, strides=1)
    tokens = (
        words.hashes * NUM_SUFFIX_BUCKETS
        + _SUFFIX_BUCKET_LOOKUP[byte_pairs[words.ends - 2]]
    )
    return np.insert(
        tokens.view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class FrequentTokens:
    """Frequent tokens with their counts and units. `masses` holds the smoothed count of each unit."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    units_of_endings: np.ndarray
    masses: np.ndarray

    @classmethod
    def arranged(
        cls, tokens: np.ndarray, counts: np.ndarray, suffix_masses: np.ndarray
    ) -> "FrequentTokens":
        """Assign unit IDs by descending smoothed count, so that each class holds units of similar frequency."""
        order = np.lexsort((tokens, -counts))
        tokens, counts, top_k = (
            tokens[order],
            counts[order],
            slice(min(NUM_UNITS - NUM_SUFFIX_BUCKETS, len(tokens))),
        )
        masses = np.zeros(NUM_UNITS)
        masses[top_k] = counts[top_k] + PSEUDO_COUNT
        masses[-NUM_SUFFIX_BUCKETS:] = (
            suffix_masses
            + PSEUDO_COUNT
            - np.bincount(
                tokens[top_k] % NUM_SUFFIX_BUCKETS, masses[top_k], NUM_SUFFIX_BUCKETS
            )
        )
        mass_order = np.argsort(-masses, kind="stable")
        unit_ids = np.argsort(mass_order).astype(np.int16)
        units = unit_ids[-NUM_SUFFIX_BUCKETS:][tokens % NUM_SUFFIX_BUCKETS]
        units[top_k] = unit_ids[top_k]
        return cls(
            tokens, counts, units, unit_ids[-NUM_SUFFIX_BUCKETS:], masses[mass_order]
        )

    def places_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index among the frequent tokens, or -1 if it is not frequent."""
        return self._index.get_indexer(tokens)

    def units_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unit ID of each token."""
        indices = self._short_index.get_indexer(tokens)
        unit_lookup = np.concatenate(
            [self.units_of_endings, self.units[: len(self._short_index)]]
        )
        return unit_lookup[
            np.where(
                indices < 0,
                tokens & (NUM_SUFFIX_BUCKETS - 1),
                indices + NUM_SUFFIX_BUCKETS,
            )
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @cached_property
    def _short_index(self) -> pd.Index:
        return pd.Index(self.tokens[: NUM_UNITS - NUM_SUFFIX_BUCKETS])


@dataclass(frozen=True)
class Vocabulary:
    """A corpus's `counts(token, count)` table, total and distinct token counts, and broadcast `FrequentTokens`."""

    counts: DataFrame
    total: int
    size: int
    frequent: Broadcast

    @classmethod
    def count(
        cls, texts: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS
    ) -> "Vocabulary":
        """Build a vocabulary by counting the tokens in the binary `text` column."""
        partial_counts = map_batches(
            texts.select("text"), _count_tokens, "token BIGINT, count BIGINT"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        # The histogram has at most 256 suffix buckets by 256 frequency levels.
        level = floor(4 * log2("count")).alias("level")
        histogram = (
            counts.groupBy(pmod("token", lit(NUM_SUFFIX_BUCKETS)), level)
            .agg(F.count("*"), F.sum("count"))
            .toArrow()
        )
        suffix_buckets, levels, sizes, totals = (
            column.to_numpy() for column in histogram.columns
        )
        cumulative_sizes = np.cumsum(np.bincount(levels, sizes)[::-1])
        top_counts = counts.where(
            level >= np.count_nonzero(cumulative_sizes > max_frequent).item()
        ).toArrow()
        suffix_masses = np.bincount(
            suffix_buckets, totals + PSEUDO_COUNT * sizes, NUM_SUFFIX_BUCKETS
        )
        frequent = FrequentTokens.arranged(
            top_counts["token"].to_numpy(),
            top_counts["count"].to_numpy(),
            suffix_masses,
        )
        return cls(
            counts,
            int(totals.sum()),
            int(sizes.sum()),
            texts.sparkSession.sparkContext.broadcast(frequent),
        )

    @property
    def log10_mass(self) -> float:
        """The base-10 logarithm of the sum of all smoothed counts, including one unseen token."""
        return math.log10(self.total + PSEUDO_COUNT * (self.size + 1))


def _count_tokens(batches: Batches) -> Batches:
    """Pre-aggregate token counts within a task, flushing whenever the buffer exceeds `_COUNTS_PER_FLUSH` entries."""
    buffer = []
    for batch in split_batches_by_bytes(batches):
        buffer.append(np.unique(tokenize(batch["text"])[0], return_counts=True))
        if sum(len(tokens) for tokens, _ in buffer) > _COUNTS_PER_FLUSH:
            yield _merge_partial_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_partial_counts(buffer)


def _merge_partial_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    tokens, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(tokens)
    offsets = find_run_offsets(tokens[order])
    return pa.record_batch(
        {
            "token": tokens[order[offsets[:-1]]],
            "count": list_sums(counts[order], offsets),
        }
    )
