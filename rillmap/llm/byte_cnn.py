"""A byte-level convolutional text classifier in numpy.

Each text is split into overlapping chunks that cover all of it. Each chunk goes through a byte embedding, a 1D
convolution and global max pooling. A dense layer maps the pooled features to the chunk's logit, and the sigmoid of the
mean chunk logit is the probability for the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rillmap.llm.adam import Adam, get_layer_views, zero_weights
from rillmap.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    offsets_to_parent_indices,
    concat_ranges,
    unpack_binary,
)

CHUNK_BYTES = 256
FILTER_BYTES = 4
NUM_FILTERS = 64

_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 32
_PADDING_ID = 256
_SHAPES = {
    "embedding": (_PADDING_ID + 1, _EMBEDDING_DIM),
    "filters": (FILTER_BYTES * _EMBEDDING_DIM, NUM_FILTERS),
    "filter_bias": (NUM_FILTERS,),
    "dense": (NUM_FILTERS + 1, _HIDDEN_SIZE),
    "dense_bias": (_HIDDEN_SIZE,),
    "output": (_HIDDEN_SIZE,),
    "output_bias": (1,),
}

# Convolve chunks in small blocks so that their activations fit in the CPU cache.
_CHUNKS_PER_BLOCK = 8
_CHUNKS_PER_PASS = 2048


@dataclass(frozen=True)
class Chunks:
    """Chunk i is `sizes[i]` bytes of `data` from `starts[i]`, and text t has the chunks `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into evenly spaced chunks overlapping by at least the filter width. Empty texts get one chunk."""
        data, byte_offsets = unpack_binary(texts)
        lengths = np.diff(byte_offsets)
        max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
        num_strides = -(-max_starts // (CHUNK_BYTES - FILTER_BYTES))
        chunk_offsets = lengths_to_offsets(num_strides + 1)
        text_idx = offsets_to_parent_indices(chunk_offsets)
        starts = byte_offsets[text_idx] + concat_ranges(
            0, num_strides + 1
        ) * max_starts[text_idx] // np.maximum(num_strides[text_idx], 1)
        return cls(
            np.pad(data, (0, CHUNK_BYTES)),
            starts,
            np.minimum(lengths[text_idx], CHUNK_BYTES),
            chunk_offsets,
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one row of byte ids per selected chunk, padded to `CHUNK_BYTES`."""
        rows = sliding_window_view(self.data, CHUNK_BYTES)[self.starts[indices]]
        return np.where(
            np.arange(CHUNK_BYTES) < self.sizes[indices, None],
            rows,
            np.int16(_PADDING_ID),
        )


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN for binary classification, with about 25 kB of weights."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteConvNet":
        """Initialize a model with random filters that predicts 0.5 for every text."""
        model = cls(zero_weights(_SHAPES))
        layers = model.layers
        layers.embedding[:] = rng.normal(size=layers.embedding.shape)
        for matrix in (layers.filters, layers.dense):
            matrix[:] = rng.normal(size=matrix.shape) / np.sqrt(len(matrix))
        layers.filter_bias[:] = -1
        return model

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 32,
        chunks_per_text: int = 3,
    ) -> "ByteConvNet":
        """Train on 0/1 labels by minimizing binary cross-entropy.

        Each step samples a class-balanced batch of texts and random chunks from each. The class prior is added to the
        output bias afterwards. If either class is missing, training is skipped and the model predicts that prior.
        """
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        chunks = Chunks.of(texts)
        optimizer = Adam(model.weights)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(steps if all(map(len, class_indices)) else 0):
            batch = np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in class_indices]
            )
            starts = chunks.bounds[batch, None]
            ends = chunks.bounds[batch + 1, None]
            byte_ids = chunks.symbols(
                rng.integers(starts, ends, (len(batch), chunks_per_text)).ravel()
            )
            optimizer.step(
                model.gradient(byte_ids, labels[batch]), rate=0.01 * (1 - step / steps)
            )
        model.layers.output_bias += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return cls(model.weights)

    @cached_property
    def layers(self) -> SimpleNamespace:
        """Per-layer views of the flat weight vector."""
        return get_layer_views(self.weights, _SHAPES)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text in a binary array."""
        chunks = Chunks.of(texts)
        batches = (
            slice(start, start + _CHUNKS_PER_PASS)
            for start in range(0, len(chunks.starts), _CHUNKS_PER_PASS)
        )
        logits = np.concatenate(
            [[], *(self.log_odds(chunks.symbols(batch)) for batch in batches)]
        )
        return pa.array(
            _sigmoid(list_sums(logits, chunks.bounds) / np.diff(chunks.bounds))
        )

    def log_odds(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the logit of each chunk."""
        blocks = np.split(
            byte_ids, range(_CHUNKS_PER_BLOCK, len(byte_ids), _CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in blocks]
        )
        return self._dense_layers(pooled, byte_ids)[-1]

    def gradient(self, byte_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean batch loss. Each text must have the same number of consecutive chunks."""
        layers = self.layers
        flat_grads = np.zeros_like(self.weights)
        grads = get_layer_views(flat_grads, _SHAPES)
        activations = self._responses(byte_ids)
        pooled = activations.max(axis=0)
        features, hidden, logits = self._dense_layers(pooled, byte_ids)

        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_output = np.repeat(errors, len(byte_ids) // len(labels)).astype(
            flat_grads.dtype
        ) / len(byte_ids)
        grads.output[:], grads.output_bias[:] = d_output @ hidden, d_output.sum()
        d_hidden = np.outer(d_output, layers.output) * (hidden > 0)
        grads.dense[:], grads.dense_bias[:] = features.T @ d_hidden, d_hidden.sum(
            axis=0
        )
        d_pooled = ((d_hidden @ layers.dense.T) * (features > 0))[:, :NUM_FILTERS]
        grads.filter_bias[:] = d_pooled.sum(axis=0)

        # Max pooling propagates the gradient only to the bytes in each filter's argmax window.
        positions = (activations == pooled).argmax(axis=0)[..., None] + np.arange(
            FILTER_BYTES
        )
        argmax_bytes = byte_ids[np.arange(len(byte_ids))[:, None, None], positions]
        windows = layers.embedding.take(argmax_bytes, axis=0).reshape(
            len(byte_ids), NUM_FILTERS, -1
        )
        grads.filters[:] = np.einsum("cfw,cf->wf", windows, d_pooled)
        d_embedded = (d_pooled[..., None] * layers.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        for channel in range(_EMBEDDING_DIM):
            grads.embedding[:, channel] = np.bincount(
                argmax_bytes.ravel(), d_embedded[:, channel], _PADDING_ID + 1
            )
        return flat_grads

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Embed and convolve the chunks, returning activations indexed by `[position, chunk, filter]`."""
        windows = self.layers.embedding.take(
            sliding_window_view(byte_ids.T, FILTER_BYTES, axis=0), axis=0
        )
        return (
            windows.reshape(-1, FILTER_BYTES * _EMBEDDING_DIM) @ self.layers.filters
        ).reshape(-1, len(byte_ids), NUM_FILTERS)

    def _dense_layers(
        self, pooled: np.ndarray, byte_ids: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return `(features, hidden, logits)`. Length is a feature because shorter chunks activate fewer filters."""
        layers = self.layers
        log_length = np.log(
            (np.count_nonzero(byte_ids != _PADDING_ID, axis=1) + 1) / (CHUNK_BYTES + 1)
        )
        features = np.column_stack(
            [
                np.maximum(pooled + layers.filter_bias, 0),
                log_length.astype(pooled.dtype),
            ]
        )
        hidden = np.maximum(features @ layers.dense + layers.dense_bias, 0)
        return features, hidden, hidden @ layers.output + layers.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
