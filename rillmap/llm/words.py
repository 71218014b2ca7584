"""Vectorized word splitting, word hashing and n-gram hashing for batches of UTF-8 texts."""

import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from rillmap.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    byte_lengths,
    list_sums,
    pack_binary,
    concat_ranges,
    mix64,
)

# Word byte patterns: anything except ASCII whitespace, or ASCII letters and digits plus all non-ASCII bytes.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_SPACE = ord(" ")


@cache
def _build_normalization_table(word_byte: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps word separators to spaces."""
    lowercased = (bytes([value]).lower() for value in range(256))
    return b"".join(
        byte if re.fullmatch(word_byte, byte) else b" " for byte in lowercased
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Word i is `data[starts[i]:ends[i]]`; text t has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte: bytes = NOT_SPACE) -> "Words":
        """Lowercase A-Z in binary texts and split them into maximal runs of bytes that match `word_byte`."""
        joined = b" ".join([b"", *texts.to_pylist(), b" " * 8])
        data = np.frombuffer(
            joined.translate(_build_normalization_table(word_byte)), np.uint8
        )
        word_mask = data != _SPACE
        transitions = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._octet_hashes(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_hashes = self._octet_hashes(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_indices] += list_sums(
            tail_hashes, lengths_to_offsets(num_tail_chunks)
        )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        return pack_binary(
            self.data[concat_ranges(self.starts[word_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def _octet_hashes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes at each offset, mixing in their distance from the end of the word."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        remaining_bytes = remaining_bytes.view(np.uint64)
        return mix64(
            (chunks[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * GOLDEN_GAMMA
        )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` word hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def shingle_sets(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets.

    A text with fewer than `shingle_size` words produces one shingle, and a text with no words produces none.
    """
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(counts))
    shingles = hash_ngrams(padded, shingle_size)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        list_sums(is_first_occurrence, offsets)
    )
