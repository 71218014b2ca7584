"""Split texts at boundaries that no token crosses, and encode each distinct segment once.

Tokenizer libraries need about a microsecond and a hundred bytes of memory per byte of text. Splitting into words lets
a text of any length be processed in small batches, with most words served from the cache.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rillmap.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    byte_lengths,
    pack_binary,
)

# Target bytes of text per cache lookup and per tokenizer call.
LOOKUP_BYTES = 4 * 2**20
ENCODING_BYTES = 2**16

# Maximum size of a worker's segment cache. Uncached segments are re-encoded in each batch that contains them.
MEMO_BYTES = 12 * 2**20

_SPACE = ord(" ")

# Second-to-last UTF-8 bytes of non-ASCII whitespace characters and of the SentencePiece space marker.
_BEFORE_END_OF_WIDE_SPACE = (0x80, 0x81, 0x96, 0x9A, 0xC2)

Encoder = Callable[[list[str]], pa.Array]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes) so that executors do not need a local copy."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def threads_per_task(spark: SparkSession) -> int:
    """Return the number of encoding threads per task: `spark.task.cpus`, with a minimum of two."""
    return max(int(spark.conf.get("spark.task.cpus", "1")), 2)


def use_threads(count: int) -> None:
    """Set the size of the tokenizers library's thread pool. The pool is only created once per process."""
    os.environ.update(
        RAYON_NUM_THREADS=str(count), TOKENIZERS_PARALLELISM=str(count > 1).lower()
    )


def word_segments(texts: pa.Array, prefix: bytes = b"") -> tuple[pa.Array, np.ndarray]:
    """Prepend `prefix` to each binary text and split it before every single space between two words.

    Returns the segments and each text's offsets into them. Whitespace runs are not split, as tokens may span them.
    """
    data = np.frombuffer(prefix.join([b"", *texts.to_pylist()]), np.uint8)
    offsets = lengths_to_offsets(byte_lengths(texts) + len(prefix))
    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[1 : max(len(data) - 1, 1)] = (
        (data[:-2] > _SPACE) & (data[1:-1] == _SPACE) & (data[2:] > _SPACE)
    )
    after_non_ascii = np.flatnonzero(is_boundary[2:-1] & (data[1:] > 0x7F)) + 2
    is_boundary[after_non_ascii] = ~np.isin(
        data[after_non_ascii - 2], _BEFORE_END_OF_WIDE_SPACE
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def whole_segments(texts: pa.Array, prefix: bytes = b"") -> tuple[pa.Array, np.ndarray]:
    """Return each text as a single segment, for tokenizers whose tokens may span words."""
    return pa.array(
        [prefix + text for text in texts.to_pylist()], pa.binary()
    ), np.arange(len(texts) + 1)


class CachedSegmentEncoder:
    """Encoder wrapper that caches results for the first segments seen, which tend to be the most frequent."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._segments = pa.array([], pa.binary())
        self._answers = encode([])

    def look_up(self, segments: pa.Array) -> pa.Array:
        """Return the encoding of each segment, calling the encoder on cache misses."""
        chunks = balanced_slices(byte_lengths(segments), 2 * LOOKUP_BYTES)
        return pa.concat_arrays(
            [
                self._answers[:0],
                *(self._look_up_some(segments[chunk]) for chunk in chunks),
            ]
        )

    def _look_up_some(self, segments: pa.Array) -> pa.Array:
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._segments, segments]))
        num_cached = len(self._segments)
        encodings = pa.concat_arrays(
            [self._answers, *self._encoded(dict_array.dictionary[num_cached:])]
        )
        if dict_array.dictionary.nbytes + encodings.nbytes <= MEMO_BYTES:
            self._segments, self._answers = dict_array.dictionary, encodings
        return encodings.take(dict_array.indices[num_cached:])

    def _encoded(self, segments: pa.Array) -> Iterator[pa.Array]:
        for chunk in balanced_slices(byte_lengths(segments), ENCODING_BYTES):
            yield self._encode(
                [
                    segment.decode(errors="replace")
                    for segment in segments[chunk].to_pylist()
                ]
            )


def map_balanced_batches(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a function to batches of texts of roughly equal byte size."""
    chunks = list(balanced_slices(byte_lengths(texts), LOOKUP_BYTES)) or [slice(0)]
    results = pa.concat_arrays([function(texts[chunk]) for chunk in chunks])
    # Workers are reused across tasks and would otherwise retain about 100 MB of freed buffers.
    pa.default_memory_pool().release_unused()
    return results
