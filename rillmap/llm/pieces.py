"""Encode text to SentencePiece token ids and decode it back, using a tokenizer rebuilt from the model file.

The tokenizers library performs the multithreaded tokenization. The sentencepiece library is only used as a reference
to validate the result against the unsplit text.
"""

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from sentencepiece import SentencePieceProcessor

from rillmap.llm import segments
from rillmap.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    unpack_binary,
)
from rillmap.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from rillmap.llm.tasks import map_values, encode_utf8

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IDS_PER_BATCH = 2**20


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, content: bytes) -> None:
        self._model = model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=content)
        self._cut = (
            segments.word_segments
            if model.splits_at_spaces
            else segments.whole_segments
        )
        self._memo = segments.CachedSegmentEncoder(self._encode_segments)
        surfaces = model.surfaces()
        has_marker = (piece.text.startswith(SPACE_MARKER) for piece in model.pieces)
        strip_prefix = model.adds_prefix or model.collapses_spaces
        stripped = [
            surface[1:] if marked and strip_prefix else surface
            for surface, marked in zip(surfaces, has_marker)
        ]
        self._surfaces = pa.array(surfaces + stripped, pa.binary())
        self._is_spoken = np.array(
            [
                bool(surface)
                for surface in (stripped if model.collapses_spaces else surfaces)
            ]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each binary text, with round-trip and sentencepiece parity flags."""
        return segments.map_balanced_batches(self._encode_some, texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = [
            self._decode_some(id_lists[chunk], lengths[chunk])
            for chunk in balanced_slices(lengths, _IDS_PER_BATCH)
        ]
        return pa.concat_arrays([pa.array([], pa.string()), *texts])

    def _encode_some(self, texts: pa.Array) -> pa.Array:
        text_segments, text_offsets = self._cut(texts, b" ")
        segment_token_ids = self._memo.look_up(text_segments)
        ids = to_list_array(
            segment_token_ids.values, segment_token_ids.offsets.to_numpy()[text_offsets]
        )
        columns = {
            "token_ids": ids,
            "round_trip": pc.equal(self.decode(ids).cast(texts.type), texts),
            "has_parity": pa.array(map(self._has_parity, texts, ids), pa.bool_()),
        }
        return pa.record_batch(columns).to_struct_array()

    def _encode_segments(self, text_segments: list[str]) -> pa.Array:
        """Encode segments without their leading space, since the model prepends a space marker to every input."""
        texts = [segment[1:] for segment in text_segments]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _has_parity(self, text: pa.BinaryScalar, ids: pa.ListScalar) -> bool:
        """Compare the ids with sentencepiece's encoding of the full text, which also catches incorrect splits."""
        return (
            self._original.encode(text.as_py().decode(errors="replace"))
            == ids.values.to_numpy().tolist()
        )

    def _decode_some(self, id_lists: pa.Array, lengths: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(lengths)
        vocab_size = len(self._is_spoken)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        # Strip the space marker added during encoding from each text's pieces, up to and including the first non-empty one.
        nonempty_counts = lengths_to_offsets(self._is_spoken[ids])
        is_leading = nonempty_counts[:-1] == np.repeat(
            nonempty_counts[offsets[:-1]], lengths
        )
        data, byte_offsets = unpack_binary(
            self._surfaces.take(ids + vocab_size * is_leading)
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pack_binary(data, byte_offsets[offsets]).to_pylist()
            ],
            pa.string(),
        )


def with_token_ids(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, without BOS or EOS tokens, and two validation columns.

    `has_parity` is true if the sentencepiece library produces the same ids for the unsplit text. `round_trip` is true
    if the ids decode to exactly the input text. With byte fallback and no normalization, the round trip only fails if
    the text contains the space marker itself or invalid UTF-8, which is replaced with U+FFFD.
    """
    return_type = "STRUCT<token_ids ARRAY<INT>, round_trip BOOLEAN, has_parity BOOLEAN>"
    encoded = _apply_codec(
        docs.sparkSession,
        model_file,
        PieceCodec.encode,
        encode_utf8(text_column),
        return_type,
    )
    base_df = docs.drop("token_ids", "round_trip", "has_parity")
    return base_df.select(struct("*").alias("row"), encoded.alias("encoded")).select(
        "row.*", "encoded.*"
    )


def with_decoded_text(
    docs: DataFrame,
    model_file: str,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the decoded text. Null lists are treated as empty; null or out-of-range ids decode as the unknown piece."""
    ids = col(ids_column).cast("ARRAY<BIGINT>")
    return docs.withColumn(
        text_column,
        _apply_codec(docs.sparkSession, model_file, PieceCodec.decode, ids, "STRING"),
    )


_CodecMethod = Callable[[PieceCodec, pa.Array], pa.Array]
_get_codec = lru_cache(maxsize=1)(PieceCodec)


def _apply_codec(
    spark: SparkSession,
    model_file: str,
    method: _CodecMethod,
    values: Column,
    return_type: str,
) -> Column:
    content = segments.broadcast_file(spark, model_file)
    # Fail fast on an invalid model file, before any task starts.
    PieceModel.parse(content.value)
    return map_values(
        spark,
        partial(_call_codec_method, content, segments.threads_per_task(spark), method),
        values,
        return_type,
    )


def _call_codec_method(
    content: Broadcast, threads: int, method: _CodecMethod, values: pa.Array
) -> pa.Array:
    segments.use_threads(threads)
    return method(_get_codec(content.value), values)
