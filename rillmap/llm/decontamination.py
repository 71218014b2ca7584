"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. The selection depends only on
the window's words, so a document and a benchmark item that share a window also share its fingerprint. The two sides
are joined on their fingerprints, and each match is extended over the surrounding words. There are no false negatives,
and because the extension compares the actual words, there are no false positives.

The benchmark can be of any size. Only a size-capped Bloom filter is broadcast, to drop fingerprints that cannot match
before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_set,
    equal_null,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zip_with,
)

from rillmap.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges, mix64
from rillmap.llm.spans import merge_spans
from rillmap.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    get_column_type,
    encode_utf8,
)
from rillmap.llm.words import ALPHANUMERIC, Words, hash_ngrams
from rillmap.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10

# Maximum Bloom filter size, in 8-byte cells. A fuller filter sends more false positives to the join but drops no match.
MAX_FILTER_CELLS = 2**21

# `leading` holds the words before the k-gram, nearest first; `trailing` holds the k-gram and the words after it.
_FINGERPRINTS_SCHEMA = "ARRAY<STRUCT<hash BIGINT, width INT, place BIGINT, leading ARRAY<BINARY>, trailing ARRAY<BINARY>>>"

# A fingerprint sets four bits in one cell. Its low bits select the cell, and the six bits at each shift select a bit.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


def find_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `(id, n_words, spans, item_ids)` per row, locating the windows it shares with `items(item_id, text)`.

    A window is `window_words` consecutive words of an item, or all words of a shorter one; an item without words has
    none. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. `spans` lists the
    maximal zero-based ranges `[start, end)` of matched words, and `item_ids` the distinct ids of the matched items;
    both are sorted. An item with a null id contributes only to `spans`. Rows are evaluated independently, even if
    they share an id.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_fingerprints, metrics = materialize_with_metrics(
        _fingerprint_items(items, window_words),
        size=F.count("*"),
        widths=collect_set("width"),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, metrics["size"])
    )
    scanned = map_batches(
        docs.select(col(id_column).alias("id"), encode_utf8(text_column).alias("text")),
        partial(
            _scan_documents, list(metrics["widths"]) or [window_words], bloom_filter
        ),
        f"id {get_column_type(docs, id_column)}, n_words BIGINT, fingerprints {_FINGERPRINTS_SCHEMA}",
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))

    matches = _extend_matches(
        scanned.select("row", inline("fingerprints")), item_fingerprints
    )
    matched_items = matches.groupBy("row").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    return scanned.join(
        matched_items.join(merge_spans(matches, ["row"]), "row"), "row", "left"
    ).select(
        col("id").alias(id_column),
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that share a window with any item, preserving all columns. Duplicates are kept or dropped together."""
    join_key = struct(
        docs[id_column].alias("id"), xxhash64(docs[text_column]).alias("text_hash")
    )
    texts = docs.select(join_key.alias("identity"), docs[text_column].alias("text"))
    contaminated = find_benchmark_overlap(
        texts, items, window_words, "identity"
    ).filter("size(spans) > 0")
    contaminated = materialize(contaminated.select("identity").distinct())
    return docs.join(contaminated, join_key == contaminated["identity"], "anti")


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `span` hashes, taking the rightmost on ties."""
    num_windows = max(len(hashes) - span + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    shifts = np.zeros(num_windows, np.min_scalar_type(span))
    for shift in np.arange(1, span, dtype=shifts.dtype):
        shifted = hashes[shift:][:num_windows]
        np.maximum(shifts, (shifted <= min_hashes) * shift, out=shifts)
        np.minimum(min_hashes, shifted, out=min_hashes)
    return np.arange(num_windows) + shifts


@dataclass(frozen=True)
class _Fingerprints:
    """Start positions and hashes of the k-grams selected for the `width`-word windows of a batch."""

    words: Words
    width: int
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, words: Words, width: int, texts: np.ndarray | bool = True
    ) -> "_Fingerprints":
        """Fingerprint the texts selected by the `texts` mask, using k-grams half a window long."""
        ngram_hashes = hash_ngrams(words.hashes, width - width // 2)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0) * texts
        )
        is_selected = np.zeros(len(ngram_hashes), bool)
        is_selected[winnow(ngram_hashes, width // 2 + 1)[window_starts]] = True
        positions = np.flatnonzero(is_selected)
        # Minimum hashes are skewed toward zero, so rehash them to fill the Bloom filter uniformly.
        return cls(
            words, width, positions, mix64(ngram_hashes[positions] + np.uint64(width))
        )

    def passing(self, bloom_filter: np.ndarray) -> "_Fingerprints":
        """Return the fingerprints that the Bloom filter might contain."""
        cells = bloom_filter[(self.hashes & (len(bloom_filter) - 1)).view(np.int64)]
        might_match = (
            np.bitwise_and.reduce(
                [cells >> (self.hashes >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
            )
            & 1
            == 1
        )
        return _Fingerprints(
            self.words, self.width, self.places[might_match], self.hashes[might_match]
        )

    def in_context(self) -> pa.StructArray:
        """Return one struct per fingerprint, with all context words that a window containing it can cover."""
        text_idx = np.searchsorted(self.words.bounds, self.places, "right") - 1
        positions = self.places - self.words.bounds[text_idx]
        num_leading = np.minimum(positions, self.width // 2)
        num_trailing = np.minimum(
            self.words.bounds[text_idx + 1] - self.places, self.width
        )
        fields = {
            "hash": self.hashes.view(np.int64),
            "width": np.full(len(positions), self.width, np.int32),
            "place": positions,
            "leading": to_list_array(
                self.words.spelled(-concat_ranges(1 - self.places, num_leading)),
                lengths_to_offsets(num_leading),
            ),
            "trailing": to_list_array(
                self.words.spelled(concat_ranges(self.places, num_trailing)),
                lengths_to_offsets(num_trailing),
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def _build_fingerprint_batch(
    ids: pa.Array, words: Words, found: Sequence[_Fingerprints]
) -> pa.RecordBatch:
    positions = np.concatenate([fingerprints.places for fingerprints in found])
    order = np.argsort(positions, kind="stable")
    structs = pa.concat_arrays(
        [fingerprints.in_context() for fingerprints in found]
    ).take(order)
    fingerprint_lists = to_list_array(
        structs, np.searchsorted(positions[order], words.bounds)
    )
    return pa.record_batch(
        {"id": ids, "n_words": words.counts, "fingerprints": fingerprint_lists}
    )


def _scan_items(window_words: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        widths = np.clip(words.counts, 1, window_words)
        fingerprints = [
            _Fingerprints.of(words, width, widths == width)
            for width in np.unique(widths).tolist()
        ]
        yield _build_fingerprint_batch(batch["id"], words, fingerprints)


def _scan_documents(
    widths: Sequence[int], sieve: Broadcast, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        yield _build_fingerprint_batch(
            batch["id"],
            words,
            [_Fingerprints.of(words, width).passing(sieve.value) for width in widths],
        )


def _fingerprint_items(items: DataFrame, window_words: int) -> DataFrame:
    scanned = map_batches(
        items.select(col("item_id").alias("id"), encode_utf8("text").alias("text")),
        partial(_scan_items, window_words),
        f"id {get_column_type(items, 'item_id')}, n_words BIGINT, fingerprints {_FINGERPRINTS_SCHEMA}",
    )
    fingerprints = (
        scanned.select(col("id").alias("item_id"), inline("fingerprints"))
        .drop("place")
        .distinct()
    )
    return fingerprints.withColumnsRenamed(
        {"leading": "item_leading", "trailing": "item_trailing"}
    )


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(min(1 << (8 * count).bit_length(), MAX_FILTER_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    cell_masks = (
        fingerprints.groupBy(expr(f"hash & {len(cells) - 1}"))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _extend_matches(fingerprints: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Return `(row, item_id, start, end)` for fingerprint matches that extend to at least a full window."""
    matches = fingerprints.join(item_fingerprints, ["hash", "width"]).select(
        "row",
        "item_id",
        "width",
        (col("place") - _common_prefix_length("leading", "item_leading")).alias(
            "start"
        ),
        (col("place") + _common_prefix_length("trailing", "item_trailing")).alias(
            "end"
        ),
    )
    return matches.filter(col("end") - col("start") >= col("width")).drop("width")


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    return (
        array_position(
            array_append(zip_with(left_column, right_column, equal_null), False), False
        )
        - 1
    )
