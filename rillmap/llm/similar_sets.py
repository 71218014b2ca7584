"""Task-level steps of near-duplicate detection: sketch texts and compare documents within small tiles.

A tile is a group of rows of bounded size. Two of its rows are compared only if both their `side` and their `root`
differ; rows with the same root are already in the same connected component. Candidate pairs stay local to the task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rillmap.llm import hyperminhash
from rillmap.llm.arrays import (
    balanced_slices,
    byte_lengths,
    list_sums,
    to_list_array,
    offsets_to_parent_indices,
    pack_binary,
    pack_matrix_rows,
    concat_ranges,
    find_run_offsets,
    mix64,
    unpack_binary,
)
from rillmap.llm.tasks import BATCH_BYTES, Batches, split_batches_by_bytes
from rillmap.llm.words import Words, shingle_sets

_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: texts match if their word shingle sets have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def banded(self, batches: Batches) -> Batches:
        """Compute the shingle set size, 128-bit set digest and LSH band keys for each `(doc, text)` row."""
        band_width = hyperminhash.choose_band_width(self.percent / 100)
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = shingle_sets(
                Words.of(batch["text"]), self.shingle_words
            )
            band_keys = hyperminhash.compute_band_keys(
                hyperminhash.compute_sketches(shingles, offsets), band_width
            )
            digests = np.column_stack(
                [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
            )
            buckets = to_list_array(
                band_keys.ravel(), np.arange(len(offsets)) * band_keys.shape[1]
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "size": np.diff(offsets),
                    "digest": pack_matrix_rows(digests),
                    "buckets": buckets,
                }
            )

    def spelled_out(self, batches: Batches) -> Batches:
        """Replace the `text` column with the shingle count, sketch registers and full shingle set."""
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = shingle_sets(
                Words.of(batch["text"]), self.shingle_words
            )
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(np.diff(offsets)))
                .append_column(
                    "registers",
                    pack_matrix_rows(hyperminhash.compute_sketches(shingles, offsets)),
                )
                .append_column("shingles", pack_binary(shingles, offsets))
            )

    def screened(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return the rows whose sketches indicate a possible new match within their tile."""
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in self._likely_pairs(tiles):
            is_candidate[left] = is_candidate[right] = True
        return tiles.select(["tile", "doc", "side", "root"]).filter(is_candidate)

    def verified(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Verify candidate pairs on their full shingle sets and merge the matches with union-find.

        For each row, `joined` is the `root` of the first row in the tile that it is connected to.
        """
        shingles, offsets = unpack_binary(tiles["shingles"], np.uint64)
        sets = np.split(shingles, offsets[1:-1])
        roots = tiles["root"].to_numpy()
        component_offsets = find_run_offsets(tiles["tile"].to_numpy(), roots)
        parents = component_offsets[
            offsets_to_parent_indices(component_offsets)
        ].tolist()

        def find_root(row: int) -> int:
            while parents[row] != row:
                parents[row] = row = parents[parents[row]]
            return row

        for left, right in self._likely_pairs(tiles):
            for left_row, right_row in zip(left.tolist(), right.tolist()):
                min_root, max_root = sorted((find_root(left_row), find_root(right_row)))
                if min_root != max_root and self._links(
                    sets[left_row], sets[right_row]
                ):
                    parents[max_root] = min_root
        merged_roots = roots[[find_root(row) for row in range(len(parents))]]
        return tiles.select(["tile", "block", "root"]).append_column(
            "joined", pa.array(merged_roots)
        )

    def _links(self, left: np.ndarray, right: np.ndarray) -> bool:
        combined = np.concatenate([left, right])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )

    def _likely_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate row pairs in each tile that pass the set size and estimated Jaccard filters."""
        registers = unpack_binary(tiles["registers"], np.uint16)[0].reshape(
            len(tiles), -1
        )
        sizes = tiles["size"].to_numpy()
        labels = [tiles[name].to_numpy() for name in ("side", "root")]
        tile_offsets = find_run_offsets(tiles["tile"].to_numpy())
        rows = np.arange(len(tiles))
        pair_counts = (
            tile_offsets[1:][offsets_to_parent_indices(tile_offsets)] - rows - 1
        )
        for chunk in balanced_slices(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(rows[chunk], pair_counts[chunk])
            right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
            min_sizes = np.minimum(sizes[left], sizes[right])
            max_sizes = np.maximum(sizes[left], sizes[right])
            is_candidate = 100 * min_sizes >= self.percent * max_sizes
            for label in labels:
                is_candidate &= label[left] != label[right]
            left = left[is_candidate]
            right = right[is_candidate]
            estimates = hyperminhash.estimate_jaccard(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            may_match = hyperminhash.may_reach_threshold(self.percent / 100, *estimates)
            yield left[may_match], right[may_match]


def shingle_holders(batches: Batches) -> Batches:
    """Yield partial document frequencies for each shingle, along with one document that contains it."""
    for batch in batches:
        for chunk in balanced_slices(byte_lengths(batch["shingles"]), 4 * BATCH_BYTES):
            shingles, offsets = unpack_binary(batch["shingles"][chunk], np.int64)
            unique_shingles, first_indices, doc_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            docs = batch["doc"][chunk].take(
                offsets_to_parent_indices(offsets)[first_indices]
            )
            yield pa.record_batch(
                {"shingle": unique_shingles, "doc": docs, "holders": doc_counts}
            )
