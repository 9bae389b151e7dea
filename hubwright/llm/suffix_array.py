"""Per-task operations on a sparse suffix array.

A window is `min_words` consecutive words. Its minimiser is the start position of its anchor, the
n-gram of `anchor_words` words with the smallest hash. Identical windows have their minimiser at
the same offset, so indexing the suffixes at minimisers is enough to find every repeated window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubwright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    mix64,
    unpack_lists,
)
from hubwright.llm.tasks import Columns
from hubwright.llm.words import combine_hashes, hash_ngrams

SUFFIX_COLUMNS = "anchor BIGINT, after BINARY, before BINARY, doc_id BIGINT, place INT"
MATCH_COLUMNS = "doc_id BIGINT, first_word INT, end_word INT, open_window BIGINT"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeated passage detection.

    A repeat is `min_words` consecutive words that also occur in a document with a smaller id. With
    `within_documents`, earlier occurrences in the same document count too. `anchor_words` only
    trades off the number of suffixes against the number of false-positive anchor matches.
    """

    min_words: int = 50
    anchor_words: int = 16
    within_documents: bool = False

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


class Minimisers(NamedTuple):
    """Each minimiser's text index, batch position, anchor hash and left/right context lengths."""

    text: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_minimisers(
    hashes: np.ndarray, offsets: np.ndarray, config: RepeatConfig
) -> Minimisers:
    """Find the minimisers of all windows in a batch of texts, breaking ties by leftmost position."""
    anchors = hash_ngrams(hashes, config.anchor_words)
    rolling_min = (anchors >> 32 << 32) | np.arange(len(anchors), dtype=np.uint64)
    span = 1
    while step := min(span, config.reach + 1 - span):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - config.min_words + 1, 0)
    )
    min_positions = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_bounds = run_offsets(min_positions)
    positions = min_positions[run_bounds[:-1]]
    return Minimisers(
        text=np.searchsorted(offsets, positions, side="right") - 1,
        place=positions,
        anchor=anchors[positions].view(np.int64),
        left=positions - window_starts[run_bounds[:-1]],
        right=window_starts[run_bounds[1:] - 1] + config.reach - positions,
    )


def contexts(
    hashes: np.ndarray, minimisers: Minimisers, config: RepeatConfig
) -> Columns:
    """Return the words after and before each anchor as 32-bit hashes, nearest first."""
    codes = hashes.astype(np.uint32)
    after_indices = concat_ranges(
        minimisers.place + config.anchor_words, minimisers.right
    )
    before_indices = -concat_ranges(1 - minimisers.place, minimisers.left)
    return {
        "after": pack_lists(codes[after_indices], lengths_to_offsets(minimisers.right)),
        "before": pack_lists(
            codes[before_indices], lengths_to_offsets(minimisers.left)
        ),
    }


def extend_matches(block: pa.RecordBatch, config: RepeatConfig) -> Columns:
    """Compare adjacent suffixes in a block of the sorted array and extend their matches.

    Two suffixes share a window if they match on a total of `reach` words to the left and right of
    the anchor. Every left/right split is checked. A suffix whose windows occurred earlier produces
    one row with the word range that those windows cover.

    The block's first and last anchors may continue in other blocks. Their unmatched windows are
    also returned, each with a hash in `open_window`, to be resolved across blocks.
    """
    anchors, doc_ids, positions = (
        block[name].to_numpy() for name in ("anchor", "doc_id", "place")
    )
    before = _SortedSuffixes(block, "before", config.reach)
    after = _SortedSuffixes(block, "after", config.reach)
    corpus_order = np.lexsort((positions, doc_ids))
    is_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])
    max_left, max_right = np.full((2, block.num_rows), -1)
    unresolved_rows = []
    unresolved_lefts = []
    unresolved_hashes = []
    for left in range(config.reach + 1):
        right = config.reach - left
        rows = corpus_order[
            ((before.length >= left) & (after.length >= right))[corpus_order]
        ]
        window_keys = (
            before.classes(left)[rows] * (block.num_rows + 1)
            + after.classes(right)[rows]
        )
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        first_rows = rows[first_indices[inverse]]
        is_duplicate = (
            first_rows != rows
            if config.within_documents
            else doc_ids[first_rows] != doc_ids[rows]
        )
        max_left[rows[is_duplicate]] = left
        max_right[rows[is_duplicate]] = np.maximum(max_right[rows[is_duplicate]], right)

        rows = rows[~is_duplicate & is_boundary[rows]]
        hash_parts = (
            anchors[rows].view(np.uint64),
            before.hashes(rows, left),
            after.hashes(rows, right),
        )
        unresolved_rows.append(rows)
        unresolved_lefts.append(np.full(len(rows), left))
        unresolved_hashes.append(combine_hashes(hash_parts).view(np.int64))

    matched_rows = np.flatnonzero(max_left >= 0)
    unresolved_left_lengths = np.concatenate(unresolved_lefts)
    rows = np.concatenate([matched_rows, *unresolved_rows])
    left_lengths = np.concatenate([max_left[matched_rows], unresolved_left_lengths])
    right_lengths = np.concatenate(
        [max_right[matched_rows], config.reach - unresolved_left_lengths]
    )
    null_hashes = pa.nulls(len(matched_rows), pa.int64())
    return {
        "doc_id": doc_ids[rows],
        "first_word": positions[rows] - left_lengths,
        "end_word": positions[rows] + config.anchor_words + right_lengths,
        "open_window": pa.concat_arrays(
            [null_hashes, pa.array(np.concatenate(unresolved_hashes))]
        ),
    }


class _SortedSuffixes:
    """Suffixes sorted by left or right context, with their longest common prefix (LCP) array."""

    def __init__(self, block: pa.RecordBatch, column: str, max_length: int):
        codes, offsets = unpack_lists(block[column], np.uint32)
        self.length = np.diff(offsets)
        self._words = np.zeros((block.num_rows, max_length + 1), np.uint32)
        self._words[
            parent_indices(self.length),
            concat_ranges(np.zeros_like(self.length), self.length),
        ] = codes
        keys = [("anchor", "ascending"), (column, "ascending")]
        order = pc.sort_indices(block, sort_keys=keys).to_numpy()
        self._rank = np.argsort(order)
        anchors = block["anchor"].to_numpy()[order]
        words = self._words[order]
        lengths = self.length[order]
        in_bounds = (
            np.arange(max_length + 1) < np.minimum(lengths[1:], lengths[:-1])[:, None]
        )
        lcp = np.argmin((words[1:] == words[:-1]) & in_bounds, axis=1)
        self._common = np.concatenate(
            [[-1], np.where(anchors[1:] == anchors[:-1], lcp, -1)]
        )

    def classes(self, depth: int) -> np.ndarray:
        """Return each suffix's equivalence class id, based on its anchor and first `depth` words."""
        return np.cumsum(self._common < depth)[self._rank]

    def hashes(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Hash the first `depth` words of each suffix in `rows`."""
        position_bits = np.arange(1, depth + 1, dtype=np.uint64) << 32
        return mix64(self._words[rows, :depth] | position_bits).sum(
            axis=1, dtype=np.uint64
        )
