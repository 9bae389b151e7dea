"""Shingle sets and MinHash signatures for a batch of texts.

Signatures use one permutation hashing (Li, Owen and Zhang, NIPS 2012): each shingle is hashed once
and assigned to a bin, and each bin keeps its minimum hash. Empty bins are filled by optimal
densification (Shrivastava, ICML 2017): each copies the first non-empty bin in its own random
probe sequence.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hubwright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from hubwright.llm.words import Words, combine_hashes, hash_ngrams

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. `percent` is the minimum Jaccard similarity of word shingle sets.

    With the default bands, the probability that a pair shares no bucket is 1 in 50,000 at exactly
    75% similarity, and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows_per_band: int = 5

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("Shingles and bands cannot be empty")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    def reached(self, overlap, size, other_size):
        """Check whether the Jaccard threshold is met. Accepts numbers, arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (hashes, offsets) with each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    words = Words.lower_cased(texts)
    padding = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.lengths + padding
    counts = np.maximum(lengths - size + 1, 0)
    shingles = hash_ngrams(hashes, size)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a signature row of `bins` hashes for each set. All sets must be non-empty."""
    min_hashes = np.full(len(sizes) * bins, EMPTY_BIN)
    bin_indices = ((shingles >> 32) * bins >> 32).astype(np.int64)
    np.minimum.at(min_hashes, parent_indices(sizes) * bins + bin_indices, shingles)
    min_hashes = min_hashes.reshape(-1, bins)
    dense = min_hashes.copy()
    rows, columns = np.nonzero(min_hashes == EMPTY_BIN)
    for probe_bins in _build_densification_probes(bins):
        if not len(rows):
            break
        dense[rows, columns] = probed_hashes = min_hashes[rows, probe_bins[columns]]
        rows = rows[probed_hashes == EMPTY_BIN]
        columns = columns[probed_hashes == EMPTY_BIN]
    return dense


def compute_band_buckets(
    shingles: np.ndarray, sizes: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return one row per set with its LSH bucket in each band. Bands do not share buckets."""
    bands, rows = config.bands, config.rows_per_band
    banded = compute_signatures(shingles, sizes, bands * rows).reshape(-1, bands, rows)
    band_ids = np.broadcast_to(np.arange(bands, dtype=np.uint64), banded.shape[:2])
    return combine_hashes([band_ids, *np.moveaxis(banded, 2, 0)]).view(np.int64)


def intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        second.take(second.searchsorted(first), mode="clip") == first
    )


@cache
def _build_densification_probes(bins: int) -> np.ndarray:
    """Build the probe table. Row n holds the index that each bin probes on its n-th attempt."""
    sort_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return np.argsort(sort_keys, axis=0)
