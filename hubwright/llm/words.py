"""Tokenize and hash batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hubwright.llm.arrays import lengths_to_offsets, mix64

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[non_empty],
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters only."""
        return cls.of(pc.ascii_lower(texts))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def followed_by(self, marker: str) -> "Words":
        """Return a copy with the `marker` token appended to each text."""
        return self._with_marker(marker, self.offsets[1:])

    def preceded_by(self, marker: str) -> "Words":
        return self._with_marker(marker, self.offsets[:-1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_words(self.vocabulary)[self.codes]

    def _with_marker(self, marker: str, positions: np.ndarray) -> "Words":
        return Words(
            pa.concat_arrays(
                [self.vocabulary, pa.array([marker], self.vocabulary.type)]
            ),
            np.insert(self.codes, positions, len(self.vocabulary)),
            self.offsets + np.arange(len(self.offsets)),
        )


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The result is order-dependent."""
    first, *rest = hash_arrays
    combined = first.copy()
    for hashes in rest:
        combined *= GOLDEN_RATIO_64
        combined += hashes
    return mix64(combined)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of `ngram_size` words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    return combine_hashes(
        hashes[shift : shift + num_ngrams] for shift in range(ngram_size)
    )
