"""Encode texts as token ids using a Hugging Face `tokenizers` vocabulary file."""

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hubwright.llm.arrays import to_list_array, lengths_to_offsets
from hubwright.llm.words import Words, hash_words

ID_TYPE = np.dtype("<u4")

# The word cache uses about 50 MB per Python worker.
REMEMBERED_WORDS = 800_000
HASH_SLOTS = 2**22
TEXTS_PER_CALL = 256

# Common Latin or Cyrillic letters with an optional trailing period or comma: one or two pre-tokens.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[.,]?$"


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts without adding special tokens. The file is read on the driver."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batched(texts, TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """A faster, caching encoder for tokenizers that split on whitespace and discard it.

    For these tokenizers, a text's ids are the concatenation of its words' ids, so a worker only
    needs to tokenize words that are missing from its cache.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._known = _build_word_table(pa.array([""]), [b""])
        probe = " Words, apart\tand  together\n"
        encoded_text, *encoded_words = TextEncoder(tokenizer_file).encode(
            pa.array([probe, *probe.split()])
        )
        if encoded_text != b"".join(encoded_words):
            raise ValueError(
                f"White space matters to {tokenizer_file}; use a TextEncoder"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        cache_rows = self._rows_of(words.vocabulary.cast(pa.string()))
        ids_per_word = self._known["ids"].take(cache_rows[words.codes])
        boundaries = ids_per_word.offsets.to_numpy()[words.offsets[1:-1]]
        return [
            ids.tobytes()
            for ids in np.split(ids_per_word.values.to_numpy(), boundaries)
        ]

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache row, encoding and caching any misses.

        Words are looked up by hash, then compared by value to detect collisions.
        """
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = self._known[: REMEMBERED_WORDS // 2]
            self._row_by_slot[self._row_by_slot >= len(self._known)] = 0
        slots = hash_words(words) % HASH_SLOTS
        cache_rows = self._row_by_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known["word"].take(cache_rows), words)
        )
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), PLAIN_WORD))
        other_misses = misses[~is_plain]
        plain_misses = misses[is_plain]
        encoded = self._encode_each(np.asarray(words.take(other_misses)))
        for batch in batched(np.asarray(words.take(plain_misses)), TEXTS_PER_CALL):
            encoded += self._encode_together(batch)
        misses = np.concatenate([other_misses, plain_misses])
        cache_rows[misses] = self._row_by_slot[slots[misses]] = len(
            self._known
        ) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, _build_word_table(words.take(misses), encoded)]
        )
        return cache_rows

    def _encode_together(self, plain_words: Sequence[str]) -> list[bytes]:
        """Encode plain words as one text with `_BareModel`, then split the ids at word boundaries."""
        if not self._bare_model.agrees:
            return self._encode_each(plain_words)
        ids = np.array(
            self._bare_model.encode(" ".join(plain_words)), ID_TYPE
        ).tobytes()
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        cumulative_words = np.cumsum([1 + (word[-1] in ".,") for word in plain_words])
        if len(word_ends) != cumulative_words[-1]:
            return self._encode_each(plain_words)
        boundaries = (word_ends[cumulative_words - 1] * ID_TYPE.itemsize).tolist()
        return [ids[start:end] for start, end in pairwise([0, *boundaries])]

    @cached_property
    def _bare_model(self) -> "_BareModel":
        return _BareModel(self._tokenizer)

    @cached_property
    def _row_by_slot(self) -> np.ndarray:
        return np.zeros(HASH_SLOTS, np.int32)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """A boolean mask, indexed by token id, of tokens with the end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            mask[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return mask


class _BareModel:
    """A tokenizer's model without its original normalizer and pre-tokenizer.

    For plain words, those steps only map characters and split off trailing punctuation, so a
    translation table can replace them. `agrees` records whether the result matches the full
    tokenizer for every character allowed in a plain word.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> str:
            if tokenizer.normalizer:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer:
                text = "".join(
                    part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
                )
            return text

        letters = list(filter(re.compile(PLAIN_WORD).match, map(chr, range(2**11))))
        self._spellings = {ord(letter): preprocess(letter) for letter in letters}
        self._spellings |= {ord(punct): " " + preprocess(punct) for punct in ".,"}
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = WhitespaceSplit()
        probe = f"{''.join(letters)}, {' '.join(letters)}."
        self.agrees = (
            self.encode(probe) == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, plain_words: str) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [plain_words.translate(self._spellings)]
        )
        return encoding.ids


def _build_word_table(words: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(encoded), ID_TYPE)
    offsets = lengths_to_offsets(list(map(len, encoded))) // ID_TYPE.itemsize
    return pa.record_batch({"word": words, "ids": to_list_array(ids, offsets)})
