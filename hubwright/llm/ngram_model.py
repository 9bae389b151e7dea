"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Each order is interpolated with the next lower order:

    P(w | h) = (count(h w) + backoff_weight(h) * P(w | h[1:])) / (count(h) + backoff_weight(h))

This is Witten-Bell smoothing, with the number of distinct words after h estimated by Heaps' law
as `novelty * sqrt(count(h))`. It only requires counts, so the filter stores the entire model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hubwright.llm.arrays import concat_ranges
from hubwright.llm.corpus import select_texts_with_unique_ids
from hubwright.llm.count_filter import CountFilter, CountLookup
from hubwright.llm.tasks import Columns
from hubwright.llm.word_counts import TokenCounts, count_tokens, tokenize_texts
from hubwright.llm.words import hash_ngrams

# Context for a text's first word. It cannot collide with a real word and is never predicted.
START_TOKEN = "\t"


@dataclass(frozen=True)
class NgramModel:
    order: int
    tokens: TokenCounts
    ngrams: CountFilter


def train_model(documents: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams of up to `order` tokens in all documents, without pruning.

    Nulls, empty texts and duplicate ids are handled as in `score_documents`.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    token_counts = count_tokens(documents)
    ngram_counts = CountFilter.build(
        select_texts_with_unique_ids(documents),
        lambda batch: _Ngrams(batch, order).keys,
        max_keys=token_counts.distinct + (order - 1) * token_counts.total + 1,
    )
    return NgramModel(order, token_counts, ngram_counts)


def score_documents(
    documents: DataFrame, model: NgramModel, novelty: float = 20.0
) -> DataFrame:
    """Return (doc_id, score, perplexity) for each document. The score is the log10 probability.

    Null and empty texts are scored as just the end token, and long texts are scored in full. A
    model trained on an empty corpus has only the unknown token, so every score is 0. Rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    order = model.order
    unigram_mass = model.tokens.total + model.tokens.distinct + 1

    def score_batch(batch: pa.RecordBatch, lookup_counts: CountLookup) -> Columns:
        ngrams = _Ngrams(batch, order)
        counts, *higher_order_counts = ngrams.by_order(lookup_counts(ngrams.keys))
        probs = np.minimum((counts + 1) / unigram_mass, 1)
        for n, raw_counts in enumerate(higher_order_counts, 2):
            context_counts = np.roll(counts, 1) * (ngrams.place >= n - 1)
            # Cap each n-gram's count at its prefix and suffix counts to fix most false positives.
            counts = np.minimum(raw_counts, np.minimum(context_counts, counts))
            backoff_weight = novelty * np.sqrt(np.maximum(context_counts, 1))
            probs = (counts + backoff_weight * probs) / (
                context_counts + backoff_weight
            )
        scores = np.add.reduceat(
            np.log10(probs) * (ngrams.place > 0), ngrams.offsets[:-1]
        )
        perplexity = 10 ** (-scores / (np.diff(ngrams.offsets) - 1))
        return {"doc_id": batch["doc_id"], "score": scores, "perplexity": perplexity}

    return model.ngrams.map_batches(
        select_texts_with_unique_ids(documents),
        lambda batch: _Ngrams(batch, order).keys,
        score_batch,
        "doc_id BIGINT, score DOUBLE, perplexity DOUBLE",
    )


class _Ngrams:
    """N-grams of every order ending at each token of a batch, never crossing text boundaries."""

    def __init__(self, batch: pa.RecordBatch, order: int):
        tokens = tokenize_texts(batch["text"]).preceded_by(START_TOKEN)
        hashes = tokens.hashes()
        self.offsets = tokens.offsets
        self.place = concat_ranges(np.zeros_like(tokens.lengths), tokens.lengths)
        self._fits = self.place >= np.arange(order)[:, None]
        self.keys = np.concatenate(
            [
                hash_ngrams(hashes, n)[in_bounds[n - 1 :]]
                for n, in_bounds in enumerate(self._fits, 1)
            ]
        )

    def by_order(self, counts: np.ndarray) -> np.ndarray:
        """Arrange the counts of `keys` in a matrix with a row per order and a column per token."""
        matrix = np.zeros(self._fits.shape)
        matrix[self._fits] = counts
        return matrix
