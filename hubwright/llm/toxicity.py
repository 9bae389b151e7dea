"""Score texts for toxicity with a weighted lexicon, and train that lexicon from labels."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.arrays import parent_indices
from hubwright.llm.corpus import (
    MAX_BROADCAST_IDS,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    select_texts,
    exclude_keys,
)
from hubwright.llm.lexicon import (
    ENGLISH_LEXICON,
    STEM_WILDCARD,
    Lexicon,
    canonicalize_term,
    normalize_words,
    length_factor,
)
from hubwright.llm.tasks import Columns, map_batches
from hubwright.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

STEM_LENGTHS = range(4, 9)
MAX_TERM_LENGTH = 40

# Minimum count and fraction of toxic examples among those that contain a candidate term.
MIN_TOXIC_EXAMPLES = 2
MIN_TOXIC_SHARE = 0.5

# Pseudo-count that shrinks each weight towards its seed value, or towards zero for new terms.
PRIOR_HITS = 0.3
EM_ITERATIONS = 300
MIN_WEIGHT = 0.01


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON
) -> DataFrame:
    """Score each text from 0 to 1 and return (doc_id, score, terms) with the matched terms.

    The score depends only on the text. Returns one row per input row, including duplicates and
    rows with a null `doc_id`. Null and empty texts get the background score, and long texts are not
    truncated. Other columns are ignored. Nothing is shuffled, and only the lexicon is broadcast.
    """
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score_text(text: str) -> tuple[float, list[str]]:
        words = normalize_words(text)
        hits = broadcast_lexicon.value.hits(words)
        return broadcast_lexicon.value.score(hits, len(words)), sorted(hits)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores, terms = zip(*map(score_text, batch["text"].to_pylist()))
        return {"doc_id": batch["doc_id"], "score": scores, "terms": terms}

    schema = "doc_id BIGINT, score DOUBLE, terms ARRAY<STRING>"
    return map_batches(select_texts(documents), score_batch, schema)


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Apply `deduplicate_by_id` and keep rows scoring below the threshold, with all columns."""
    documents = deduplicate_by_id(documents)
    toxic_documents = score_toxicity(documents, lexicon).filter(
        F.col("score") >= threshold
    )
    return exclude_keys(
        documents, materialize(toxic_documents.select("doc_id"), "toxic")
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend the seed lexicon and fit its weights to the labels (doc_id, toxic).

    Up to `max_examples` labelled documents are sampled by id hash. Spark counts their words and
    stems and selects the `max_terms` most predictive. The weights are then fitted jointly, so a
    word that only co-occurs with toxic terms gets no weight.

    Null labels and labels for unknown documents are ignored. A document with multiple labels is
    toxic if any of them is. With no examples, the result scores the same as the seed lexicon.
    """
    if not 0 <= max_examples <= MAX_BROADCAST_IDS:
        raise ValueError(f"max_examples must lie between 0 and {MAX_BROADCAST_IDS}")
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_texts_with_unique_ids(documents).join(
        F.broadcast(materialize(sampled_labels, "labels")), "doc_id"
    )
    prior = dict.fromkeys(_select_predictive_terms(examples, max_terms), 0.0)
    prior |= {
        canonicalize_term(term): weight for term, weight in seed_lexicon.weights.items()
    }
    candidate_lexicon = replace(seed_lexicon, weights=prior)
    return _fit_lexicon_weights(
        candidate_lexicon, _build_term_features(examples, candidate_lexicon)
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> list[str]:
    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        doc_counts = Counter()
        toxic_doc_counts = Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            terms = _extract_terms(text)
            doc_counts.update(terms)
            toxic_doc_counts.update(terms if is_toxic else ())
        return {
            "term": list(doc_counts),
            "holders": list(doc_counts.values()),
            "toxic": [toxic_doc_counts.get(term, 0) for term in doc_counts],
        }

    partial_counts = map_batches(
        examples, count_doc_frequencies, "term STRING, holders INT, toxic INT"
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("holders")
    ranked_terms = (
        partial_counts.groupBy("term")
        .agg(F.sum(doc_count).alias("holders"), F.sum(toxic_count).alias("toxic"))
        .filter(
            (toxic_count >= MIN_TOXIC_EXAMPLES)
            & (toxic_count >= MIN_TOXIC_SHARE * doc_count)
        )
        .orderBy((toxic_count * toxic_count / doc_count).desc(), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _extract_terms(text: str) -> set[str]:
    words = {
        word for word in set(normalize_words(text)) if len(word) <= MAX_TERM_LENGTH
    }
    stems = {
        word[:size] for size in STEM_LENGTHS for word in words if len(word) >= size
    }
    return words.union(stem + STEM_WILDCARD for stem in stems)


def _build_term_features(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's term ids and length-normalised counts, grouping identical rows."""
    term_to_id = {term: term_id for term_id, term in enumerate(lexicon.weights)}
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)

    def featurize_text(text: str) -> tuple[list[int], list[float]]:
        words = normalize_words(text)
        hits = broadcast_lexicon.value.hits(words)
        factor = length_factor(len(words))
        return [term_to_id[term] for term in hits], [
            count * factor for count in hits.values()
        ]

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        term_ids, term_freqs = zip(*map(featurize_text, batch["text"].to_pylist()))
        return {"toxic": batch["toxic"], "terms": term_ids, "amounts": term_freqs}

    schema = "toxic BOOLEAN, terms ARRAY<INT>, amounts ARRAY<DOUBLE>"
    features = map_batches(examples, featurize_batch, schema)
    return features.groupBy(features.columns).count().toArrow()


def _fit_lexicon_weights(lexicon: Lexicon, features: pa.Table) -> Lexicon:
    """Fit term weights by expectation-maximisation.

    Each iteration attributes toxic examples to their matched terms, then updates the weights.
    """
    is_toxic = features["toxic"].to_numpy()
    example_counts = features["count"].to_numpy()
    term_lists, freq_lists = (
        features[name].combine_chunks() for name in ("terms", "amounts")
    )
    term_ids = term_lists.flatten().to_numpy()
    term_freqs = freq_lists.flatten().to_numpy()
    example_ids = parent_indices(term_lists.value_lengths().to_numpy())
    prior = np.array(list(lexicon.weights.values()), float)
    exposure = (
        np.bincount(term_ids, term_freqs * example_counts[example_ids], len(prior))
        + PRIOR_HITS
    )
    weights = prior + MIN_WEIGHT
    background = MIN_WEIGHT
    for _ in range(EM_ITERATIONS):
        contributions = weights[term_ids] * term_freqs
        toxic_prob = -np.expm1(
            -background - np.bincount(example_ids, contributions, len(is_toxic))
        )
        posterior_scale = (
            is_toxic * example_counts / np.maximum(toxic_prob, np.finfo(float).eps)
        )
        expected_counts = np.bincount(
            term_ids, contributions * posterior_scale[example_ids], len(prior)
        )
        weights = (expected_counts + PRIOR_HITS * prior) / exposure
        background = (background * posterior_scale.sum() + lexicon.background) / (
            example_counts.sum() + 1
        )
    fitted_weights = zip(lexicon.weights, weights.round(6).tolist())
    retained_weights = {
        term: weight for term, weight in fitted_weights if weight >= MIN_WEIGHT
    }
    return replace(
        lexicon, weights=retained_weights, background=round(float(background), 6)
    )
