"""Test language model scores against reference implementations that use exact counts."""

from collections import Counter
from math import log10, sqrt
from zlib import crc32

import numpy as np
import pytest

from hubwright.llm import count_filter, queries, word_counts
from hubwright.llm.arrays import mix64
from hubwright.llm.count_filter import CountFilter
from hubwright.llm.ngram_model import score_documents, train_model
from hubwright.llm.word_counts import score_with_add_one_smoothing
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.samples import split_lowercase_words, generate_text

END, START = object(), object()


def tokens(text: str | None) -> list:
    return [*split_lowercase_words(text), END]


def add_one(texts: dict, train_texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    rows = []
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(log10((count + 1) / denominator) for count in token_counts)
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(score, rel=1e-9),
            )
        )
    return rows


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_text(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(word_counts, "FREQUENT_TOKENS", 1000)
    texts = {
        row["doc_id"]: row["text"] for row in run_sql(sample_dir, "FROM documents")
    }
    train_texts = [
        text for doc_id, text in texts.items() if crc32(b"%d" % doc_id) % 7 != 2
    ]
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert actual == add_one(texts, train_texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert (
        len(beats_baseline) == len(texts) - len(train_texts)
        and np.mean(beats_baseline) > 0.8
    )


def test_scores_approximate_exact_trigram_model(corpus):
    def extract_ngrams(text: str) -> list[list[tuple]]:
        sequence = [START, *tokens(text)]
        ends = range(1, len(sequence) + 1)
        return [
            [tuple(sequence[end - n : end]) for n in (1, 2, 3) if n <= end]
            for end in ends
        ]

    def compute_exact_score(text: str) -> float:
        log_prob = 0
        for unigram, *higher_order in extract_ngrams(text)[1:]:
            prob = (counts[unigram] + 1) / (
                model.tokens.total + model.tokens.distinct + 1
            )
            for ngram in higher_order:
                prior_weight = 2 * sqrt(max(counts[ngram[:-1]], 1))
                prob = (counts[ngram] + prior_weight * prob) / (
                    counts[ngram[:-1]] + prior_weight
                )
            log_prob += log10(prob)
        return log_prob

    texts = [generate_text(seed, 400, vocabulary=10 + seed) for seed in range(60)]
    counts = Counter(
        ngram
        for text in texts[:40]
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    model = train_model(corpus(enumerate(texts[:40])), order=3)
    scores = collect_sorted_tuples(
        score_documents(corpus(enumerate(texts)), model, novelty=2), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(compute_exact_score, texts)), rel=0.04
    )


def test_count_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    def hash_keys(batch):
        return mix64(batch["id"].to_numpy().astype(np.uint64))

    def attach_counts(batch, lookup_counts):
        return {"id": batch["id"], "count": lookup_counts(hash_keys(batch))}

    monkeypatch.setattr(count_filter, "KEYS_PER_SHARD", 500)
    ids_df = spark.range(1, 2000).selectExpr("explode(array_repeat(id, int(id))) AS id")
    sketch = CountFilter.build(ids_df, hash_keys, max_keys=2000)
    estimates_df = sketch.map_batches(
        spark.range(1, 50_000), hash_keys, attach_counts, "id BIGINT, count DOUBLE"
    )
    counts = np.array([count for _, count in collect_sorted_tuples(estimates_df)])
    ratios = counts[:1999] / np.arange(1, 2000)
    assert ratios.min() > 0.8 and np.mean(ratios > 1.26) < 0.01
    assert np.mean(counts[1999:] > 0) < 0.01


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(corpus, monkeypatch):
    monkeypatch.setattr(count_filter, "KEYS_PER_SHARD", 3)
    documents = corpus(
        (seed, generate_text(seed, 10 * seed, vocabulary=30)) for seed in range(30)
    )
    model = train_model(documents.filter("doc_id < 20"))
    broadcast_scores_df = score_documents(documents, model)
    monkeypatch.setattr(count_filter, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(score_documents(documents, model), broadcast_scores_df)


def test_edge_case_rows_are_deduplicated_by_id(corpus, odd_rows, odd_texts):
    documents = corpus(odd_rows)
    model = train_model(documents)
    assert collect_sorted_tuples(
        score_with_add_one_smoothing(documents, model.tokens)
    ) == add_one(odd_texts, odd_texts.values())
    scores = dict(
        collect_sorted_tuples(score_documents(documents, model), "doc_id", "score")
    )
    assert list(scores) == list(odd_texts) and all(
        -np.inf < score < 0 for score in scores.values()
    )
    assert scores[-3] == scores[-2] == scores[-1]
    assert score_documents(corpus([]), model).isEmpty()


def test_model_trained_on_empty_corpus_scores_zero(corpus):
    model = train_model(corpus([]))
    documents = corpus([(1, "a b")])
    assert collect_sorted_tuples(score_documents(documents, model)) == [(1, 0.0, 1.0)]
    assert collect_sorted_tuples(
        score_with_add_one_smoothing(documents, model.tokens)
    ) == [(1, 3, 0, 0.0)]
