"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hubwright.llm import duckdb_sql, queries, set_links
from hubwright.llm.minhash import MinHashConfig, build_shingle_sets, compute_signatures
from hubwright.llm.near_dedup import find_near_duplicates
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.samples import (
    find_connected_components,
    replace_random_words,
    split_lowercase_words,
    generate_text,
)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    shingle_sets = {
        doc_id: build_shingles(split_lowercase_words(text))
        for doc_id, text in sorted(texts.items())
    }
    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    )
    return [
        (n, len(shingle_sets[n]), min_id, min_id == n)
        for n, min_id in find_connected_components(shingle_sets, edges).items()
    ]


def test_clusters_match_sql(spark, sample_dir):
    actual_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(actual_df, sample_dir, duckdb_sql.NEAR_DUPLICATES)


def test_handles_edge_case_rows_and_threshold_boundary(corpus, odd_rows, odd_texts):
    words = generate_text(5, 104).split()
    extra_docs = {
        20: words,
        21: words[:79],
        22: words[26:],
        23: [*odd_texts[7].split(), "more"],
    }
    extra_docs = {
        doc_id: " ".join(doc_words) for doc_id, doc_words in extra_docs.items()
    }
    actual = collect_sorted_tuples(
        find_near_duplicates(corpus([*odd_rows, *extra_docs.items()]))
    )
    assert actual == brute_force_dedup(odd_texts | extra_docs)
    assert [row[0] for row in actual if not row[3]] == [2, 21, 23]
    assert find_near_duplicates(corpus([])).isEmpty()


@pytest.mark.parametrize(
    "similarity", [MinHashConfig(), MinHashConfig(bands=12, rows_per_band=1)]
)
@pytest.mark.usefixtures("as_if_large")
def test_finds_edges_between_non_hub_documents(corpus, monkeypatch, similarity):
    monkeypatch.setattr(set_links, "SHINGLES_PER_SIDE", 5000)
    passage = generate_text(1, 100)
    article = generate_text(2, 300)
    with_passage = [
        f"{passage} {generate_text(100 + n, 10 + n % 40)}" for n in range(150)
    ]
    extended_copies = [f"{text} and more" for text in with_passage[30:40]]
    noisy_copies = [replace_random_words(article, n, 3 + n % 6) for n in range(150)]
    chain = [" ".join(generate_text(3, 400).split()[10 * n :][:100]) for n in range(30)]
    texts = dict(
        enumerate(
            [*reversed(with_passage), *extended_copies, *reversed(noisy_copies), *chain]
            * 2
        )
    )
    assert collect_sorted_tuples(
        find_near_duplicates(corpus(texts.items()), similarity)
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("n_words", [12, 60, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(n_words):
    word_lists = (generate_text(seed, n_words).split() for seed in range(200))
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words, words[: n_words // 2])
    ]
    shingles, offsets = build_shingle_sets(pa.array(texts), 1)
    signatures = compute_signatures(shingles, np.diff(offsets), 200)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)
