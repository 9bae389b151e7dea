"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F

from hubwright.llm import duckdb_sql, exact_dedup, queries
from hubwright.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    chunk_content,
    find_exact_duplicates,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.llm.samples import replace_random_words, generate_text


def test_duplicate_groups_match_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, duckdb_sql.EXACT_DUPLICATES)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(corpus):
    texts = ["a b", "a\t\nb", "a b ", "ab", "A b", "a b"]
    result_df = find_exact_duplicates(corpus(enumerate(texts)))
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 1, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_edge_case_rows_are_counted_once_per_id(corpus, odd_rows, odd_texts):
    result_df = find_exact_duplicates(corpus(odd_rows))
    blank_group = {-3: (-1, 3), -2: (-1, 3), -1: (-1, 3)}
    expected = [(doc_id, *blank_group.get(doc_id, (doc_id, 1))) for doc_id in odd_texts]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "keep_id", "group_size") == expected
    )
    assert find_exact_duplicates(corpus([])).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_resolves_fingerprint_collisions_by_content(corpus):
    text = generate_text(1, 2000)
    documents_df = corpus(
        enumerate(
            [
                *(replace_random_words(text, n % 20, 1) for n in range(50)),
                *"abcdabc",
                None,
            ]
        )
    )
    result_df = find_exact_duplicates(documents_df, fingerprint_bits=1)
    assert_same_rows(result_df, find_exact_duplicates(documents_df))


def test_chunking_is_lossless_and_stable_under_insertion(frame):
    content = "".join(
        chr(0x4E00 + int(word[1:])) for word in generate_text(2, 20_000, 5000).split()
    )
    df = frame(
        "n INT, text STRING", (0, content), (1, "x" + content), (2, "a" * 20_000)
    )
    chunked_rows = collect_sorted_tuples(
        df.select("n", chunk_content(F.col("text").cast("binary")))
    )
    original_chunks, shifted_chunks, uniform_chunks = (
        chunks for _, chunks in chunked_rows
    )
    assert "".join(original_chunks).encode("latin-1") == content.encode()
    assert (
        len(original_chunks) > 40
        and len(set(original_chunks) - set(shifted_chunks)) <= 2
    )
    assert max(map(len, uniform_chunks)) == MAX_CHUNK_BYTES


def test_verifies_only_documents_with_matching_fingerprints(corpus, monkeypatch):
    verified_ids = []

    def among_spy(documents_df, keys_df):
        verified_ids.extend(collect_sorted_tuples(keys_df))
        return documents_df.join(keys_df, "doc_id", "left_semi")

    monkeypatch.setattr(exact_dedup, "among", among_spy)
    text = generate_text(1, 2000)
    find_exact_duplicates(
        corpus(enumerate([text, f"{text} more", f" {text}", generate_text(2, 2000)]))
    )
    assert verified_ids == [(0,), (2,)]


@pytest.mark.usefixtures("small_groups_are_hot")
def test_salting_does_not_split_duplicate_groups(corpus):
    documents_df = corpus(
        (n, generate_text(n, 20) if n % 3 else "the same") for n in range(300)
    )
    expected = [(n, n, 1) if n % 3 else (n, 0, 100) for n in range(300)]
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(documents_df), "doc_id", "keep_id", "group_size"
        )
        == expected
    )
