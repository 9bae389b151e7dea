"""Test passage deduplication against a brute-force index of every sliding window."""

import random
import time

import pytest

from hubwright.llm import queries
from hubwright.llm.passage_dedup import drop_repeated_passages, find_repeated_passages
from hubwright.llm.suffix_array import RepeatConfig
from tests.comparing import run_sql, collect_records, collect_sorted_tuples
from tests.llm.samples import generate_text, split_words


def find_repeated_word_positions(
    texts: dict[int, str], config: RepeatConfig
) -> dict[int, set[int]]:
    first_occurrences, repeated = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for start in range(len(words) - config.min_words + 1):
            window = " ".join(words[start : start + config.min_words])
            original = first_occurrences.setdefault(window, (doc_id, start))
            if (
                original[0] != doc_id
                or config.within_documents
                and original[1] != start
            ):
                repeated.setdefault(doc_id, set()).update(
                    range(start, start + config.min_words)
                )
    return repeated


def generate_overlapping_text(seed: int) -> str:
    """Generate a mix of overlapping source excerpts, single-word runs and seed-specific text."""
    rng, parts = random.Random(seed), []
    for _ in range(rng.randrange(5)):
        source = generate_text(rng.randrange(3), 150).split()
        parts += source[rng.randrange(60) : rng.randrange(60, 150)]
        parts += rng.choice(
            [["la"] * 70, generate_text(seed + 9, 20, 2).split(), [f"own{seed}"]]
        )
    return " ".join(parts)


@pytest.mark.parametrize(
    "repeats",
    [
        RepeatConfig(),
        RepeatConfig(within_documents=True),
        RepeatConfig(9, 2, True),
        RepeatConfig(12, 12),
    ],
)
@pytest.mark.parametrize("partitions", [1, 23])
@pytest.mark.usefixtures("as_if_large")
def test_repeated_passages_match_brute_force(corpus, configure, repeats, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    texts = {doc_id: generate_overlapping_text(doc_id) for doc_id in range(150)}
    actual = {}
    for doc_id, passages in find_repeated_passages(
        corpus(texts.items()), repeats
    ).collect():
        boundaries = [boundary for passage in passages for boundary in passage]
        assert boundaries == sorted(set(boundaries))
        actual[doc_id] = {pos for passage in passages for pos in range(*passage)}
    assert actual == find_repeated_word_positions(texts, repeats)


def test_removes_only_repeated_passages(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in run_sql(sample_dir, "FROM documents")
    }
    repeated = find_repeated_word_positions(texts, RepeatConfig())
    actual = collect_records(queries.repeated_passages(spark, sample_dir))
    assert repeated and sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        text, removed_positions = texts[row["doc_id"]], repeated.get(row["doc_id"], ())
        expected_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        assert (split_words(row["text"]), row["removed_words"]) == (
            expected_words,
            len(removed_positions),
        )
        assert removed_positions or row["text"] == text


def test_handles_edge_case_rows_and_minimum_passage_length(corpus, odd_rows, odd_texts):
    suffix = odd_texts[7].split()[-50:]
    extra_docs = {
        20: "é\n" + "\t".join(suffix) + "  ü",
        21: " ".join(["other", *suffix[1:]]),
        22: " ".join(suffix) + "\n",
    }
    documents = corpus([*odd_rows, *extra_docs.items()])
    deduped_df = drop_repeated_passages(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *odd_texts.items(),
        (20, "é\n  ü"),
        (21, extra_docs[21]),
    ]
    assert drop_repeated_passages(corpus([])).isEmpty()


@pytest.mark.parametrize("within_documents", [False, True])
@pytest.mark.usefixtures("small_groups_are_hot")
def test_detects_single_word_runs_split_across_tasks(corpus, within_documents):
    config = RepeatConfig(within_documents=within_documents)
    texts = {
        doc_id: f"{generate_text(doc_id, 60)} {'la ' * 900}end{doc_id}"
        for doc_id in range(3)
    }
    actual = {
        doc_id: {pos for passage in passages for pos in range(*passage)}
        for doc_id, passages in find_repeated_passages(
            corpus(texts.items()), config
        ).collect()
    }
    assert actual == find_repeated_word_positions(texts, config)


def test_long_text_is_not_retokenized_per_passage(corpus):
    passage = generate_text(1, 55)
    unique_words = [f"own{n}" for n in range(3000)]
    documents = corpus(
        [(1, passage), (2, " ".join(f"{passage} {word}" for word in unique_words))]
    )
    start_time = time.monotonic()
    deduped_texts = dict(
        collect_sorted_tuples(drop_repeated_passages(documents), "doc_id", "text")
    )
    assert (deduped_texts[1], split_words(deduped_texts[2])) == (passage, unique_words)
    # Tokenizing once takes under a second; tokenizing once per passage takes minutes.
    assert time.monotonic() - start_time < 90
