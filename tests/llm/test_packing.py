"""Test sequence packing by unpacking the output and comparing it with the tokenizer's IDs."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hubwright.llm import queries, token_ids
from hubwright.llm.packing import PackingConfig, Piece, pack_best_fit, pack_documents
from hubwright.llm.token_ids import TextEncoder, WordEncoder, get_vocabulary_path
from tests.comparing import run_sql, collect_records

TEXT_STRATEGY = st.text(st.characters(codec="utf-8")) | st.text("  \n'.,saÉßЯΣİ1")


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(get_vocabulary_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_packed_exactly_once(spark, sample_dir, ids_of):
    pieces = collect_records(queries.packed_pieces(spark, sample_dir))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append((piece["offset"], piece["length"]))

    for document in run_sql(sample_dir, "FROM documents"):
        ids = np.array([*ids_of(document["text"]), 1], "<u4")
        pos = 0
        for piece in by_document.pop(document["doc_id"]):
            assert (piece["start"], piece["doc_tokens"]) == (pos, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[pos : (pos := pos + piece["length"])]
            )
        assert pos == len(ids)
    assert not by_document
    sizes = []
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, size = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        sizes.append(size)
    assert 2040 <= sorted(sizes)[1] and max(sizes) == 2048


def test_edge_case_rows_are_packed_without_filtering(corpus, odd_rows, encoder, ids_of):
    documents = [(doc_id, [*ids_of(text), 1]) for doc_id, text in odd_rows]
    expected = {(doc_id, len(ids)): ids for doc_id, ids in documents}
    row_counts = Counter((doc_id, len(ids)) for doc_id, ids in documents)
    remaining = {key: np.full(key[1], count) for key, count in row_counts.items()}
    for row in collect_records(
        pack_documents(corpus(odd_rows), encoder, PackingConfig(pad_id=7))
    ):
        ids, size = np.frombuffer(row["ids"], "<u4").tolist(), row["n_tokens"]
        assert ids[size:] == ([] if size.bit_count() == 1 else [7] * (2048 - size))
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, row["pieces"]
        ):
            doc_slice = slice(start, start + length)
            assert (
                ids[offset : offset + length] == expected[doc_id, doc_tokens][doc_slice]
            )
            remaining[doc_id, doc_tokens][doc_slice] -= 1
    assert not any(counts.any() for counts in remaining.values())


def test_merges_underfilled_sequences_across_partitions(corpus, encoder):
    (sequence,) = pack_documents(corpus(enumerate([""] * 16)), encoder).collect()
    assert sequence.ids == np.ones(16, "<u4").tobytes()
    assert pack_documents(corpus([]), encoder).isEmpty()


def make_documents(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def test_selects_best_fit_window_and_evicts_fullest():
    config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    windows = pack_best_fit(make_documents([5, 7, 2, 6, 4]), config)
    lengths = [[piece.length for piece in window.pieces] for window in windows]
    assert lengths == [[7, 2], [6, 4], [5]]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 5))
def test_only_open_windows_may_be_underfilled(lengths, open_windows, max_padding):
    windows = list(
        pack_best_fit(
            make_documents(lengths), PackingConfig(32, open_windows, max_padding)
        )
    )
    assert sum(32 - window.room for window in windows) == sum(lengths)
    assert all(window.room >= 0 for window in windows)
    assert all(window.room <= max_padding for window in windows[:-open_windows])


@settings(deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 10)
    for seed in range(5):
        text = " ".join(
            random.Random(seed).choices([f"word{n}" for n in range(30)], k=40)
        )
        assert np.frombuffer(
            *encoder.encode(pa.array([text])), "<u4"
        ).tolist() == ids_of(text)


def test_whitespace_sensitive_tokenizer_requires_text_encoder():
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="White space matters"):
        WordEncoder(vocab_path)
    actual = np.frombuffer(*TextEncoder(vocab_path).encode(pa.array(["a  b"])), "<u4")
    assert actual.tolist() == Tokenizer.from_file(vocab_path).encode("a  b").ids
