"""Test SentencePiece token IDs, spans and decoding against the reference library."""

from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hubwright.llm import queries
from hubwright.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from hubwright.llm.token_ids import get_vocabulary_path
from tests.comparing import (
    assert_same_records,
    run_sql,
    collect_records,
    collect_sorted_tuples,
)

# Characters that normalization replaces, removes, maps to spaces or composes with adjacent ones.
FRAGMENTS = [*" \t\n\x00\x01aeAｶﾞ̣́¨​　▁ﷺﬁ①각\U0001d518", "<ﬁ>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
    "".join
)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, with the length as a four-byte varint."""
    length_bytes = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_bytes, len(payload) >> 21]) + payload


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(
    scope="module",
    params=[(None, 1, 0), (None, 1, 1), ("nmt_nfkc", 1, 1), ("nfkc_cf", 0, 0)],
)
def variant(request, model_file, tmp_path_factory):
    """Load the model with a different character map, whitespace rules and a user-defined symbol."""
    rule_name, dummy_prefix, trim_spaces = request.param
    charsmap = (
        (files("sentencepiece") / f"package_data/{rule_name}.bin").read_bytes()
        if rule_name
        else b""
    )
    normalizer = field(
        3, field(2, charsmap) + bytes([3 << 3, dummy_prefix, 4 << 3, trim_spaces])
    )
    symbol = field(1, field(1, "<ﬁ>".encode()) + bytes([3 << 3, 4]))
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(Path(model_file).read_bytes() + symbol + normalizer)
    return SentencePieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
def test_ids_and_spans_match_reference(variant, text):
    model, reference = variant
    ids, offsets = model.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets.tolist(), offsets[1:].tolist())) == expected["offsets"]


def test_round_trip_matches_reference_for_all_documents(spark, sample_dir, model_file):
    def compute_digests(document: dict) -> dict:
        ids = reference.encode(document["text"])
        return {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(reference.decode(ids).encode()).hexdigest(),
        }

    reference = SentencePieceProcessor(model_file=model_file)
    actual = collect_records(queries.sentence_piece_round_trip(spark, sample_dir))
    assert_same_records(
        actual, list(map(compute_digests, run_sql(sample_dir, "FROM documents")))
    )


def test_edge_case_rows_are_encoded_without_filtering(corpus, odd_rows, model_file):
    model = SentencePieceModel(model_file)
    reference = SentencePieceProcessor(model_file=model_file)
    actual_df = encode_pieces(corpus(odd_rows), model).selectExpr(
        "doc_id", "ids", "element_at(offsets, -1) AS size"
    )
    expected = [
        {
            "doc_id": doc_id,
            "ids": reference.encode(text or ""),
            "size": len((text or "").encode()),
        }
        for doc_id, text in odd_rows
    ]
    assert_same_records(collect_records(actual_df), expected)
    assert decode_pieces(encode_pieces(corpus([]), model), model).isEmpty()


def test_null_ids_decode_to_empty_string(frame, model_file):
    ids = SentencePieceProcessor(model_file=model_file).encode("so be it")
    encoded_df = frame(
        "doc_id INT, ids ARRAY<BIGINT>, text INT", (1, None, 0), (2, [None, *ids], 0)
    )
    decoded_df = decode_pieces(encoded_df, SentencePieceModel(model_file))
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, "so be it"),
    ]
