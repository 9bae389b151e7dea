"""SentencePiece encoding and decoding, with byte offsets into the original text.

Text is normalised here so that the source offset of every byte is known. The `sentencepiece`
library only segments the normalised text, and piece boundaries are mapped back to source offsets.
Encoding and decoding are map-only: nothing is shuffled, and only the model file is broadcast.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hubwright.llm.arrays import to_list_array, lengths_to_offsets
from hubwright.llm.corpus import select_texts
from hubwright.llm.normalizer import Normalizer, iter_message_fields, disable_normalizer
from hubwright.llm.tasks import Columns, map_batches

# From the model protobuf: the pieces field number, two field numbers of a piece, two piece types.
PIECES_FIELD_NUMBER = 1
SPELLING, KIND = 1, 3
USER_DEFINED, BYTE = 4, 6


class SentencePieceModel:
    """A SentencePiece model, loaded from a file on the driver."""

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes()
        fields = iter_message_fields(self._model)
        pieces = [
            dict(iter_message_fields(value))
            for number, value in fields
            if number == PIECES_FIELD_NUMBER
        ]
        symbols = [
            piece[SPELLING] for piece in pieces if piece.get(KIND) == USER_DEFINED
        ]
        self._normalizer = Normalizer.of_model(self._model, symbols)
        self._widths = np.array(
            [1 if piece.get(KIND) == BYTE else len(piece[SPELLING]) for piece in pieces]
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their starting byte offsets in `text`, plus the end offset."""
        normalized, source_offsets = self._normalizer.normalize(text)
        ids = self._splitter.encode_as_numpy(normalized)
        piece_lengths = self._widths[ids]
        if self._splitter.unk_id() in ids:
            piece_lengths = list(map(len, self._splitter.encode_as_pieces(normalized)))
        return ids, source_offsets[lengths_to_offsets(piece_lengths)].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids)

    @cached_property
    def _splitter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=disable_normalizer(self._model))

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def encode_pieces(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode each text without BOS or EOS tokens and return (doc_id, ids, offsets).

    Piece i covers bytes [offsets[i], offsets[i + 1]) of the original UTF-8. If one character
    produces several pieces, the last gets its span and the others get an empty span.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null and
    empty texts produce no ids, and long texts are not truncated. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        ids, offsets = zip(*map(broadcast_model.value.encode, texts))
        return {
            "doc_id": batch["doc_id"],
            "ids": _to_list_array(ids),
            "offsets": _to_list_array(offsets),
        }

    schema = "doc_id BIGINT, ids ARRAY<INT>, offsets ARRAY<INT>"
    return map_batches(select_texts(documents), encode_batch, schema)


def decode_pieces(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each (doc_id, ids) row and return (doc_id, ids, text).

    A null list is treated as empty, and null ids are skipped. Out-of-range ids raise an error.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        decoded = [
            broadcast_model.value.decode(ids.values.drop_null().to_numpy())
            for ids in batch["ids"]
        ]
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": decoded}

    ids = F.coalesce("ids", F.array()).cast("array<int>")
    input_df = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return map_batches(
        input_df, decode_batch, "doc_id BIGINT, ids ARRAY<INT>, text STRING"
    )


def _to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )
