"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of bins open. A document goes into the best-fit bin; if none
has space, the fullest is emitted. Tokens are shuffled only for the few bins that are still
underfilled at the end of a partition, which are merged in a second pass.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.corpus import select_texts
from hubwright.llm.tasks import Batches, Columns, map_groups, map_partitions
from hubwright.llm.token_ids import ID_TYPE, TextEncoder
from hubwright.sources.scratch import materialize

ID_BYTES = ID_TYPE.itemsize
PARTITIONS_PER_MERGE = 8
SEQUENCES_PER_BATCH = 256

SEQUENCE_COLUMNS = """
    sequence_id BIGINT, n_tokens BIGINT, ids BINARY, pieces ARRAY<STRUCT<
        doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, offset BIGINT>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A document is split if it is longer than `capacity`, or if a bin would otherwise be emitted
    with more than `max_padding` unused positions.
    """

    capacity: int = 2048
    open_windows: int = 128
    max_padding: int = 8
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Cannot pack with {self}")


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack each document's token ids, followed by the end token, into sequences.

    Returns (sequence_id, n_tokens, ids, pieces). `ids` holds little-endian unsigned 32-bit
    integers, padded to capacity unless `n_tokens` is a power of two. `pieces` records each
    document span and its offset in the sequence. At most one sequence per
    `PARTITIONS_PER_MERGE` input partitions has more than `max_padding` unused positions.

    Every row is packed, including duplicates and rows with a null `doc_id`. Null and empty texts
    produce only the end token, and long texts span several sequences. Ties between bins go to the
    one that reached that fill level first. Other columns are ignored. Empty input produces empty
    output.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        pieces = _encode_documents(batches, broadcast_encoder.value, config.end_id)
        return _build_sequence_batches(
            pack_best_fit(pieces, config), 2 * TaskContext.get().partitionId(), config
        )

    def merge_underfilled(group: tuple[int], batches: Batches) -> Iterator[Columns]:
        pieces = (piece for batch in batches for piece in _unpack_sequences(batch))
        bins = pack_best_fit(pieces, replace(config, open_windows=1))
        return _build_sequence_batches(bins, 2 * group[0] + 1, config)

    packed = map_partitions(select_texts(documents), pack_partition, SEQUENCE_COLUMNS)
    packed = materialize(packed, "windows")
    is_filled = F.col("n_tokens") >= config.capacity - config.max_padding
    group = F.floor(F.shiftright("sequence_id", 33) / PARTITIONS_PER_MERGE)
    underfilled = packed.filter(~is_filled).withColumn("group", group)
    merged = map_groups(
        underfilled,
        ["group"],
        merge_underfilled,
        SEQUENCE_COLUMNS,
        order=["sequence_id"],
    )
    return packed.filter(is_filled).unionByName(merged)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `ids`."""
    ids = F.substring("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", ids
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class PackingBin:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_best_fit(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[PackingBin]:
    """Pack documents by best fit, yielding each bin as it closes, then any remaining open bins."""
    by_free_space = attrgetter("room")
    open_bins: list[PackingBin] = []
    for document in documents:
        for start in range(0, document.length, config.capacity):
            piece = document.part(start, start + config.capacity)
            at_bin_limit = len(open_bins) == config.open_windows
            if at_bin_limit and open_bins[-1].room < piece.length < config.capacity:
                fullest = open_bins.pop(0)
                if (free_space := fullest.room) > config.max_padding:
                    fullest.add(piece.part(0, free_space))
                    piece = piece.part(free_space, piece.length)
                yield fullest
            index = bisect_left(open_bins, piece.length, key=by_free_space)
            best_bin = (
                open_bins.pop(index)
                if index < len(open_bins)
                else PackingBin(config.capacity)
            )
            best_bin.add(piece)
            if best_bin.room:
                insort(open_bins, best_bin, key=by_free_space)
            else:
                yield best_bin
    yield from open_bins


def _encode_documents(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end_token)


def _unpack_sequences(sequences: pa.RecordBatch) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        for piece in sequence["pieces"]:
            byte_offset = piece["offset"] * ID_BYTES
            ids = sequence["ids"][
                byte_offset : byte_offset + piece["length"] * ID_BYTES
            ]
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)


def _build_sequence_batches(
    bins: Iterable[PackingBin], id_prefix: int, config: PackingConfig
) -> Iterator[Columns]:
    """Yield batches for one task's bins. `id_prefix` is the upper 32 bits of each sequence id."""
    for batch in batched(enumerate(bins, id_prefix << 32), SEQUENCES_PER_BATCH):
        yield {
            "sequence_id": [sequence_id for sequence_id, _ in batch],
            "n_tokens": [config.capacity - packed_bin.room for _, packed_bin in batch],
            "ids": [_build_padded_ids(packed_bin, config) for _, packed_bin in batch],
            "pieces": [_get_piece_placements(packed_bin) for _, packed_bin in batch],
        }


def _build_padded_ids(packed_bin: PackingBin, config: PackingConfig) -> bytes:
    ids = b"".join(piece.ids for piece in packed_bin.pieces)
    padding = (
        0 if (config.capacity - packed_bin.room).bit_count() == 1 else packed_bin.room
    )
    return ids + config.pad_id.to_bytes(ID_BYTES, "little") * padding


def _get_piece_placements(packed_bin: PackingBin) -> list[tuple]:
    offsets = accumulate((piece.length for piece in packed_bin.pieces), initial=0)
    return [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(packed_bin.pieces, offsets)
    ]
