"""A log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007), built and queried with Spark.

Each key's count is quantised to a level on a logarithmic scale, and the key is inserted once per
level up to that one. A lookup probes successive levels until the first miss. Counts are
occasionally slightly overestimated, but there are no false negatives.

Keys are 64-bit hashes. The upper 32 bits select a shard and the lower 32 bits are inserted into
it, so each shard is built by one task from a bounded number of keys and sized to fit them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.arrays import pack_lists, run_offsets, mix64, unpack_lists
from hubwright.llm.tasks import Batches, Columns, map_batches, map_groups
from hubwright.sources.scratch import materialize

# Each level's minimum count, and its estimated count (the midpoint of its range).
LEVEL_FLOORS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
LEVEL_COUNTS = np.concatenate([[0], (LEVEL_FLOORS[:-1] + LEVEL_FLOORS[1:] - 1) / 2])

# One false positive in about 270 probes.
BITS_PER_ENTRY = 12
HASHES_PER_ENTRY = 6
HASHES_WHILE_CLIMBING = 2

KEYS_PER_SHARD = 2**21
KEYS_PER_PROBE = 2**16
MAX_BROADCAST_BYTES = 128 * 2**20

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]
BatchProcessor = Callable[[pa.RecordBatch, CountLookup], Columns]


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter of approximate counts, with one (shard, bits) row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_bytes: int

    @classmethod
    def build(
        cls, rows: DataFrame, extract_keys: KeyExtractor, max_keys: int
    ) -> "CountFilter":
        """Build a filter from all batches. `max_keys` is an upper bound on distinct keys."""
        n_shards = max(ceil(max_keys / KEYS_PER_SHARD), 1)

        def count_keys(batch: pa.RecordBatch) -> Columns:
            keys, counts = np.unique(extract_keys(batch), return_counts=True)
            shards, offsets = _shard_runs(keys, n_shards)
            return {
                "shard": shards,
                "entries": pack_lists(keys.astype(np.uint32), offsets),
                "counts": pack_lists(counts.astype(np.uint32), offsets),
            }

        partial_counts = map_batches(
            rows, count_keys, "shard BIGINT, entries BINARY, counts BINARY"
        )
        shards = map_groups(
            partial_counts, ["shard"], _build_shard, "shard BIGINT, bits BINARY"
        )
        shards = materialize(
            shards.withColumn("n_bytes", F.length("bits")), "count-filter"
        )
        (n_bytes,) = shards.agg(F.zeroifnull(F.sum("n_bytes"))).first()
        return cls(shards.drop("n_bytes"), n_shards, n_bytes)

    def map_batches(
        self,
        rows: DataFrame,
        extract_keys: KeyExtractor,
        work: BatchProcessor,
        ddl: str,
    ) -> DataFrame:
        """Call `work(batch, lookup_counts)`, which may look up any key in `extract_keys(batch)`.

        Filters up to `MAX_BROADCAST_BYTES` are broadcast. Larger filters stay distributed and
        lookups are shuffled to their shards. Both strategies give the same results.
        """
        if self.n_bytes > MAX_BROADCAST_BYTES:
            return self._map_routed(rows, extract_keys, work, ddl)
        n_shards = self.n_shards
        broadcast_filter = rows.sparkSession.sparkContext.broadcast(self._collected())

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            bits, extents = broadcast_filter.value
            starts, sizes = extents[:, _assign_shards(keys, n_shards)]
            return _read_levels(bits, starts, sizes, keys.astype(np.uint32))

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            chunks = np.array_split(unique_keys, len(unique_keys) // KEYS_PER_PROBE + 1)
            return LEVEL_COUNTS[
                np.concatenate(list(map(lookup_levels, chunks)))[inverse]
            ]

        return map_batches(rows, lambda batch: work(batch, lookup_counts), ddl)

    def _collected(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shard bytes and each shard's offset and length in bits.

        Empty shards all point to the first byte, which is zero.
        """
        content = np.zeros(1 + self.n_bytes, np.uint8)
        start = 1
        extents = np.repeat(np.uint64([[0], [8]]), self.n_shards, axis=1)
        for shard, bits in self.shards.toLocalIterator():
            content[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
            extents[:, shard] = 8 * start, 8 * len(bits)
            start += len(bits)
        return content, extents

    def _map_routed(
        self,
        rows: DataFrame,
        extract_keys: KeyExtractor,
        work: BatchProcessor,
        ddl: str,
    ) -> DataFrame:
        n_shards = self.n_shards

        def build_requests(serialized: pa.RecordBatch) -> Columns:
            requests = []
            for batch_id, content in zip(
                serialized["batch"].to_pylist(), serialized["content"]
            ):
                keys = np.unique(extract_keys(_deserialize_batch(content)))
                shards, offsets = _shard_runs(keys, n_shards)
                entries = pack_lists(keys.astype(np.uint32), offsets)
                columns = [shards, np.full(len(shards), batch_id), entries]
                requests.append(pa.record_batch(columns, ["shard", "batch", "content"]))
            merged = pa.concat_batches(requests)
            return dict(zip(merged.schema.names, merged.columns))

        def process_batch(_: tuple, messages: Batches) -> Iterator[Columns]:
            contents = pa.concat_batches(messages)["content"]
            batch = _deserialize_batch(contents[0])
            requested_keys, (levels, _) = np.unique(extract_keys(batch)), unpack_lists(
                contents[1:], np.uint8
            )
            yield work(
                batch,
                lambda keys: LEVEL_COUNTS[
                    levels[np.searchsorted(requested_keys, keys)]
                ],
            )

        # Nulls sort first within each group, so a shard precedes its lookup requests and
        # a batch precedes its responses.
        message_schema = "shard BIGINT, batch BIGINT, content BINARY"
        serialized = map_batches(
            rows, lambda batch: {"content": [_serialize_batch(batch)]}, "content BINARY"
        )
        serialized = materialize(
            serialized.withColumn("batch", F.monotonically_increasing_id()), "batches"
        )
        shards = self.shards.withColumnRenamed("bits", "content")
        inbound = map_batches(serialized, build_requests, message_schema).unionByName(
            shards, allowMissingColumns=True
        )
        responses = map_groups(
            inbound, ["shard"], _probe_shard, message_schema, order=["batch"]
        )
        outbound = responses.unionByName(serialized, allowMissingColumns=True)
        return map_groups(outbound, ["batch"], process_batch, ddl, order=["shard"])


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * n_shards >> 32).astype(np.int64)


def _shard_runs(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shards = _assign_shards(sorted_keys, n_shards)
    offsets = run_offsets(shards)
    return shards[offsets[:-1]], offsets


def _build_shard(key: tuple[int], batches: Batches) -> Iterator[Columns]:
    entries = np.zeros(0, np.uint32)
    counts = np.zeros(0)
    for batch in batches:
        entries = np.concatenate(
            [entries, unpack_lists(batch["entries"], np.uint32)[0]]
        )
        counts = np.concatenate([counts, unpack_lists(batch["counts"], np.uint32)[0]])
        entries, inverse = np.unique(entries, return_inverse=True)
        counts = np.bincount(inverse, counts)
    levels = np.searchsorted(LEVEL_FLOORS, counts, side="right")
    bits = np.zeros(64 * ceil(levels.sum() * BITS_PER_ENTRY / 64), bool)
    for level in range(1, levels.max() + 1):
        hashes = _level_hashes(entries[levels >= level], level)
        for hash_index in range(HASHES_PER_ENTRY):
            bits[_bit_positions(hashes, hash_index, len(bits))] = True
    yield {"shard": key, "bits": [np.packbits(bits, bitorder="little").tobytes()]}


def _read_levels(
    content: bytes | np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    entries: np.ndarray,
) -> np.ndarray:
    """Return each entry's level. `starts` and `sizes` give its shard's offset and length in bits.

    Only the highest level needs a full probe, so scan upwards using a subset of the hashes, then
    backtrack until the remaining hashes also match.
    """
    bits = np.frombuffer(content, np.uint8)
    levels = np.zeros(len(entries), np.uint8)

    def probe_level(
        indices: np.ndarray, level: np.ndarray | int, hash_indices: range
    ) -> np.ndarray:
        hashes = _level_hashes(entries[indices], level)
        start = starts[indices]
        size = sizes[indices]
        found = np.ones(len(indices), np.uint8)
        for hash_index in hash_indices:
            positions = (start + _bit_positions(hashes, hash_index, size)).view(
                np.int64
            )
            found &= bits[positions >> 3] >> (positions.astype(np.uint8) & 7)
        return found.view(bool)

    active, level = np.arange(len(entries)), 0
    while len(active) and (level := level + 1) < len(LEVEL_COUNTS):
        active = active[probe_level(active, level, range(HASHES_WHILE_CLIMBING))]
        levels[active] = level
    unverified = np.arange(len(entries))
    remaining_hashes = range(HASHES_WHILE_CLIMBING, HASHES_PER_ENTRY)
    while len(unverified := unverified[levels[unverified] > 0]):
        unverified = unverified[
            ~probe_level(
                unverified, levels[unverified].astype(np.uint64), remaining_hashes
            )
        ]
        levels[unverified] -= 1
    return levels


def _level_hashes(entries: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return mix64(entries.astype(np.uint64) | level << 32)


def _bit_positions(
    hashes: np.ndarray, hash_index: int, size: np.ndarray | int
) -> np.ndarray:
    """Compute bit positions by double hashing: upper 32 bits + `hash_index` * lower 32 bits."""
    return (hashes * (hash_index << 32 | 1) >> 32) * size >> 32


def _probe_shard(_: tuple, batches: Batches) -> Iterator[Columns]:
    bits = bytes(1)
    for batch in batches:
        if batch["batch"].null_count:
            bits = batch["content"][0].as_py()
            batch = batch[1:]
        entries, offsets = unpack_lists(batch["content"], np.uint32)
        starts = np.zeros(len(entries), np.uint64)
        levels = _read_levels(bits, starts, starts + 8 * len(bits), entries)
        yield {
            "shard": batch["shard"],
            "batch": batch["batch"],
            "content": pack_lists(levels, offsets),
        }


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    return batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()


def _deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()
