"""Read WARC archives in parallel byte ranges by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
emits every candidate offset with the offset it points to. Only candidates reachable from offset 0
are real records, and pointer jumping finds those in a logarithmic number of joins.
"""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.llm.tasks import Batches, Columns, map_partitions
from hubwright.llm.warc_records import Record, open_range
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

RANGE_BYTES = 8 * 2**20
RANGES_PER_TASK = 16
RECORDS_PER_BATCH = 128

# WARC header fields that are extracted into top-level columns.
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `.warc` and `.warc.gz` files in a directory as (path, size)."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(directory)
    return files.select("path", F.col("length").alias("size"))


def read_warc(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read archives (path, size) into one row per record. Files may far exceed a task's memory.

    Returns (path, offset, fields, payload) and the `FIELD_COLUMNS`. `fields` maps every lowercased
    header name to its value. Files are opened through Arrow's file systems.

    Raises a ValueError naming the corrupt file if a record chain does not end exactly at EOF.
    Duplicate file entries are read once. Empty files and rows with a null path or size are skipped,
    and other columns are ignored.
    """
    files = archives.select("path", "size").dropna().filter("size > 0").distinct()
    total_size, max_size = files.agg(
        *(F.zeroifnull(fn("size")) for fn in (F.sum, F.max))
    ).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(total_size // (range_bytes * RANGES_PER_TASK), parallelism)
    start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    ranges = files.select("path", start.alias("start")).repartition(num_partitions)

    def find_candidates(batches: Batches) -> Iterator[Columns]:
        for path, start in _iter_ranges(batches):
            exits = _find_exit_offsets(path, start, start + range_bytes)
            yield {
                "path": [path] * len(exits),
                "start": list(exits),
                "next": list(exits.values()),
            }

    def read_ranges(batches: Batches) -> Iterator[Columns]:
        for path, start in _iter_ranges(batches):
            records = _read_records(
                path, start, start - start % range_bytes + range_bytes
            )
            for chunk in batched(records, RECORDS_PER_BATCH):
                yield {
                    "path": [path] * len(chunk),
                    "offset": [offset for offset, _ in chunk],
                    "fields": [record.fields for _, record in chunk],
                    "payload": [record.payload for _, record in chunk],
                }

    pointers = map_partitions(
        ranges, find_candidates, "path STRING, start BIGINT, next BIGINT"
    )
    pointers = materialize(pointers, "record-candidates")
    entry_offsets = _find_reachable_offsets(
        files, pointers, max_hops=max_size // range_bytes + 1
    )
    if invalid := entry_offsets.join(pointers, ["path", "start"], "left_anti").first():
        raise ValueError(
            f"{invalid.path} has no whole record at offset {invalid.start}"
        )
    schema = "path STRING, offset BIGINT, fields MAP<STRING, STRING>, payload BINARY"
    records = map_partitions(
        entry_offsets.repartition(num_partitions), read_ranges, schema
    )
    return records.withColumns(
        {name: F.col("fields")[key] for name, key in FIELD_COLUMNS.items()}
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct column with the response each revisit refers to, or null.

    The join carries every response column, so select only the required ones first. `records` is
    scanned several times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    resolved = lookup_join(records.filter(is_revisit), originals, ["refers_to"], "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _iter_ranges(batches: Batches) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(batch["path"].to_pylist(), batch["start"].to_pylist())


def _find_exit_offsets(path: str, start: int, end: int) -> dict[int, int]:
    """Map each candidate to the offset where its successor chain leaves the range or breaks."""
    with open_range(path, start, end) as archive:
        candidates = [
            (offset, archive.successor(offset)) for offset in archive.magic_offsets()
        ]
    exits = {}
    for offset, next_offset in reversed(candidates):
        if next_offset:
            exits[offset] = exits.get(next_offset, next_offset)
    return exits


def _find_reachable_offsets(
    files: DataFrame, pointers: DataFrame, max_hops: int
) -> DataFrame:
    """Return (path, start) for the offsets before EOF that are reachable from offset 0.

    Each iteration follows the pointers from all offsets reached so far, then doubles the jump
    distance. Candidates with no incoming pointer are pruned first, leaving about one per range.
    """
    node_keys = ["path", "start"]
    reached = files.select("path", F.lit(0).cast("long").alias("start"))
    pointers = pointers.join(
        reached.union(pointers.select("path", "next")), node_keys, "left_semi"
    )
    for step in range(max_hops.bit_length()):
        if step:
            next_hops = pointers.toDF("path", "next", "beyond")
            pointers = pointers.join(next_hops, ["path", "next"]).select(
                *node_keys, "beyond"
            )
        pointers = materialize(pointers.toDF(*node_keys, "next"), "pointers")
        newly_reached = pointers.join(reached, node_keys).select("path", "next")
        reached = materialize(reached.union(newly_reached), "reached")
    return reached.join(files, "path").filter("start < size").select(*node_keys)


def _read_records(path: str, start: int, end: int) -> Iterator[tuple[int, Record]]:
    with open_range(path, start, end) as archive:
        offset = start
        while offset < min(end, archive.size):
            record, next_offset = archive.record(offset)
            yield offset, record
            offset = next_offset
