"""Run NumPy and Arrow code in Spark tasks, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubwright.sources.files import Folder
from hubwright.sources.scratch import create_working_folder

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 * 2**20

# Spark's Arrow batches overshoot this limit by one row, so leave headroom below 2 * BATCH_BYTES.
ARROW_BATCH_BYTES = BATCH_BYTES * 15 // 8
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

LIBRARY_ARCHIVE = "hubwright-tasks.zip"

_ship_library_lock = Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Stream each partition through `func`, which yields columns matching the `ddl` schema.

    Input batches are never empty and exceed `BATCH_BYTES` only if they contain a single row.
    Spark's own buffers get a similar limit unless the session sets `ARROW_BATCH_BYTES_SETTING`.
    """
    spark = df.sparkSession
    ship_library(spark)
    spark.conf.set(
        ARROW_BATCH_BYTES_SETTING,
        spark.conf.get(ARROW_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES)),
    )
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The Python worker is reused, and its next task may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Like `map_partitions`, but apply a stateless function to each batch."""
    return map_partitions(df, lambda batches: map(func, batches), ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Columns]],
    ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of each non-null key through `func(key, batches)`, sorted by `order`."""

    def get_group_key(chunk: pa.RecordBatch) -> tuple:
        return tuple(chunk[name][0].as_py() for name in keys)

    def process_groups(batches: Batches) -> Iterator[Columns]:
        chunks = (
            chunk for batch in batches for chunk in split_batch_by_keys(batch, keys)
        )
        for key, group in groupby(chunks, get_group_key):
            yield from func(key, group)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(sorted_df, process_groups, ddl)


def split_batch_by_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> Batches:
    """Split a batch wherever a key column changes value. Keys must be non-null."""
    changes = [
        np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1])) for name in keys
    ]
    boundaries = [0, *np.flatnonzero(np.any(changes, axis=0)) + 1, batch.num_rows]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_library_lock:
        if any(path.endswith(LIBRARY_ARCHIVE) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("hubwright"), "hubwright"):
                archive.writestr(name, source)
        folder = Folder(spark, create_working_folder(spark, "library"))
        folder.write_bytes(LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{LIBRARY_ARCHIVE}")


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
