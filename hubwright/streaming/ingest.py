"""Ingest each landing file into Bronze exactly once, unmodified and with lineage columns.

A Parquet stream requires a fixed schema, but landing file schemas drift. The stream therefore only
lists new files, and each batch reads them with their actual schemas. Each batch is published as one
partition of the Bronze table, which makes replays idempotent. All batches in a run share an
ingestion timestamp, even across restarts, so the number of batches does not affect the vault.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hubwright.functions.clock import as_utc, utc_literal
from hubwright.functions.columns import quote_all
from hubwright.operators.grouping import union_all
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import BATCH_COLUMN, Schema, Table
from hubwright.sources.datasets import DATASETS, Dataset, find_dataset
from hubwright.sources.files import Folder, Journal
from hubwright.sources.landing import drop_date
from hubwright.sources.runs import IngestionRuns
from hubwright.sources.tables import create_local_dataframe
from hubwright.streaming.drift import conform, evolve_schema
from hubwright.streaming.runner import ALL_FILES_OPTIONS, run_until_caught_up

# Limits the file paths collected to the driver per batch. Remaining files go to the next batch.
FILES_PER_BATCH = 20_000
# Small landing files are coalesced, without a shuffle, into Bronze files of at least this size.
MIN_FILE_BYTES = 4 * 2**20

IGNORED_FILES_SUFFIX = "_ignored_files"

_LOG = logging.getLogger(__name__)
_LISTING_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
_SKIPPED_FILES = "skipped_files"
_SCHEMA_CONFLICTS = ("CANNOT_MERGE_SCHEMAS", "COLUMN_ALREADY_EXISTS")


def ingest_all(
    landing_root: str,
    checkpoint_root: str,
    bronze: Schema,
    include_existing: bool = True,
) -> list[Table]:
    """Ingest all datasets in parallel."""

    def ingest(dataset: Dataset) -> Table:
        return ingest_dataset(
            dataset.system,
            dataset.entity,
            landing_root,
            checkpoint_root,
            bronze,
            include_existing,
        )

    return map_in_parallel(bronze.spark, ingest, DATASETS.values())


def ingest_dataset(
    system: str,
    entity: str,
    landing_root: str,
    checkpoint_root: str,
    bronze: Schema,
    include_existing: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
    after_write: Callable[[int], None] | None = None,
) -> Table:
    """Append all of a dataset's new landing files to its Bronze table, then stop.

    If `include_existing` is false, files present at the first run are permanently skipped. This
    choice is persisted, and later runs ignore the flag. `after_write` is called with each batch ID
    after the batch is written and before it is committed to the checkpoint.

    Files without a `.parquet` extension are skipped and recorded in the table
    `<dataset>_ignored_files`. A corrupt Parquet file raises an error.
    """
    dataset = find_dataset(system, entity)
    spark = bronze.spark
    state_dir = Folder(spark, dataset.folder(checkpoint_root))
    ingestor = _DatasetIngestor(
        dataset,
        landing=Folder(spark, dataset.folder(landing_root)),
        state=state_dir,
        memory=Journal(spark, f"{state_dir.path}/schema"),
        table=bronze.table(dataset.name),
    )
    first_batch_id = ingestor.starting_point(include_existing)

    def write_batch(files_df: DataFrame, stream_batch_id: int) -> None:
        ingestor.store(files_df, first_batch_id + stream_batch_id)
        if after_write:
            after_write(first_batch_id + stream_batch_id)

    if ingestor.landing.exists():
        reader = spark.readStream.options(
            **ALL_FILES_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        run_until_caught_up(
            ingestor.list_files(reader), f"{state_dir.path}/checkpoint", write_batch
        )
    IngestionRuns(ingestor.table).finish()
    return ingestor.table


@dataclass
class _DatasetIngestor:
    """Loads one dataset from its landing directory into its Bronze table."""

    dataset: Dataset
    landing: Folder
    state: Folder
    memory: Journal
    table: Table

    def list_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List file paths and sizes. The `content` column is pruned, so no files are opened."""
        files_df = reader.load(
            _escape_globs(self.landing.path),
            format="binaryFile",
            schema=_LISTING_SCHEMA,
            recursiveFileLookup=True,
        )
        return files_df.select("path", "length")

    def starting_point(self, include_existing: bool) -> int:
        """Return the starting batch ID, persisting it and the files to skip on the first run.

        IDs continue from the table's last batch, so a new checkpoint cannot shadow old batches.
        """
        if not self.state.exists("start"):
            skip_existing = not include_existing and self.landing.exists()
            if skip_existing and not self.state.exists(_SKIPPED_FILES):
                with self.state.publishing(_SKIPPED_FILES) as staging_path:
                    self.list_files(self.table.spark.read).write.parquet(staging_path)
            self.state.write_text("start", str(self.table.next_batch()))
        return int(self.state.read_text("start"))

    def store(self, files_df: DataFrame, batch_id: int) -> None:
        spark = self.table.spark
        if self.state.exists(_SKIPPED_FILES):
            skipped_files_path = f"{self.state.path}/{_SKIPPED_FILES}"
            files_df = files_df.join(
                spark.read.schema(files_df.schema).parquet(skipped_files_path),
                "path",
                "left_anti",
            )
        file_sizes = self._parquet_files(dict(files_df.collect()), batch_id)
        if not file_sizes:
            return
        source_dfs = _read_by_schema(spark, sorted(map(_escape_globs, file_sizes)))
        lineage = _build_lineage_columns(
            self.dataset, IngestionRuns(self.table).begin(batch_id)
        )
        schema = self._remember(
            source_dfs, reserved=[*lineage, "_rescued_data", BATCH_COLUMN]
        )
        columns = [*schema.names, "_rescued_data", *lineage]

        def conform_to_bronze(df: DataFrame) -> DataFrame:
            conformed_columns = conform(
                df.schema, schema, lineage["_source_file"], self.dataset.amounts
            )
            bronze_df = df.withColumns(conformed_columns | lineage)
            return bronze_df.selectExpr(*quote_all(columns)).toDF(*columns)

        max_files = max(1, sum(file_sizes.values()) // MIN_FILE_BYTES)
        self.table.append_batch(
            union_all(map(conform_to_bronze, source_dfs)).coalesce(max_files), batch_id
        )

    def _parquet_files(
        self, file_sizes: dict[str, int], batch_id: int
    ) -> dict[str, int]:
        """Return a batch's Parquet files and record the rest in the ignored files table."""
        ignored_files = {
            path: file_sizes[path]
            for path in file_sizes
            if not path.lower().endswith(".parquet")
        }
        if ignored_files:
            ignored_table = self.table.schema.table(
                self.table.name + IGNORED_FILES_SUFFIX
            )
            ignored_df = create_local_dataframe(
                ignored_table.spark, ignored_files.items(), "path STRING, length BIGINT"
            )
            ignored_table.append_batch(ignored_df, batch_id)
            _LOG.warning(
                "%d files are not Parquet; see %s",
                len(ignored_files),
                ignored_table.quoted_name,
            )
        return {
            path: size for path, size in file_sizes.items() if path not in ignored_files
        }

    def _remember(
        self, dfs: Sequence[DataFrame], reserved: Sequence[str]
    ) -> StructType:
        """Evolve the stored schema with any new columns in `dfs` and return it."""
        stored_schema_json = self.memory.read()
        schema = (
            StructType.fromJson(stored_schema_json)
            if stored_schema_json
            else StructType()
        )
        if not stored_schema_json and self.table.exists():
            dfs = [self.table.read(), *dfs]
        for df in dfs:
            schema = evolve_schema(schema, df.schema, reserved)
        if schema.jsonValue() != stored_schema_json:
            self.memory.write(schema.jsonValue())
        return schema


def _build_lineage_columns(
    dataset: Dataset, ingested_at: datetime
) -> dict[str, Column]:
    return {
        "_source_file": F.col("_metadata.file_path"),
        "_source_file_name": F.col("_metadata.file_name"),
        "_source_file_size": F.col("_metadata.file_size"),
        "_source_file_modification_time": as_utc("_metadata.file_modification_time"),
        "_source_system": F.lit(dataset.system),
        "_source_entity": F.lit(dataset.entity),
        "_source_date": drop_date("_metadata.file_path"),
        "_ingested_at": utc_literal(ingested_at),
    }


def _read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read files into one DataFrame per schema, even if the schemas are interleaved in `paths`."""
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for schema, compatible_paths in _split_by_compatible_schema(spark, paths):
        groups.setdefault(schema.json(), (schema, []))[1].extend(compatible_paths)
    return [
        spark.read.schema(schema).parquet(*files) for schema, files in groups.values()
    ]


def _split_by_compatible_schema(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[tuple[StructType, Sequence[str]]]:
    """Split the paths into contiguous ranges with compatible schemas.

    Executors merge the Parquet footers. Types drift between drops and the paths are sorted, so
    bisecting a range that fails to merge finds the boundary in a few steps.
    """
    try:
        yield spark.read.option("mergeSchema", True).parquet(*paths).schema, paths
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or not any(code in str(error) for code in _SCHEMA_CONFLICTS):
            raise
        middle = len(paths) // 2
        yield from _split_by_compatible_schema(spark, paths[:middle])
        yield from _split_by_compatible_schema(spark, paths[middle:])


def _escape_globs(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
