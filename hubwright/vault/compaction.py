"""Compact the small files that incremental loads create in vault tables.

A table is rewritten only when it has more than twice its target file count, so the job can run
after every load. It requires exclusive write access and must not run concurrently with a load.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from hubwright.functions.columns import quote_all
from hubwright.operators.skew import estimate_input_bytes
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import Schema, Table
from hubwright.sources.tables import create_local_dataframe
from hubwright.vault.loader import get_identity_values_table
from hubwright.vault.model import OBJECTS_BY_NAME, SameAsLink, find_object
from hubwright.vault.same_as import EVIDENCE_KEY

FILE_BYTES = 256 * 2**20
FILE_COUNT_TOLERANCE = 2

REPORT_COLUMNS = "table_name STRING, files_before BIGINT, files_after BIGINT"


def compact_vault(
    vault: Schema, names: Sequence[str] | None = None, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the named objects (all by default) and report file counts for each existing table."""
    sort_keys = {}
    for vault_object in map(find_object, names or OBJECTS_BY_NAME):
        sort_keys[vault_object.name] = vault_object.key
        if isinstance(vault_object, SameAsLink):
            sort_keys[get_identity_values_table(vault_object, vault).name] = (
                EVIDENCE_KEY
            )
    tables = [table for table in map(vault.table, sort_keys) if table.exists()]

    def compact_table(table: Table) -> tuple[str, int, int]:
        return table.name, *compact(table, sort_keys[table.name], file_bytes)

    return create_local_dataframe(
        vault.spark, map_in_parallel(vault.spark, compact_table, tables), REPORT_COLUMNS
    )


def compact(
    table: Table, sort_key: Sequence[str], file_bytes: int = FILE_BYTES
) -> tuple[int, int]:
    """Rewrite a table into fewer files and return the file counts before and after.

    Bucketed tables get one file per bucket. Other tables are range-partitioned into files of about
    `file_bytes`. Files are sorted by `sort_key` so that lookups can skip most row groups. The old
    files stay in place until the new ones are complete, and are then moved to a backup directory.
    """
    # Read the Parquet files directly: Spark skips repartitioning a table it knows is bucketed.
    df = table.spark.read.schema(table.read().schema).parquet(table.folder.path)
    bucket_count, bucket_columns = table.bucketing()
    file_count = len(df.inputFiles())
    target_file_count = bucket_count or ceil(estimate_input_bytes(df) / file_bytes)
    if file_count <= FILE_COUNT_TOLERANCE * target_file_count:
        return file_count, file_count
    if bucket_count:
        repartitioned_df = df.repartition(bucket_count, *quote_all(bucket_columns))
    else:
        repartitioned_df = df.repartitionByRange(
            target_file_count, *quote_all(sort_key)
        )
    table.replace_files(repartitioned_df.sortWithinPartitions(*quote_all(sort_key)))
    return file_count, len(table.read().inputFiles())
