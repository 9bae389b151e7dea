"""Parquet tables in the Spark catalog and their write operations.

Assumes a single writer per table at a time. An interrupted write is recovered by retrying it.
"""

import json
from collections.abc import Iterable, Sequence
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hubwright.functions.columns import quote, quote_all
from hubwright.session import map_in_parallel
from hubwright.sources.files import Folder
from hubwright.sources.tables import (
    PARQUET_OPTIONS,
    get_compressed_writer,
    find_new_fields,
)

BATCH_COLUMN = "_batch_id"

# Hadoop's output committer stages completed task output here until the job commits.
_UNCOMMITTED_FOLDER = "_temporary"


class Schema:
    """A catalog schema, named `schema` or `catalog.schema`, created on the first write.

    `location` is its folder, by default the catalog's choice. When it is given, tables found
    there are registered again, so the jobs also work with a catalog that ends with the session.
    `buckets` makes new insert-only tables bucketed by their hash key, so that later loads and
    joins never shuffle the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        parts = name.split(".")
        if len(parts) > 2 or not all(parts):
            raise ValueError(f"Expected 'schema' or 'catalog.schema', got {name!r}")
        self.spark = spark
        self.name = name
        self.quoted_name = ".".join(quote_all(parts))
        self.location = str(location).rstrip("/") if location else None
        self.buckets = buckets

    @cached_property
    def folder(self) -> str:
        """The schema's folder. The first access creates the schema if it does not exist."""
        create_sql = f"CREATE SCHEMA IF NOT EXISTS {self.quoted_name}"
        if self.location:
            self.spark.sql(f"{create_sql} LOCATION :folder", {"folder": self.location})
            return self.location
        self.spark.sql(create_sql)
        return unquote(self.spark.catalog.getDatabase(self.quoted_name).locationUri)

    def table(self, name: str) -> "Table":
        return Table(self, name)

    def read(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(dict.fromkeys(names))
        dfs = map_in_parallel(self.spark, lambda name: self.table(name).read(), names)
        return dict(zip(names, dfs))


class Table:
    """A table created on first write. Later writes evolve its schema by adding new columns."""

    def __init__(self, schema: Schema, name: str):
        self.schema = schema
        self.spark = schema.spark
        self.name = name
        self.quoted_name = f"{schema.quoted_name}.{quote(name)}"

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, f"{self.schema.folder}/{self.name}")

    def exists(self) -> bool:
        is_registered = self.spark.catalog.tableExists(self.quoted_name)
        if is_registered or self.schema.location:
            Folder(self.spark, self.schema.location or self.schema.folder).recover(
                self.name
            )
        return is_registered or self._register_stored_files()

    def read(self) -> DataFrame:
        """Refresh and read the table, so rows written by other sessions are included."""
        if self.exists():
            self.spark.catalog.refreshTable(self.quoted_name)
        return self.spark.table(self.quoted_name)

    def append(self, df: DataFrame, bucket_column: str | None = None) -> None:
        """Append rows, matching columns by name."""
        layout_clause = ""
        if bucket_column and self.schema.buckets:
            layout_clause = f"CLUSTERED BY ({quote(bucket_column)}) INTO {self.schema.buckets} BUCKETS"
            df = df.repartition(self.schema.buckets, bucket_column)
        self._prepare_for(df, layout_clause).write.insertInto(self.quoted_name)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table, using a null-safe anti join."""

        def key_matches(name: str) -> Column:
            source, target = (
                F.col(f"{side}.{quote(name)}") for side in ("new", "stored")
            )
            return (
                source.eqNullSafe(target)
                if df.schema[name].nullable
                else source == target
            )

        if not self.exists():
            return df
        return df.alias("new").join(
            self.read().alias("stored"), [*map(key_matches, keys)], "left_anti"
        )

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Run an insert-only merge. `df` must be unique by `keys`; existing rows never change."""
        self.append(self.unseen(df, keys), bucket_column=keys[0])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite a derived table. Existing rows stay readable until the write completes."""
        aligned_df = self._prepare_for(df)
        with Folder(self.spark, self.schema.folder).publishing(
            self.name, replace=True
        ) as staging:
            get_compressed_writer(aligned_df).parquet(staging)
        self.spark.catalog.refreshTable(self.quoted_name)

    def replace_files(self, df: DataFrame) -> None:
        """Like `overwrite`, but preserves bucketing. `df` must match the table's columns."""
        staging_table = f"{self.schema.quoted_name}.rewritten_{uuid4().hex}"
        create_sql = (
            f"CREATE TABLE {staging_table} LIKE {self.quoted_name} LOCATION :folder"
        )
        with Folder(self.spark, self.schema.folder).publishing(
            self.name, replace=True
        ) as staging:
            self.spark.sql(create_sql, {"folder": staging})
            try:
                df.write.insertInto(staging_table)
            finally:
                # The staging table is external, so dropping it does not delete its files.
                self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.catalog.refreshTable(self.quoted_name)

    def bucketing(self) -> tuple[int, list[str]]:
        """Return the bucket count and bucket columns, or (0, []) if the table is not bucketed."""
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.quoted_name} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        return int(metadata.get("num_buckets", 0)), metadata.get("bucket_columns", [])

    def overwrite_partitions(
        self, df: DataFrame, column: str, keep_others: bool = True
    ) -> None:
        """Overwrite the partitions present in `df`. Remove the rest unless `keep_others` is set."""
        aligned_df = self._prepare_for(df, f"PARTITIONED BY ({quote(column)})")
        with self.folder.replacing_entries(keep_others) as staging:
            get_compressed_writer(aligned_df).partitionBy(column).parquet(staging)
        self.spark.sql(f"REPAIR TABLE {self.quoted_name} SYNC PARTITIONS")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch as its own partition. The write is atomic and idempotent."""
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        aligned_df = self._prepare_for(batch_df, f"PARTITIONED BY ({BATCH_COLUMN})")
        partition = f"{BATCH_COLUMN}={batch_id}"
        if not self.folder.exists(partition):
            with self.folder.publishing(partition) as staging:
                get_compressed_writer(aligned_df.drop(BATCH_COLUMN)).parquet(staging)
        self.spark.sql(
            f"ALTER TABLE {self.quoted_name} ADD IF NOT EXISTS PARTITION ({partition})"
        )

    def next_batch(self) -> int:
        """Return a batch id greater than any written so far."""
        return max(map(_parse_batch_number, self.folder.names()), default=-1) + 1

    def last_batch(self) -> int:
        """Return the latest batch id visible to readers, or -1 if there is none."""
        if not self.exists():
            return -1
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.quoted_name}").collect()
        return max((_parse_batch_number(name) for (name,) in partitions), default=-1)

    def _prepare_for(self, df: DataFrame, layout_clause: str = "") -> DataFrame:
        """Create the table or add missing columns, and return `df` aligned to its schema."""
        # Otherwise the next commit would also publish task output left by a killed application.
        self.folder.set_aside(_UNCOMMITTED_FOLDER)
        if not self.exists():
            self._create(
                f"({_fields_to_ddl(df.schema.fields)}) {_build_storage_clause()} {layout_clause}"
            )
            return df
        if new_fields := find_new_fields(
            self.spark.table(self.quoted_name).schema, df.schema
        ):
            self.spark.sql(
                f"ALTER TABLE {self.quoted_name} ADD COLUMNS ({_fields_to_ddl(new_fields)})"
            )
        return df.to(self.spark.table(self.quoted_name).schema)

    def _create(self, definition: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.quoted_name} {definition} LOCATION :folder",
            {"folder": self.folder.path},
        )

    def _register_stored_files(self) -> bool:
        location = self.schema.location
        if not location or not Folder(self.spark, location).exists(self.name):
            return False
        try:
            self._create(_build_storage_clause(mergeSchema="true"))
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        if any(
            column.isPartition
            for column in self.spark.catalog.listColumns(self.quoted_name)
        ):
            self.spark.catalog.recoverPartitions(self.quoted_name)
        return True


def _parse_batch_number(partition: str) -> int:
    return int(partition.removeprefix(f"{BATCH_COLUMN}="))


def _build_storage_clause(**options: str) -> str:
    pairs = (
        f"'{name}' '{value}'" for name, value in (PARQUET_OPTIONS | options).items()
    )
    return f"USING parquet OPTIONS ({', '.join(pairs)})"


def _fields_to_ddl(fields: list[StructField]) -> str:
    return StructType(fields).toNullable().toDDL()
