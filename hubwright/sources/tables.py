"""Helpers for Parquet tables that share a directory and for small metadata DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hubwright.session import map_in_parallel

Tables = Mapping[str, DataFrame]

# Hex keys dominate storage. Zstandard halves their size; Spark's default codec doesn't shrink them.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables in parallel and return them keyed by name."""
    names = list(dict.fromkeys(names))
    dfs = map_in_parallel(spark, lambda name: read_table(spark, data_dir, name), names)
    return dict(zip(names, dfs))


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with `PARQUET_OPTIONS`."""
    return df.write.options(**PARQUET_OPTIONS)


def get_spark_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def find_new_fields(
    existing_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return the incoming fields missing from the existing schema, matched case-insensitively."""
    existing_names = {name.lower() for name in existing_schema.names}
    return [
        field
        for field in incoming_schema.toNullable()
        if field.name.lower() not in existing_names
    ]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers in the plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
