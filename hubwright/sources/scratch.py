"""Scratch space on shared cluster storage, where data survives executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hubwright.session import map_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.files import Folder
from hubwright.sources.tables import get_compressed_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), required except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/hubwright-{app_id}/{label}-{uuid4().hex}"


def create_working_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    return _WorkingFolder(spark, label).path


def new_scratch_schema(spark: SparkSession, label: str) -> Schema:
    """Return an empty, uniquely named schema for a job with no explicit target."""
    return Schema(spark, f"{label}_{uuid4().hex}", new_scratch_path(spark, label))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, keeps nondeterministic values stable across task retries, and gives
    Spark accurate size statistics for join planning. The files last until the application exits.
    """
    spark = df.sparkSession
    path = f"{create_working_folder(spark, label)}/rows"
    get_compressed_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Sequence[DataFrame], label: str) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return map_in_parallel(dfs[0].sparkSession, lambda df: materialize(df, label), dfs)


class _WorkingFolder(Folder):
    """A uniquely named directory, created on construction and deleted on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))
        self.create()
        self._fs.deleteOnExit(self._resolve(""))
