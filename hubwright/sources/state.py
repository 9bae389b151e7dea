"""Persist the source systems' full state as versioned Parquet, separate from the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubwright.session import map_in_parallel
from hubwright.sources.files import Folder
from hubwright.sources.tables import Tables, get_compressed_writer, find_new_fields

_ADDED_SUFFIX = ".added"


class VersionedState:
    """Versioned tables stored under `<root>/<number>-<label>/`.

    Each version commits all of its tables atomically and is immutable, so an interrupted run
    leaves the previous state readable. Append-only tables store just the rows added in each
    version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def labels(self) -> list[str]:
        """Return the version labels, oldest first."""
        return [version.split("-", 1)[1] for version in self._root.names()]

    def commit(
        self, label: str, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Commit a new version, unless one with this label already exists.

        Appended columns are matched to the stored schema by name and cast to its types.
        """
        if label in self.labels():
            return
        versions = self._root.names()
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 0
        outputs = dict(replace or {})
        for name, df in (append or {}).items():
            outputs[name + _ADDED_SUFFIX] = self._in_saved_columns(name, df)
        with self._root.publishing(f"{next_version:08d}-{label}") as staging_path:
            map_in_parallel(
                self.spark,
                lambda name: get_compressed_writer(outputs[name]).parquet(
                    f"{staging_path}/{name}"
                ),
                outputs,
            )

    def read(self, name: str) -> DataFrame:
        """Read a table's current state. A column is null in rows that were written without it."""
        paths = self._paths(name)
        if not paths:
            raise FileNotFoundError(
                f"No state for {name} is saved under {self._root.path}"
            )
        return self.spark.read.schema(self.read_added(name).schema).parquet(*paths)

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return dict(zip(names, map_in_parallel(self.spark, self.read, names)))

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows written by the latest version that includes this table."""
        return self.spark.read.parquet(self._paths(name)[-1])

    def has(self, name: str) -> bool:
        return bool(self._paths(name))

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """List a table's full snapshot paths, except the latest `keep`. These are no longer read."""
        if keep < 1:
            raise ValueError("The newest copy is the current state")
        snapshot_paths = [f"{version}/{name}" for version in self._root.names()]
        return [
            f"{self._root.path}/{path}"
            for path in snapshot_paths
            if self._root.exists(path)
        ][:-keep]

    def _paths(self, name: str) -> list[str]:
        """Return the paths of the latest full snapshot and subsequent appends, oldest first."""
        relative_paths = []
        for version in reversed(self._root.names()):
            if self._root.exists(f"{version}/{name}{_ADDED_SUFFIX}"):
                relative_paths.append(f"{version}/{name}{_ADDED_SUFFIX}")
            if self._root.exists(f"{version}/{name}"):
                relative_paths.append(f"{version}/{name}")
                break
        return [f"{self._root.path}/{path}" for path in reversed(relative_paths)]

    def _in_saved_columns(self, name: str, df: DataFrame) -> DataFrame:
        """Align `df` to the stored schema plus new columns, so reads never need schema merging."""
        if not self._paths(name):
            return df
        stored_schema = self.read_added(name).schema
        return df.to(
            StructType([*stored_schema, *find_new_fields(stored_schema, df.schema)])
        )
