"""Read the latest row per key from an append-only table without scanning its full history."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote_all
from hubwright.sources.catalog import Table
from hubwright.sources.files import Journal
from hubwright.sources.tables import get_compressed_writer


class Snapshot:
    """An auxiliary table holding the latest row per key from a set of source table files.

    A manifest lists the files it covers, and reads union it with the table's remaining files.
    Results therefore stay correct regardless of which job wrote to the table or where it failed.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        order: str,
        value_columns: Sequence[str] | None = None,
    ):
        self._table = table
        self._key = key
        self._order = order
        self._values = value_columns
        self._root = f"{table.schema.folder}/_snapshots/{table.name}"
        self._journal = Journal(table.spark, f"{self._root}/journal")

    def recent_rows(self) -> DataFrame:
        """Return the snapshot plus all rows appended since it was taken."""
        return self._recent(self._files())

    def rows_needed_from(self, cutoff: Column) -> DataFrame:
        """Return at least each key's rows from a constant `cutoff` on and its last row before."""
        manifest = self._last_fold(self._files())
        if (
            manifest
            and not self._folded(manifest)
            .filter(F.col(self._order) >= cutoff)
            .isEmpty()
        ):
            return self._projected(self._table.read())
        return self.recent_rows()

    def newest_rows(self) -> DataFrame:
        return self._newest(self.recent_rows())

    def fold_if_due(self) -> None:
        """Refresh the snapshot once newly appended rows outnumber the rows it contains.

        The amortized cost per written row is constant, and reads stay within two rows per key. The
        first snapshot is deferred until the table exceeds that ratio, to avoid merely copying it.
        """
        files = self._files()
        manifest = self._last_fold(files)
        recent_df = self._recent(files)
        key_count = (
            manifest["rows"]
            if manifest
            else recent_df.agg(F.approx_count_distinct(self._key)).first()[0]
        )
        if recent_df.count() > 2 * key_count:
            manifest = {"folder": uuid4().hex, "files": sorted(files)}
            get_compressed_writer(self._newest(recent_df)).parquet(
                f"{self._root}/{manifest['folder']}"
            )
            self._journal.write(manifest | {"rows": self._folded(manifest).count()})

    def _files(self) -> set[str]:
        return {path.rpartition("/")[2] for path in self._table.read().inputFiles()}

    def _last_fold(self, files: set[str]) -> dict | None:
        """Return the latest manifest unless its files are gone, as after a rebuild or compaction."""
        manifest = self._journal.read()
        return manifest if manifest and files.issuperset(manifest["files"]) else None

    def _recent(self, files: set[str]) -> DataFrame:
        manifest = self._last_fold(files)
        new_files = files.difference(manifest["files"] if manifest else ())
        appended_df = self._projected(
            self._table.read().filter(F.col("_metadata.file_name").isin(new_files))
        )
        return (
            appended_df.unionByName(self._folded(manifest)) if manifest else appended_df
        )

    def _folded(self, manifest: dict) -> DataFrame:
        schema = self._projected(self._table.read()).schema
        return self._table.spark.read.schema(schema).parquet(
            f"{self._root}/{manifest['folder']}"
        )

    def _projected(self, df: DataFrame) -> DataFrame:
        value_columns = self._values or df.drop(self._key, self._order).columns
        return df.select(quote_all([self._key, self._order, *value_columns]))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*quote_all(df.columns[1:])), self._order)
        return (
            df.groupBy(self._key)
            .agg(latest_row.alias("newest"))
            .select(self._key, "newest.*")
        )
