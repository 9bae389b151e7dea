"""Track which Bronze batches belong to the same ingestion run.

A run may span multiple batches. They share one ingestion timestamp and become visible to the vault
together, once the run has finished.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.session import map_in_parallel
from hubwright.sources.catalog import BATCH_COLUMN, Schema, Table
from hubwright.sources.files import Journal

_TICK = timedelta(microseconds=1)


class IngestionRuns:
    """The ingestion run log of a Bronze table, stored alongside it so readers can find it."""

    def __init__(self, table: Table):
        self._table = table
        self._journal = Journal(
            table.spark, f"{table.schema.folder}/_runs/{table.name}"
        )

    def begin(self, batch_id: int) -> datetime:
        """Start or resume a run and return its ingestion timestamp, which increases per run."""
        last_run = self._journal.read()
        last_ingested_at = (
            datetime.fromisoformat(last_run["ingested_at"])
            if last_run
            else datetime.min
        )
        if last_run and not last_run["finished"]:
            return last_ingested_at
        ingested_at = max(
            datetime.now(UTC).replace(tzinfo=None), last_ingested_at + _TICK
        )
        run = {
            "ingested_at": ingested_at.isoformat(),
            "first_batch": batch_id,
            "finished": False,
        }
        self._journal.write(run)
        return ingested_at

    def finish(self) -> None:
        if self.unfinished_from() is not None:
            self._journal.write(self._journal.read() | {"finished": True})

    def unfinished_from(self) -> int | None:
        """Return the first batch ID of an in-progress or interrupted run, if any."""
        last_run = self._journal.read()
        return (
            last_run["first_batch"] if last_run and not last_run["finished"] else None
        )

    def last_finished_batch(self) -> int:
        """Return the latest batch ID that the vault can load, or -1 if there is none."""
        first_unfinished_id = self.unfinished_from()
        return (
            self._table.last_batch()
            if first_unfinished_id is None
            else first_unfinished_id - 1
        )

    def finished_rows(self) -> DataFrame:
        """Read the table, excluding batches from an unfinished run."""
        df = self._table.read()
        if not self._journal.read():
            return df
        return df.filter(F.col(BATCH_COLUMN) <= self.last_finished_batch())


def read_finished_tables(bronze: Schema, names: Sequence[str]) -> dict[str, DataFrame]:
    """Return the `finished_rows` of the given Bronze tables, keyed by table name."""
    runs = [IngestionRuns(bronze.table(name)) for name in names]
    return dict(
        zip(names, map_in_parallel(bronze.spark, IngestionRuns.finished_rows, runs))
    )
