"""Incrementally load vault objects from Bronze streams.

Each batch reads only new rows. Hubs and satellites require batches in `_ingested_at` order, with
rows that share a timestamp in the same batch, which is how ingestion publishes them. The same-as
link produces the same pairs regardless of order.
"""

from collections.abc import Iterable, Sequence

from hubwright.sources.catalog import Schema, Table
from hubwright.sources.runs import IngestionRuns
from hubwright.sources.tables import Tables
from hubwright.streaming.runner import ALL_FILES_OPTIONS, run_until_caught_up
from hubwright.vault.loader import load_increment, load_in_dependency_order, sightings
from hubwright.vault.model import RAW_VAULT, VaultObject, find_object


def stream_vault(
    bronze: Schema,
    vault: Schema,
    checkpoint_root: str,
    names: Sequence[str] | None = None,
) -> None:
    """Load new Bronze rows into the named objects, or into the entire raw vault by default."""

    def load_object(vault_object: VaultObject) -> None:
        stream_object(
            vault_object,
            read_bronze_streams(bronze, vault_object.tables),
            vault,
            checkpoint_root,
        )

    load_in_dependency_order(
        vault,
        [find_object(name) for name in names] if names else RAW_VAULT,
        load_object,
    )


def read_bronze_streams(bronze: Schema, names: Iterable[str]) -> Tables:
    """Read the named Bronze tables as streams of appended rows."""
    streams = {}
    for table in map(bronze.table, names):
        if not table.exists():
            raise ValueError(f"{table.quoted_name} has not been ingested yet")
        if IngestionRuns(table).unfinished_from() is not None:
            raise ValueError(
                f"The last ingestion of {table.quoted_name} has not finished"
            )
        streams[table.name] = bronze.spark.readStream.options(
            **ALL_FILES_OPTIONS
        ).table(table.quoted_name)
    return streams


def stream_object(
    vault_object: VaultObject, streams: Tables, vault: Schema, checkpoint_root: str
) -> Table:
    """Load a vault object with the rows that have arrived since its last checkpoint."""
    run_until_caught_up(
        sightings(vault_object, streams),
        f"{checkpoint_root}/{vault_object.name}",
        lambda batch_df, _: load_increment(vault_object, batch_df, vault),
    )
    return vault.table(vault_object.name)
