"""Incremental load from landing files through Bronze into the vault."""

from hubwright.sources.catalog import Schema
from hubwright.streaming.ingest import ingest_all
from hubwright.vault.loader import load_new_batches


def refresh_vault(
    landing_root: str, checkpoint_root: str, bronze: Schema, vault: Schema
) -> None:
    """Ingest the files that arrived since the last call and load only those rows into the vault.

    The vault reads only fully committed Bronze batches. Nothing is written if there are no new
    files.
    """
    ingest_all(landing_root, checkpoint_root, bronze)
    load_new_batches(bronze, vault)
