"""Vault loaders. All loads are insert-only and idempotent, so they are safe to rerun or restart.

A full load reads all of Bronze and also handles rows that arrived out of order. An incremental
load reads only rows that are newer than everything loaded before.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.clock import utc_literal
from hubwright.operators.narrowing import (
    is_worth_prefiltering,
    prefilter_by_batch_keys,
    filter_by_batch_keys,
)
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import BATCH_COLUMN, Schema, Table
from hubwright.sources.files import Journal
from hubwright.sources.runs import IngestionRuns, read_finished_tables
from hubwright.sources.scratch import materialize
from hubwright.sources.snapshots import Snapshot
from hubwright.sources.tables import Tables
from hubwright.vault import hubs, links, same_as, satellites
from hubwright.vault.model import (
    RAW_VAULT,
    Hub,
    Link,
    SameAsLink,
    Satellite,
    VaultObject,
    depth,
    find_object,
    get_source_tables,
)

_BUILDERS = {Hub: hubs, Link: links, SameAsLink: same_as, Satellite: satellites}


def sightings(item: VaultObject, bronze: Tables) -> DataFrame:
    """Apply an object's row-level transformations, which also work on streaming DataFrames."""
    return _BUILDERS[type(item)].sightings(item, bronze)


def stage(item: VaultObject, bronze: Tables) -> DataFrame:
    """Build an object's rows from the given Bronze tables without writing them."""
    return _BUILDERS[type(item)].consolidate(item, sightings(item, bronze))


def load_vault(
    bronze: Schema, vault: Schema, names: Sequence[str] | None = None
) -> None:
    """Run a full load of the named objects, or the whole raw vault, from the Bronze schema."""
    objects = [find_object(name) for name in names] if names else RAW_VAULT
    load_objects(
        objects, read_finished_tables(bronze, get_source_tables(*objects)), vault
    )


def load_objects(objects: Iterable[VaultObject], bronze: Tables, vault: Schema) -> None:
    """Run a full load of the objects from the given Bronze tables."""
    load_in_dependency_order(
        vault, objects, lambda item: load_object(item, bronze, vault)
    )


def load_object(item: VaultObject, bronze: Tables, vault: Schema) -> Table:
    """Run a full load of one object."""
    table = vault.table(item.name)
    if isinstance(item, Satellite) and "_ingested_at" not in bronze[item.table].columns:
        # The source is a current-state snapshot, so change detection needs the stored history.
        load_increment(item, sightings(item, bronze), vault)
    elif isinstance(item, SameAsLink):
        evidence_df = materialize(same_as.evidence(sightings(item, bronze)), "evidence")
        table.insert_new(same_as.match(item, evidence_df), item.key)
        get_identity_values_table(item, vault).insert_new(
            evidence_df, (*same_as.MATCH_KEY, "identity")
        )
    elif isinstance(item, Hub) and _is_stored_unbucketed(table):
        table.append(
            stage(item, bronze).join(table.read(), hubs.natural_key(item), "left_anti")
        )
    else:
        table.insert_new(stage(item, bronze), item.key)
    return table


def load_new_batches(
    bronze: Schema, vault: Schema, objects: Sequence[VaultObject] = RAW_VAULT
) -> None:
    """Incrementally load completed ingestion runs that are not yet in the vault.

    Progress is checkpointed per Bronze table, so `objects` must include every object loaded from
    those tables.
    """
    checkpoint = Journal(vault.spark, f"{vault.folder}/_loaded_batches")
    watermarks = checkpoint.read() or {}
    table_names = get_source_tables(*objects)
    runs = [IngestionRuns(bronze.table(name)) for name in table_names]
    latest_batch_ids = map_in_parallel(
        bronze.spark, IngestionRuns.last_finished_batch, runs
    )
    new_watermarks = {
        name: batch_id
        for name, batch_id in zip(table_names, latest_batch_ids)
        if batch_id > watermarks.get(name, -1)
    }
    if not new_watermarks:
        return
    new_batches = {
        name: df.filter(
            F.col(BATCH_COLUMN).between(
                watermarks.get(name, -1) + 1, new_watermarks[name]
            )
        )
        for name, df in bronze.read(new_watermarks).items()
    }
    affected_objects = [item for item in objects if new_batches.keys() & item.tables]
    load_in_dependency_order(
        vault,
        affected_objects,
        lambda item: load_increment(item, sightings(item, new_batches), vault),
    )
    checkpoint.write(watermarks | new_watermarks)


def load_increment(item: VaultObject, batch_df: DataFrame, vault: Schema) -> None:
    """Incrementally load one batch of `sightings` output into the object's table."""
    table = vault.table(item.name)
    match item:
        case Hub() if _is_stored_unbucketed(table):
            _load_hub_increment(item, batch_df, table)
        case Hub():
            _insert_small_batch(
                table, hubs.get_first_occurrences(item, batch_df), item.key
            )
        case Link():
            _insert_small_batch(table, links.consolidate(item, batch_df), item.key)
        case SameAsLink():
            _load_same_as_increment(item, batch_df, vault)
        case Satellite() if table.exists():
            _load_satellite_increment(item, batch_df, table)
        case Satellite():
            table.insert_new(satellites.consolidate(item, batch_df), item.key)


def get_identity_values_table(link: SameAsLink, vault: Schema) -> Table:
    """Return the auxiliary table of all match values seen per identity, bucketed by value."""
    return vault.table(f"{link.name}_evidence")


def load_in_dependency_order(
    vault: Schema,
    objects: Iterable[VaultObject],
    load_fn: Callable[[VaultObject], object],
) -> None:
    """Load objects in parallel, starting each as soon as its parents in `objects` are loaded."""
    sorted_objects = sorted(dict.fromkeys(objects), key=depth)
    map_in_parallel(
        vault.spark, load_fn, sorted_objects, needs=lambda item: item.parents
    )


def _insert_small_batch(
    table: Table, batch_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Run an insert-only merge, shuffling only the existing keys that could match the batch."""
    if not table.exists() or not is_worth_prefiltering(existing_df := table.read()):
        table.insert_new(batch_df, key_columns)
        return
    batch_df = materialize(batch_df, table.name)
    # Materialize for accurate size statistics, so a small key set is broadcast to avoid a shuffle.
    existing_keys_df = materialize(
        filter_by_batch_keys(existing_df.select(*key_columns), batch_df, key_columns),
        "known",
    )
    table.append(
        batch_df.join(existing_keys_df, list(key_columns), "left_anti"), key_columns[0]
    )


def _is_stored_unbucketed(table: Table) -> bool:
    return table.exists() and not table.bucketing()[0]


def _load_hub_increment(hub: Hub, batch_df: DataFrame, table: Table) -> None:
    """Append new hub rows using an anti join on the business key.

    The batch is already grouped by that key, and joining on it avoids shuffling hashes.
    """
    join_keys = hubs.natural_key(hub)
    existing_df = prefilter_by_batch_keys(table.read(), batch_df, join_keys)
    table.append(
        hubs.get_first_occurrences(hub, batch_df).join(
            existing_df, join_keys, "left_anti"
        )
    )


def _load_satellite_increment(
    satellite: Satellite, batch_df: DataFrame, table: Table
) -> None:
    """Append changed rows, comparing the batch with a snapshot of each key's latest version."""
    (min_load_datetime,) = batch_df.agg(F.min("load_datetime")).first()
    if min_load_datetime is None:
        return
    snapshot = Snapshot(table, satellite.hash_key, "load_datetime", ["hashdiff"])
    snapshot.fold_if_due()
    existing_df = snapshot.rows_needed_from(utc_literal(min_load_datetime))
    table.append(
        satellites.get_new_versions(satellite, batch_df, existing_df),
        satellite.hash_key,
    )


def _load_same_as_increment(
    link: SameAsLink, batch_df: DataFrame, vault: Schema
) -> None:
    """Match a batch's new evidence against existing identities with the same match values.

    Evidence is written after its links, so a failure between the writes only repeats the matching.
    """
    evidence_table = get_identity_values_table(link, vault)
    new_df = materialize(same_as.evidence(batch_df), "evidence")
    existing_df = None
    if evidence_table.exists():
        existing_df = materialize(
            filter_by_batch_keys(evidence_table.read(), new_df, same_as.MATCH_KEY),
            "known",
        )
        new_df = materialize(
            new_df.join(existing_df, list(same_as.EVIDENCE_KEY), "left_anti"),
            "evidence",
        )
    _insert_small_batch(
        vault.table(link.name), same_as.match(link, new_df, existing_df), link.key
    )
    evidence_table.append(new_df, bucket_column="match_value")
