"""Referential integrity checks and Bronze-to-vault reconciliation."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions.columns import all_of, any_of, explode_records, record
from hubwright.functions.hashing import hash_to_hex, pack_hashes
from hubwright.operators.grouping import union_all
from hubwright.operators.sizing import in_bounded_tasks
from hubwright.sources.tables import Tables
from hubwright.vault import satellites
from hubwright.vault.model import Hub, SameAsLink, Satellite, VaultObject, find_object

Parents = tuple[VaultObject, ...]

# Approximate size ratio of a key's per-role counts in memory to its rows on disk.
_COUNTS_GROWTH = 4


def find_orphans(vault: Tables) -> DataFrame:
    """Find orphan keys (NO_PARENT) and hub keys without satellite rows (NO_SATELLITE).

    `vault` holds the objects to check, by name. Their keys are unioned into a single aggregation
    that counts rows per key and role, so each table is scanned once and no joins are needed.
    The counts are pivoted into a wide row only after the shuffle, in tasks of bounded size.
    """
    objects = [find_object(name) for name in vault]
    parents = {parent for item in objects for parent in item.parents}
    if missing := parents.difference(objects):
        raise ValueError(
            f"The check also needs {', '.join(sorted(item.name for item in missing))}"
        )

    roles, occurrence_dfs = [], []
    for item in objects:
        role_keys = list(_parent_keys(item))
        if isinstance(item, Hub) or item in parents:
            role_keys.append((_role_column_name(item), F.col(item.hash_key)))
        roles += dict(role_keys)
        key_structs = (
            record(role=F.lit(roles.index(role)), hash_key=key)
            for role, key in role_keys
        )
        occurrence_dfs.append(
            _count_key_occurrences(
                item, vault[item.name].select(explode_records(key_structs))
            )
        )
    role_counts = (
        F.sum(F.when(F.col("role") == index, F.col("count")).otherwise(0)).alias(role)
        for index, role in enumerate(roles)
    )
    return (
        in_bounded_tasks(union_all(occurrence_dfs), ["hash_key"], _COUNTS_GROWTH)
        .groupBy("hash_key")
        .agg(*role_counts)
        .select(
            "hash_key",
            explode_records(_integrity_violation(item, objects) for item in objects),
        )
        .filter("row_count > 0")
        .select(
            "object_name",
            "problem",
            hash_to_hex("hash_key").alias("hash_key"),
            "row_count",
        )
    )


def reconcile(bronze: Tables, satellite_tables: Tables) -> DataFrame:
    """Reconcile source row counts with stored row counts per satellite and day.

    Each row counts as a duplicate within its batch, discarded in a conflict within its batch,
    unchanged, or stored. `satellite_tables` holds the satellites to check, by name.
    """
    batch_counts_df = _summarize_source_batches(
        bronze, [find_object(name) for name in satellite_tables]
    ).drop("hashdiff")
    versions_df = union_all(
        df.select(
            F.lit(name).alias("satellite"), "load_datetime", F.lit(True).alias("stored")
        )
        for name, df in satellite_tables.items()
    )
    return _aggregate_daily_counts(
        batch_counts_df.unionByName(versions_df, allowMissingColumns=True)
    )


def compute_expected_reconciliation(
    bronze: Tables, target_satellites: Sequence[Satellite]
) -> DataFrame:
    """Compute what `reconcile` should return after a full load, using only one scan of Bronze."""
    window = Window.partitionBy("hash_key", "satellite").orderBy("load_datetime")
    is_change = ~F.equal_null(F.lag("hashdiff").over(window), "hashdiff")
    return _aggregate_daily_counts(
        _summarize_source_batches(bronze, target_satellites).withColumn(
            "stored", is_change
        )
    )


def _summarize_source_batches(
    bronze: Tables, target_satellites: Sequence[Satellite]
) -> DataFrame:
    """Count rows and distinct hashdiffs per key and batch, keeping the minimum `hashdiff`."""
    occurrences_df = union_all(
        satellites.sightings(satellite, bronze).select(
            F.unhex(satellite.hash_key).alias("hash_key"),
            F.lit(satellite.name).alias("satellite"),
            "load_datetime",
            F.unhex("hashdiff").alias("hashdiff"),
        )
        for satellite in target_satellites
    )
    variant_counts_df = occurrences_df.groupBy(occurrences_df.columns).count()
    return variant_counts_df.groupBy("hash_key", "satellite", "load_datetime").agg(
        F.sum("count").alias("arrived"),
        F.count("*").alias("variants"),
        F.min("hashdiff").alias("hashdiff"),
    )


def _aggregate_daily_counts(df: DataFrame) -> DataFrame:
    source_count = F.zeroifnull(F.sum("arrived"))
    variant_count = F.zeroifnull(F.sum("variants"))
    deduplicated_count = F.count("arrived")
    stored_count = F.count_if("stored")
    return df.groupBy("satellite", F.to_date("load_datetime").alias("load_date")).agg(
        source_count.alias("bronze_rows"),
        (source_count - variant_count).alias("repeated_rows"),
        (variant_count - deduplicated_count).alias("conflicting_rows"),
        (deduplicated_count - stored_count).alias("unchanged_rows"),
        stored_count.alias("stored_rows"),
    )


def _count_key_occurrences(item: VaultObject, occurrences_df: DataFrame) -> DataFrame:
    """Add a `count` to key occurrences, pre-aggregating only links, where keys can be skewed."""
    occurrences_df = pack_hashes(
        occurrences_df.filter("hash_key IS NOT NULL"), "hash_key"
    )
    if isinstance(item, Hub | Satellite):
        return occurrences_df.withColumn("count", F.lit(1))
    return occurrences_df.groupBy("role", "hash_key").count()


def _role_column_name(item: VaultObject, parents: Parents = ()) -> str:
    """Return the count column name for a role: an object's own key or a reference to `parents`."""
    return "__".join(member.name for member in (item, *parents))


def _parent_sets(item: VaultObject) -> list[Parents]:
    """Return all non-empty subsets of an object's parents.

    One key can reference several parents, e.g. when an ERP customer and order share an id.
    """
    sizes = range(1, len(item.parents) + 1)
    return [parents for size in sizes for parents in combinations(item.parents, size)]


def _parent_keys(item: VaultObject) -> Iterator[tuple[str, Column]]:
    """Yield (role, foreign key) pairs, with a null key where the role does not apply.

    Each key in a row has exactly one role.
    """
    if isinstance(item, SameAsLink):
        yield from (
            (_role_column_name(item, item.parents), F.col(column))
            for column in item.pair
        )
        return
    for parents in _parent_sets(item):
        key = F.col(parents[0].hash_key)
        matches_role = all_of(
            (F.col(other.hash_key) == key) == (other in parents)
            for other in item.parents
            if other != parents[0]
        )
        yield _role_column_name(item, parents), F.when(matches_role, key)


def _integrity_violation(item: VaultObject, objects: Sequence[VaultObject]) -> Column:
    """Build a struct with an object's violation type and its affected row count for a key."""
    if isinstance(item, Hub):
        hub_satellites = (
            other
            for other in objects
            if isinstance(other, Satellite) and other.parent == item
        )
        violation_type = "NO_SATELLITE"
        conditions_by_role = {
            _role_column_name(item): all_of(
                F.col(_role_column_name(satellite, (item,))) == 0
                for satellite in hub_satellites
            )
        }
    else:
        violation_type = "NO_PARENT"
        conditions_by_role = {
            _role_column_name(item, parents): any_of(
                F.col(_role_column_name(parent)) == 0 for parent in parents
            )
            for parents in _parent_sets(item)
        }
    row_counts = (
        F.when(condition, F.col(role)).otherwise(0)
        for role, condition in conditions_by_role.items()
    )
    return record(
        object_name=F.lit(item.name),
        problem=F.lit(violation_type),
        row_count=reduce(add, row_counts),
    )
