"""Build satellites, which store each key's attribute history with one version per change.

Rows are shuffled once, by key. Hot keys are pre-aggregated to one row per load time. A batch shares
a single load time, so window partitions stay small however many Bronze rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hubwright.functions.columns import all_of, quote, quote_all
from hubwright.functions.hashing import (
    DELIMITER,
    NULL_TOKEN,
    digest,
    hash_input,
    hash_key,
    hash_to_hex,
    pack_hashes,
    unpack_hashes,
)
from hubwright.operators.grouping import get_first_row_per_key
from hubwright.operators.narrowing import filter_by_batch_keys
from hubwright.operators.skew import reduce_hot_keys
from hubwright.sources.datasets import FEED_COLUMNS, source_columns
from hubwright.sources.tables import Tables
from hubwright.vault.lineage import AUDIT_COLUMNS, audit_columns
from hubwright.vault.model import Link, Satellite


def sightings(satellite: Satellite, bronze: Tables) -> DataFrame:
    """Project source rows onto the satellite schema. Null and blank ids are also hashed."""
    rows = bronze[satellite.table]
    if satellite.linked_only:
        required_columns = satellite.parent.required_columns(satellite.key_sources)
        rows = rows.filter(all_of(map(F.isnotnull, quote_all(required_columns))))
    attributes = get_source_attributes(satellite, rows)
    return rows.select(
        _parent_hash_key(satellite).alias(satellite.hash_key),
        *audit_columns(rows, satellite.context.lower()),
        *attributes,
        hash_key(*attributes).alias("hashdiff"),
    )


def get_source_attributes(satellite: Satellite, rows: DataFrame) -> list[Column]:
    """Return the source columns that the satellite stores and includes in its hashdiff."""
    key_columns = [
        part.column for part in (*satellite.key_sources, *satellite.child_keys)
    ]
    excluded = {
        *key_columns,
        *satellite.ignored,
        *FEED_COLUMNS,
        *_get_metadata_columns(satellite),
    }
    return [F.col(quote(name)) for name in source_columns(rows) if name not in excluded]


def consolidate(satellite: Satellite, staged_df: DataFrame) -> DataFrame:
    """Return each key's first version and every version that differs from the previous one."""
    partitioned_df = _repartition_by_key(
        satellite, _preaggregate_hot_keys(satellite, staged_df).drop("hashdiff")
    )
    return _drop_unchanged_versions(
        satellite,
        partitioned_df.withColumn("hashdiff", _compute_hashdiff(satellite, staged_df)),
    )


def versions(
    satellite: Satellite, bronze: Tables, attributes: Sequence[str]
) -> DataFrame:
    """Build history with only the key, load time, hashdiff and `attributes` to cut shuffle size."""
    staged_df = sightings(satellite, bronze)
    all_attributes = get_attribute_columns(satellite, staged_df)
    # Attributes break ties in schema order, so keep all of them up to the last requested one.
    prefix_length = max(
        (all_attributes.index(name) + 1 for name in attributes), default=0
    )
    pruned_df = pack_hashes(
        _preaggregate_hot_keys(
            satellite, staged_df.drop("record_source", *all_attributes[prefix_length:])
        ),
        "hashdiff",
    )
    history_df = unpack_hashes(
        _drop_unchanged_versions(satellite, _repartition_by_key(satellite, pruned_df)),
        "hashdiff",
    )
    return history_df.select(*satellite.key, *quote_all(attributes), "hashdiff")


def get_new_versions(
    satellite: Satellite, staged_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the versions from a newer batch to append to the stored history.

    Staged rows are unioned with their key's history, reading only its load times and hashdiffs. A
    load time that is already stored comes from an earlier attempt at this batch and is skipped.
    """
    key = satellite.hash_key
    existing_df = filter_by_batch_keys(stored_df, staged_df, [key]).select(
        *satellite.key, F.col("hashdiff").alias("_stored")
    )
    incoming_df = _preaggregate_hot_keys(satellite, staged_df).drop("hashdiff")
    combined_df = incoming_df.unionByName(
        pack_hashes(existing_df, "_stored"), allowMissingColumns=True
    )
    is_new = F.col("_is_new")
    partitioned_df = (
        unpack_hashes(_repartition_by_key(satellite, combined_df), "_stored")
        .withColumn("_is_new", F.isnull("_stored"))
        .withColumn("hashdiff", F.when(is_new, _compute_hashdiff(satellite, staged_df)))
    )
    stored_first_window = Window.partitionBy(key).orderBy("load_datetime", is_new)
    previous_row = F.lag(F.struct("load_datetime", "hashdiff", "_stored")).over(
        stored_first_window
    )
    is_stored = F.col("_before.load_datetime") == F.col("load_datetime")
    is_unchanged = (
        F.col("_before.hashdiff") == F.col("hashdiff")
    ) | _matches_stored_hashdiff(
        get_attribute_columns(satellite, staged_df), F.col("_before._stored")
    )
    return (
        _deduplicate_by_key(satellite, partitioned_df, ["load_datetime", "_is_new"])
        .withColumn("_before", previous_row)
        .filter(is_new & ~(is_stored | is_unchanged).eqNullSafe(True))
        .drop("_before", "_stored", "_is_new")
    )


def get_latest_versions(history_df: DataFrame, hash_key_column: str) -> DataFrame:
    """Return the latest version of each key."""
    latest_first_window = Window.partitionBy(hash_key_column).orderBy(
        F.desc("load_datetime")
    )
    ranked_df = history_df.withColumn("_age", F.row_number().over(latest_first_window))
    return ranked_df.filter("_age = 1").drop("_age")


def flag_redundant_versions(satellite: Satellite, history_df: DataFrame) -> DataFrame:
    """Flag stored versions with the same hashdiff as the previous version.

    These only result from a backfill, which inserts an earlier version without deleting any rows.
    """
    return history_df.withColumn("redundant", _is_unchanged(satellite))


def get_attribute_columns(satellite: Satellite, history_df: DataFrame) -> list[str]:
    """Return the satellite's descriptive column names in schema order."""
    return [
        name
        for name in history_df.columns
        if name not in _get_metadata_columns(satellite)
    ]


def history_window(hash_key_column: str) -> WindowSpec:
    """Return a window over each key's versions, oldest first."""
    return Window.partitionBy(hash_key_column).orderBy("load_datetime")


def _parent_hash_key(satellite: Satellite) -> Column:
    hub_keys = [source.hashed() for source in satellite.key_sources]
    if isinstance(satellite.parent, Link):
        return hash_key(
            *hub_keys, *quote_all(child.column for child in satellite.child_keys)
        )
    return hub_keys[0]


def _compute_hashdiff(satellite: Satellite, staged_df: DataFrame) -> Column:
    """Build the hashdiff expression. Applying it after a shuffle avoids shuffling the hash."""
    return hash_key(*quote_all(get_attribute_columns(satellite, staged_df)))


def _get_tiebreak_columns(satellite: Satellite, rows: DataFrame) -> list[str]:
    """Return the tiebreak columns for a key and load time. The row that sorts first is kept."""
    candidate_columns = [
        "hashdiff",
        *get_attribute_columns(satellite, rows),
        "record_source",
    ]
    return [name for name in candidate_columns if name in rows.columns]


def _preaggregate_hot_keys(satellite: Satellite, staged_df: DataFrame) -> DataFrame:
    sort_columns = _get_tiebreak_columns(satellite, staged_df)
    return reduce_hot_keys(
        staged_df,
        [satellite.hash_key],
        lambda rows: get_first_row_per_key(rows, satellite.key, sort_columns),
    )


def _repartition_by_key(satellite: Satellite, rows: DataFrame) -> DataFrame:
    """Shuffle the packed key but partition by its hex form so later steps reuse the partitions."""
    key = satellite.hash_key
    hex_key = F.coalesce(hash_to_hex(key), F.lit(""))
    return pack_hashes(rows, key).repartition(hex_key).withColumn(key, hex_key)


def _deduplicate_by_key(
    satellite: Satellite, rows: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Keep the first row in tiebreak order for each hash key and value of `version_columns`."""
    sort_columns = quote_all(
        dict.fromkeys([*version_columns, *_get_tiebreak_columns(satellite, rows)])
    )
    previous_version = F.lag(F.struct(*version_columns)).over(
        Window.partitionBy(satellite.hash_key).orderBy(*sort_columns)
    )
    flagged_df = rows.withColumn(
        "_loses", F.equal_null(previous_version, F.struct(*version_columns))
    )
    return flagged_df.filter("NOT _loses").drop("_loses")


def _drop_unchanged_versions(
    satellite: Satellite, partitioned_df: DataFrame
) -> DataFrame:
    deduplicated_df = _deduplicate_by_key(satellite, partitioned_df, ["load_datetime"])
    flagged_df = deduplicated_df.withColumn("_repeats", _is_unchanged(satellite))
    return flagged_df.filter("NOT _repeats").drop("_repeats")


def _is_unchanged(satellite: Satellite) -> Column:
    return F.equal_null(
        F.lag("hashdiff").over(history_window(satellite.hash_key)), "hashdiff"
    )


def _matches_stored_hashdiff(
    attributes: Sequence[str], stored_hashdiff: Column
) -> Column:
    """Check whether a row matches a stored hashdiff, allowing for columns added to the source.

    New columns are appended, so the row is also hashed without its trailing null attributes.
    """
    serialized = hash_input(*quote_all(attributes))

    def matches_without_trailing_nulls(null_count: Column) -> Column:
        null_suffix = F.repeat(F.lit(DELIMITER + NULL_TOKEN), null_count)
        truncated = F.left(serialized, F.length(serialized) - F.length(null_suffix))
        return serialized.endswith(null_suffix) & (digest(truncated) == stored_hashdiff)

    may_have_new_columns = stored_hashdiff.isNotNull() & serialized.endswith(
        DELIMITER + NULL_TOKEN
    )
    null_counts = F.sequence(F.lit(1), F.lit(len(attributes)))
    return (F.col("hashdiff") == stored_hashdiff) | (
        may_have_new_columns & F.exists(null_counts, matches_without_trailing_nulls)
    )


def _get_metadata_columns(satellite: Satellite) -> set[str]:
    return {satellite.hash_key, *AUDIT_COLUMNS, "hashdiff"}
