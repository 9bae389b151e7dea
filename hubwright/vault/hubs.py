"""Hubs: the distinct business keys of an entity, collected from all of its source columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote
from hubwright.functions.hashing import hash_key, is_not_blank, normalized
from hubwright.operators.grouping import get_first_row_per_key, union_all
from hubwright.sources.tables import Tables
from hubwright.vault.lineage import AUDIT_COLUMNS, audit_columns
from hubwright.vault.model import Hub

CONTEXT = "business_key_context"


def sightings(hub: Hub, bronze: Tables) -> DataFrame:
    """Return one row per key occurrence, skipping sources whose table or column is missing."""
    source_dfs = [
        df.filter(is_not_blank(quote(source.column))).select(
            normalized(quote(source.column)).alias(hub.business_key),
            F.lit(source.context).alias(CONTEXT),
            *audit_columns(df, source.context.lower()),
        )
        for source in hub.sources
        if (df := bronze.get(source.table)) is not None and source.column in df.columns
    ]
    if not source_dfs:
        expected = ", ".join(
            f"{source.table}.{source.column}" for source in hub.sources
        )
        raise ValueError(f"{hub.name} needs at least one of {expected}")
    return union_all(source_dfs)


def consolidate(hub: Hub, occurrences: DataFrame) -> DataFrame:
    """Deduplicate by key, taking the minimum load time and record source independently."""
    min_exprs = [F.min(name).alias(name) for name in AUDIT_COLUMNS]
    return _add_hash_key(
        hub, occurrences.groupBy(hub.business_key, CONTEXT).agg(*min_exprs)
    )


def get_first_occurrences(hub: Hub, occurrences: DataFrame) -> DataFrame:
    """Return the earliest row for each key, keeping that row's record source.

    Incremental loads use this because the result does not depend on batch boundaries.
    """
    return _add_hash_key(
        hub,
        get_first_row_per_key(occurrences, [hub.business_key, CONTEXT], AUDIT_COLUMNS),
    )


def natural_key(hub: Hub) -> list[str]:
    """Return the hash key's input columns, which are also used to group key occurrences."""
    return [hub.business_key, CONTEXT]


def build_record_tracking(hub: Hub, occurrences: DataFrame) -> DataFrame:
    """Return the first and last load time, batch count and row count for each key.

    A satellite stores only changes, so it cannot distinguish an unchanged record from one that
    the source no longer delivers.
    """
    counts_per_batch = occurrences.groupBy(
        hub.business_key, CONTEXT, "load_datetime"
    ).count()
    key_stats = counts_per_batch.groupBy(hub.business_key, CONTEXT).agg(
        F.min("load_datetime").alias("first_seen"),
        F.max("load_datetime").alias("last_seen"),
        F.count("*").alias("batch_count"),
        F.sum("count").alias("row_count"),
    )
    return _add_hash_key(hub, key_stats)


def _add_hash_key(hub: Hub, keys: DataFrame) -> DataFrame:
    """Prepend the hash key after deduplication, to reduce shuffle size and hash each key once."""
    return keys.select(hash_key(CONTEXT, hub.business_key).alias(hub.hash_key), "*")
