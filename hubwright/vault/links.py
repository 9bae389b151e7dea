"""Links: the distinct relationships between hub keys."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import all_of, quote, quote_all
from hubwright.functions.hashing import digest, hash_key, normalized
from hubwright.operators.grouping import get_first_row_per_key, union_all
from hubwright.sources.tables import Tables
from hubwright.vault.lineage import AUDIT_COLUMNS, audit_columns
from hubwright.vault.model import KeySource, Link


def sightings(link: Link, bronze: Tables) -> DataFrame:
    """Return one row per relationship occurrence, skipping sources whose column is missing.

    The hub key columns still hold the shorter, unhashed values to reduce shuffle size.
    """
    (table,) = link.tables
    source_df = bronze[table]
    available_sources = [
        [source for source in end.sources if source.column in source_df.columns]
        for end in link.ends
    ]
    for end, sources in zip(link.ends, available_sources):
        if not sources:
            expected = ", ".join(f"{table}.{source.column}" for source in end.sources)
            raise ValueError(f"{link.name} needs at least one of {expected}")
    return union_all(
        _extract_link_keys(link, source_df, sources)
        for sources in product(*available_sources)
    )


def consolidate(link: Link, occurrences_df: DataFrame) -> DataFrame:
    """Deduplicate relationships, keeping the earliest occurrence, and compute their hash keys."""
    hub_keys = [end.hub.hash_key for end in link.ends]
    grain = [*hub_keys, *(child.name for child in link.child_keys)]
    return (
        get_first_row_per_key(occurrences_df, grain, AUDIT_COLUMNS)
        .withColumns({key: digest(key) for key in hub_keys})
        .select(hash_key(*grain).alias(link.hash_key), "*")
    )


def _extract_link_keys(
    link: Link, rows: DataFrame, sources: tuple[KeySource, ...]
) -> DataFrame:
    has_required_keys = all_of(
        map(F.isnotnull, quote_all(link.required_columns(sources)))
    )
    return rows.filter(has_required_keys).select(
        *(
            source.qualified().alias(end.hub.hash_key)
            for end, source in zip(link.ends, sources)
        ),
        *(
            normalized(quote(child.column)).alias(child.name)
            for child in link.child_keys
        ),
        *audit_columns(rows, link.fallback_source),
    )
