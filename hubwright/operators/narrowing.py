"""Prefilter a large stored table by a small batch's keys to avoid shuffling the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote_all
from hubwright.operators.skew import estimate_input_bytes, lookup_join
from hubwright.sources.scratch import materialize

# A broadcast hash table with this many key hashes takes about 200 MB.
MAX_BATCH_KEYS = 4_000_000

# Below this size, shuffling the table is cheaper than prefiltering it.
MIN_STORED_BYTES = 8 * 2**20


def is_worth_prefiltering(table: DataFrame) -> bool:
    return estimate_input_bytes(table) >= MIN_STORED_BYTES


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in the batch, plus rare false positives from hash collisions.

    If the batch's key hashes are small enough to broadcast, the table is filtered map-side.
    Otherwise this falls back to a salted join, which shuffles the table unless it is bucketed.
    """
    if splits := split_by_batch_keys(table, batch, on):
        return splits[0]
    return lookup_join(table, batch.select(quote_all(on)).distinct(), on, "left_semi")


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows matching the batch, without shuffling; possibly all rows."""
    splits = split_by_batch_keys(table, batch, on)
    return splits[0] if splits else table


def split_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Split the table, without shuffling it, into rows whose key hash is in the batch and the rest.

    Returns None if the table is too small to benefit or the batch has too many keys to broadcast.
    """
    if not is_worth_prefiltering(table):
        return None
    key_hash = F.xxhash64(*quote_all(on))
    batch_keys = materialize(
        batch.select(key_hash.alias("_wanted")).distinct(), "batch-keys"
    )
    if batch_keys.count() > MAX_BATCH_KEYS:
        return None
    batch_keys = F.broadcast(batch_keys)
    in_batch = key_hash == F.col("_wanted")
    return table.join(batch_keys, in_batch, "left_semi"), table.join(
        batch_keys, in_batch, "left_anti"
    )
