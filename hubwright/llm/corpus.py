"""Select and filter documents, which are rows with an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hubwright.functions.columns import quote_all
from hubwright.operators.components import connected_components
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize

# A hash table of this many ids, or id bitmap blocks, takes just over 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def select_texts_with_unique_ids(documents: DataFrame) -> DataFrame:
    """Select texts deduplicated by id, for operators whose results reference documents by id."""
    return select_texts(deduplicate_by_id(documents.select("doc_id", "text")))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content` for each id.

    The check for duplicates reads only the id column.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_ids = rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    row = F.struct(*quote_all(rows.columns))
    sort_key = F.struct(content, F.to_json(row))
    duplicates = among(rows, duplicate_ids, key).select(
        key, row.alias("row"), sort_key.alias("rank")
    )
    deduplicated = (
        duplicates.groupBy(key)
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return exclude_keys(rows, duplicate_ids, key).union(deduplicated)


def among(rows: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep rows whose key is in `keys_df` (left semi join).

    `keys_df` is counted first, so it should be cheap to read.
    """
    return _filter_by_keys(rows, keys_df, key, "left_semi")


def exclude_keys(rows: DataFrame, keys_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows whose key is in `keys_df` (left anti join); the complement of `among`."""
    return _filter_by_keys(rows, keys_df, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Filter rows with a broadcast join if the key set is small enough, otherwise a shuffle join.

    A large set of integer keys may still be broadcast as a bitmap. This works for any subset of
    up to 128 million consecutively numbered documents.
    """
    ids = keys_df.select(key)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    elif all(isinstance(df.schema[key].dataType, IntegralType) for df in (rows, ids)):
        block, bit_mask = _bitmap_position(F.col(key).cast("long"))
        bitmap = ids.groupBy(block.alias("block")).agg(F.bit_or(bit_mask).alias("bits"))
        bitmap = materialize(bitmap, "id-bitmap")
        if bitmap.count() <= MAX_BROADCAST_IDS:
            in_bitmap = (block == bitmap["block"]) & (
                bit_mask.bitwiseAND(bitmap["bits"]) != 0
            )
            return rows.join(F.broadcast(bitmap), in_bitmap, how)
    return rows.join(ids, key, how).select(quote_all(rows.columns))


def _bitmap_position(number: Column) -> tuple[Column, Column]:
    """Return the index of a number's 64-bit bitmap block and its bit mask within that block."""
    bit_index = number.bitwiseAND(63).cast("int")
    return F.shiftright(number, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` string, modulo `num_folds`, is `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b), labeling each component by its minimum node id."""
    labels = materialize(connected_components(edges), "labels")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(labels, min_ids, ["component"]).select(
        "node", F.col("least").alias("component")
    )
