"""Skew-aware joins that spread hot keys across multiple tasks.

These joins detect the most frequent keys and salt only those. All other keys are joined as usual,
so hot key detection affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hubwright.functions.columns import quote_all
from hubwright.sources.tables import create_local_dataframe

# Caps the broadcast list of hot keys (16 bytes each). Any key excluded by this limit accounts for
# less than 1 / HOT_KEY_LIMIT of the work.
HOT_KEY_LIMIT = 10_000
MAX_SALTS = 4096
ROWS_PER_SALT = 20_000

# Hot keys are detected by sampling. Lookup joins skip detection for small inputs.
CENSUS_FRACTION = 0.01
CENSUS_MIN_BYTES = 4 * 2**20

TILE_SIDE = 1000
PAIRS_PER_TASK = 2_000_000
MAX_TASKS = 100_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table with few rows per key, salting hot keys.

    If given, `census` is sampled instead of `facts` to detect hot keys. It should be cheaper to
    scan and contain every key at least as often as `facts` does, e.g. the raw input of `facts`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat dimension rows")
    facts, dimension, join_keys = salt_hot_keys(facts, dimension, on, census)
    return facts.join(dimension, join_keys, how).drop("_salt")


def lookup_columns(
    facts: DataFrame, mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the keys in several columns of the same type using a (key, value) `mapping`.

    Rows with an unmapped key are dropped. Hot keys are detected once across all the columns.
    """
    key_counts = _find_hot_keys(
        facts.select(F.explode(F.array(*quote_all(columns))).alias("key")), ["key"]
    )
    for column in columns:
        salted, lookup, join_keys = _apply_salts(
            facts, mapping.toDF(column, "_name"), [column], key_counts
        )
        facts = (
            salted.join(lookup, join_keys)
            .withColumn(column, F.col("_name"))
            .drop("_salt", "_name")
        )
    return facts


def salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    census: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key's fact rows and replicate its dimension rows to every salt.

    Returns both tables and the columns to partition by, which include `_salt` if any key is hot.
    The salt is a hash of the row, so it is deterministic across task retries. Identical fact rows
    get the same salt, so deduplicate or aggregate them first.
    """
    return _apply_salts(
        facts, dimension, on, _find_hot_keys(facts if census is None else census, on)
    )


def reduce_hot_keys(
    rows: DataFrame, on: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to the rows of hot keys, ahead of a step that partitions by key.

    That step must give the same result with or without the reduction. Other rows are not shuffled.
    """
    key_counts = _find_hot_keys(rows, on)
    if not key_counts:
        return rows
    hot_keys = F.broadcast(
        create_local_dataframe(
            rows.sparkSession, key_counts, "_key BIGINT, _size BIGINT"
        )
    )
    is_hot = F.xxhash64(*quote_all(on)) == hot_keys["_key"]
    return rows.join(hot_keys, is_hot, "left_anti").unionByName(
        reduce_fn(rows.join(hot_keys, is_hot, "left_semi"))
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    Each hot key's cross product is split into a grid of tiles that run as separate tasks. Adaptive
    query execution cannot do this because it uses the input size, which is tiny compared with the
    output. Both inputs are scanned twice, so they should be cheap to compute or materialized.
    """
    spark = left.sparkSession
    key_counts = _find_multi_tile_keys(left, right, on)
    if not key_counts:
        return left.join(right, list(on))
    grids = [
        (key, _compute_salt_count(m, TILE_SIDE), _compute_salt_count(n, TILE_SIDE))
        for key, m, n in key_counts
    ]
    hot_keys = create_local_dataframe(
        spark, grids, "_key BIGINT, _rows INT, _columns INT"
    )
    left = _add_salt_columns(
        left,
        on,
        hot_keys,
        _row=_assign_salt("_rows", left),
        _column=_explode_salts("_columns"),
    )
    right = _add_salt_columns(
        right,
        on,
        hot_keys,
        _row=_explode_salts("_rows"),
        _column=_assign_salt("_columns", right),
    )
    join_keys = [*on, "_row", "_column"]
    required_tasks = min(
        sum(m * n for _, m, n in key_counts) // PAIRS_PER_TASK, MAX_TASKS
    )
    num_partitions = max(
        required_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def _apply_salts(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], key_counts: Sequence[Row]
) -> tuple[DataFrame, DataFrame, list[str]]:
    if not key_counts:
        return facts, dimension, list(on)
    salt_counts = [
        (key, _compute_salt_count(count, ROWS_PER_SALT)) for key, count in key_counts
    ]
    hot_keys = create_local_dataframe(
        facts.sparkSession, salt_counts, "_key BIGINT, _salts INT"
    )
    return (
        _add_salt_columns(facts, on, hot_keys, _salt=_assign_salt("_salts", facts)),
        _add_salt_columns(dimension, on, hot_keys, _salt=_explode_salts("_salts")),
        [*on, "_salt"],
    )


def _find_hot_keys(census: DataFrame, on: Sequence[str]) -> list[Row]:
    """Return the hash and estimated row count of each key frequent enough to salt."""
    if estimate_input_bytes(census) < CENSUS_MIN_BYTES:
        return []
    return (
        _sample_keys(census, on, weight="size")
        .groupBy("_key")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"))
        .take(HOT_KEY_LIMIT)
    )


def _find_multi_tile_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[Row]:
    """Return the hash and estimated left and right row counts of keys that span multiple tiles.

    Includes keys that are frequent on one side and absent from the other: they produce no matches,
    but their rows would still be sorted in a single task.
    """
    return (
        _sample_keys(left, on, weight="m")
        .unionByName(_sample_keys(right, on, weight="n"), allowMissingColumns=True)
        .groupBy("_key")
        .agg(*(F.zeroifnull(F.sum(side)).alias(side) for side in ("m", "n")))
        .filter(F.greatest("m", "n") > TILE_SIDE)
        .orderBy(((F.col("m") + 1.0) * (F.col("n") + 1.0)).desc())
        .take(HOT_KEY_LIMIT)
    )


def _sample_keys(rows: DataFrame, on: Sequence[str], weight: str) -> DataFrame:
    """Sample key hashes, weighting each by the inverse of the sampling fraction."""
    sample = rows.sample(fraction=CENSUS_FRACTION, seed=0)
    return sample.select(_key_hash(on), F.lit(round(1 / CENSUS_FRACTION)).alias(weight))


def _add_salt_columns(
    rows: DataFrame, on: Sequence[str], hot: DataFrame, **salt_cols: Column
) -> DataFrame:
    joined = rows.select("*", _key_hash(on)).join(F.broadcast(hot), "_key", "left")
    return joined.withColumns(salt_cols).drop(*hot.columns)


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*quote_all(on)).alias("_key")


def _assign_salt(salt_count_col: str, rows: DataFrame) -> Column:
    salt = F.pmod(F.xxhash64(*quote_all(rows.columns)), salt_count_col).cast("int")
    return F.when(F.col(salt_count_col) > 1, salt).otherwise(0)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))


def _compute_salt_count(rows: int, rows_per_salt: int) -> int:
    return min(max(ceil(rows / rows_per_salt), 1), MAX_SALTS)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size from JVM plan statistics, which PySpark does not expose."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
