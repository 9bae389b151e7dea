"""Compute distinct and null counts for many column sets across tables in one aggregation.

Each row is exploded into one narrow row per column set. This keeps the plan size independent of
the number of sets, whereas one distinct aggregate per set would make it grow quadratically.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from hubwright.functions.columns import any_of, struct_array_literal, map_lookup, quote
from hubwright.operators.grouping import union_all
from hubwright.sources.tables import Tables

Key = tuple[str, ...]
TableKey = tuple[str, Key]

SNAPSHOT_COLUMN = "_source_date"

# Load metadata added by some sources; it describes the load rather than the record.
_LOAD_COLUMNS = ("load_datetime", "batch_id", "record_source")
_NON_KEY_TYPES = (
    BooleanType,
    FloatType,
    DoubleType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)


@dataclass(frozen=True)
class Snapshots:
    """The rows and date of each table's latest snapshot. The date is None for undated tables."""

    rows: Tables
    dates: Mapping[str, date | None]

    def date_of(self, table_name_column: str) -> Column:
        """Look up the snapshot date for the table name in the given column."""
        return map_lookup(table_name_column, self.dates).cast("date")


def get_latest_snapshots(tables: Tables) -> Snapshots:
    """Filter each table to its latest source date, using a literal to enable data skipping."""
    latest_dates = dict.fromkeys(tables)
    snapshot_col = F.col(SNAPSHOT_COLUMN)
    date_dfs = [
        df.select(F.lit(name).alias("table_name"), snapshot_col)
        for name, df in tables.items()
        if SNAPSHOT_COLUMN in df.columns
    ]
    if date_dfs:
        latest_dates |= dict(
            union_all(date_dfs).groupBy("table_name").agg(F.max(snapshot_col)).collect()
        )
    snapshots = {
        name: (
            tables[name].filter(snapshot_col == latest_date)
            if latest_date
            else tables[name]
        )
        for name, latest_date in latest_dates.items()
    }
    return Snapshots(snapshots, latest_dates)


def list_single_column_candidates(tables: Tables) -> list[TableKey]:
    """List candidate key columns, excluding metadata, boolean, float and nested columns."""
    return [
        (name, (field.name,))
        for name, df in tables.items()
        for field in df.schema
        if not field.name.startswith("_")
        and field.name not in _LOAD_COLUMNS
        and not isinstance(field.dataType, _NON_KEY_TYPES)
    ]


def compute_exact_profile(
    tables: Tables, keys: Sequence[TableKey], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, distinct values (including null) and rows with nulls per key and `by` group."""
    total_rows = F.sum("count")
    distinct_values = F.count("*")
    counts = (
        _explode_key_values(tables, keys, _text_sql, len(keys), by)
        .groupBy(*_part_names(keys), "key_no", "has_null", *by)
        .count()
        .groupBy("key_no", *by)
        .agg(
            total_rows.alias("total_rows"),
            distinct_values.alias("distinct_values"),
            F.sum(F.when(F.col("has_null"), F.col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            (distinct_values / total_rows).alias("uniqueness_ratio"),
        )
    )
    return _attach_key_names(counts, keys)


def compute_approx_profile(
    tables: Tables, keys: Sequence[TableKey], relative_error: float, batch_size: int
) -> DataFrame:
    """Profile keys like `compute_exact_profile`, estimating distinct counts as `approx_distinct`.

    Shuffles one small sketch per key and task. `relative_error` is the relative standard error.
    Each scan builds at most `batch_size` sketches.
    """
    key_hash = F.xxhash64(*map(F.zeroifnull, _part_names(keys)))
    sketch = F.hll_sketch_agg(key_hash, sketch_precision(relative_error))
    counts = (
        _explode_key_values(tables, keys, _hash_sql, batch_size)
        .groupBy("key_no")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("has_null").alias("null_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )
    return _attach_key_names(counts, keys)


def validate_keys_by_snapshot(
    tables: Tables, keys: Sequence[TableKey], threshold: float
) -> DataFrame:
    """Check that each key is non-null and meets the uniqueness threshold in each dated snapshot."""
    has_snapshot_date = F.isnotnull(SNAPSHOT_COLUMN)
    dated_tables = {name: tables[name].filter(has_snapshot_date) for name in dict(keys)}
    return compute_exact_profile(dated_tables, keys, by=[SNAPSHOT_COLUMN]).select(
        "table_name",
        "key_columns",
        F.col(SNAPSHOT_COLUMN).alias("snapshot_date"),
        F.col("total_rows").alias("snapshot_rows"),
        "distinct_values",
        "null_rows",
        ((F.col("null_rows") == 0) & (F.col("uniqueness_ratio") >= threshold)).alias(
            "valid"
        ),
    )


def sketch_precision(relative_error: float) -> int:
    """Return the HyperLogLog precision (log2 of the bucket count) for a relative standard error."""
    return min(max(ceil(log2((1.04 / relative_error) ** 2)), 4), 21)


def _explode_key_values(
    tables: Tables,
    keys: Sequence[TableKey],
    encode: Callable[[StructField], str],
    batch_size: int,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode each input row into one (key_no, has_null, part_0, ...) row per key of its table."""
    parts = [
        F.get("cells", F.get("positions", n)) for n in range(len(_part_names(keys)))
    ]
    has_null = any_of(
        (F.size("positions") > n) & F.isnull(part) for n, part in enumerate(parts)
    )
    return union_all(
        _iter_batch_scans(tables, keys, encode, batch_size, passthrough_columns)
    ).select(
        *passthrough_columns,
        "key_no",
        has_null.alias("has_null"),
        *(part.alias(name) for part, name in zip(parts, _part_names(keys))),
    )


def _iter_batch_scans(
    tables: Tables,
    keys: Sequence[TableKey],
    encode: Callable[[StructField], str],
    batch_size: int,
    passthrough_columns: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield one scan per table and key batch, with encoded `cells` and each key's `positions`."""
    for name, df in tables.items():
        indexed_keys = [
            (index, key) for index, (table, key) in enumerate(keys) if table == name
        ]
        for start in range(0, len(indexed_keys), batch_size):
            batch = indexed_keys[start : start + batch_size]
            columns = list(dict.fromkeys(column for _, key in batch for column in key))
            cells_sql = ", ".join(encode(df.schema[column]) for column in columns)
            key_positions = struct_array_literal(
                (
                    {"key_no": n, "positions": list(map(columns.index, key))}
                    for n, key in batch
                ),
                "key_no int, positions array<int>",
            )
            yield df.selectExpr(
                *passthrough_columns, f"array({cells_sql}) AS cells"
            ).select("*", F.inline(key_positions))


def _attach_key_names(counts: DataFrame, keys: Sequence[TableKey]) -> DataFrame:
    key_names = struct_array_literal(
        ({"table_name": table, "key_columns": key} for table, key in keys),
        "table_name string, key_columns array<string>",
    )
    named_counts = counts.withColumn("key", F.get(key_names, "key_no"))
    return named_counts.select("key.*", "*").drop("key", "key_no")


def _part_names(keys: Sequence[TableKey]) -> list[str]:
    if not keys:
        raise ValueError("There are no columns to profile")
    return [f"part_{n}" for n in range(max(len(key) for _, key in keys))]


def _text_sql(field: StructField) -> str:
    """Build SQL that encodes values as strings that are equal if and only if the values are.

    Timestamps use epoch microseconds because local times can be ambiguous.
    """
    if isinstance(field.dataType, TimestampType):
        return f"string(unix_micros({quote(field.name)}))"
    return f"string({quote(field.name)})"


def _hash_sql(field: StructField) -> str:
    """Build SQL that hashes a column, preserving nulls."""
    return f"nvl2({quote(field.name)}, xxhash64({quote(field.name)}), NULL)"
