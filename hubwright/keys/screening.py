"""Narrowing down which columns and column sets deserve an exact count."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hubwright.functions.columns import any_of
from hubwright.keys.profiling import (
    TableKey,
    estimated_profile,
    exact_profile,
    single_columns,
)
from hubwright.keys.settings import DiscoverySettings
from hubwright.sources.tables import Tables, local_frame, session_of

_ESTIMATES = """table_name STRING, key_columns ARRAY<STRING>, total_rows BIGINT,
                null_rows BIGINT, approx_distinct BIGINT"""


def screen_columns(tables: Tables, settings: DiscoverySettings) -> DataFrame:
    """Estimate every column's distinct values and shortlist those that could be a key alone."""
    estimates = estimated_profile(
        tables, single_columns(tables), settings.estimate_error, settings.batch_size
    )
    is_nearly_unique = (
        F.col("approx_distinct") / F.col("total_rows") >= settings.shortlist_ratio
    )
    return estimates.select(
        "table_name",
        F.get("key_columns", 0).alias("column_name"),
        "total_rows",
        "null_rows",
        "approx_distinct",
        ((F.col("null_rows") == 0) & is_nearly_unique).alias("shortlisted"),
    )


def rank_columns(tables: Tables, settings: DiscoverySettings) -> DataFrame:
    """Every column's exact profile, with its `position` among those to build composites from.

    Identifier-like names come first, then the more distinct columns. The position is null for a
    column that is not chosen.
    """
    name = F.get("key_columns", 0)
    identifier_like = any_of(map(F.lower(name).contains, settings.name_patterns))
    qualifies = identifier_like | (
        F.col("uniqueness_ratio") >= settings.min_column_ratio
    )
    place = F.row_number().over(
        Window.partitionBy("table_name").orderBy(
            ~identifier_like, F.desc("uniqueness_ratio"), name
        )
    )
    return exact_profile(tables, single_columns(tables)).withColumns(
        {
            "column_name": name,
            "identifier_like": identifier_like,
            "position": F.when(
                qualifies & (place <= settings.combination_limit), place
            ),
        }
    )


def composites(columns: Iterable[Row], sizes: Iterable[int]) -> list[tuple[Row, ...]]:
    """Sets of each table's chosen columns, by position, from the rows of `rank_columns`.

    A column that is a perfect key alone is left out, since no set with it can be minimal.
    """
    chosen: dict[str, list[Row]] = {}
    for column in sorted((c for c in columns if c.position), key=lambda c: c.position):
        if column.null_rows or column.distinct_values < column.total_rows:
            chosen.setdefault(column.table_name, []).append(column)
    return [
        members
        for size in sizes
        for table in sorted(chosen)
        for members in combinations(chosen[table], size)
    ]


def as_key(members: Sequence[Row]) -> TableKey:
    return members[0].table_name, tuple(member.column_name for member in members)


def estimate(
    tables: Tables, keys: Sequence[TableKey], settings: DiscoverySettings
) -> list[Row]:
    """One row of estimates per key."""
    if not keys:
        return []
    return estimated_profile(
        tables, keys, settings.estimate_error, settings.batch_size
    ).collect()


def promising(estimates: Iterable[Row], settings: DiscoverySettings) -> list[TableKey]:
    """The keys whose estimates leave them a chance of passing an exact count."""
    return sorted(
        (row.table_name, tuple(row.key_columns))
        for row in estimates
        if not row.null_rows
        and settings.could_pass(row.approx_distinct, row.total_rows)
    )


def screen_pairs(tables: Tables, settings: DiscoverySettings) -> DataFrame:
    """Estimate all pairs of the chosen columns, and count only the promising ones exactly."""
    pairs = composites(rank_columns(tables, settings).collect(), [2])
    estimates = estimate(tables, list(map(as_key, pairs)), settings)
    screened = local_frame(session_of(tables), estimates, _ESTIMATES)
    if shortlist := promising(estimates, settings):
        confirmed = (
            exact_profile(tables, shortlist)
            .filter(F.col("uniqueness_ratio") >= settings.threshold)
            .select("table_name", "key_columns", "distinct_values")
        )
        screened = screened.join(confirmed, ["table_name", "key_columns"], "left")
    else:
        screened = screened.withColumn("distinct_values", F.lit(None).cast("bigint"))
    return screened.selectExpr(
        "table_name",
        "key_columns[0] AS column_a",
        "key_columns[1] AS column_b",
        "total_rows",
        "null_rows",
        "approx_distinct",
        "distinct_values IS NOT NULL AS confirmed",
        "distinct_values",
    )
