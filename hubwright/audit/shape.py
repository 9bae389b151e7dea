"""The size and grain of tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote, quote_all, record
from hubwright.operators.grouping import union_all
from hubwright.sources.tables import Tables, local_frame, session_of

PREVIEW_ROWS = 10


def table_shapes(tables: Tables) -> DataFrame:
    """Each table's rows and top-level columns, in one pass that reads no column."""
    shapes = [(name, len(rows.columns), 0) for name, rows in tables.items()]
    # A zero for each table, so that an empty one is listed too.
    zeros = local_frame(
        session_of(tables), shapes, "dataset STRING, column_count INT, n INT"
    )
    ones = (
        tables[name].select(F.lit(name), F.lit(width), F.lit(1)).toDF(*zeros.columns)
        for name, width, _ in shapes
    )
    return (
        union_all([zeros, *ones])
        .groupBy("dataset", "column_count")
        .agg(F.sum("n").alias("row_count"))
        .select("dataset", "row_count", "column_count")
    )


def previews(tables: Tables, size: int = PREVIEW_ROWS) -> dict[str, DataFrame]:
    """Any few rows of each table."""
    return {name: rows.limit(size) for name, rows in tables.items()}


def key_counts(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Row count, exact distinct values and nulls of the named columns of each table."""

    def counts(column: str) -> Column:
        return record(
            column_name=F.lit(column),
            row_count=F.count("*"),
            distinct_values=F.count_distinct(quote(column)),
            null_rows=F.count_if(F.isnull(quote(column))),
        )

    return union_all(
        tables[name]
        .agg(F.array(*map(counts, columns)).alias("counts"))
        .select(F.lit(name).alias("dataset"), F.inline("counts"))
        for name, columns in keys.items()
    )


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys that occur in more than one row, the most repeated first."""
    counts = rows.groupBy(*quote_all(key)).agg(F.count("*").alias("row_count"))
    return counts.filter("row_count > 1").orderBy(F.desc("row_count"), *quote_all(key))
