"""Foreign key discovery for id columns, based on value containment alone."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions.columns import (
    struct_array_literal,
    explode_records,
    quote,
    record,
)
from hubwright.functions.hashing import normalized
from hubwright.operators.grouping import union_all
from hubwright.sources.tables import Tables

ID_SUFFIX = "_id"
_WORD_BITS = 64


class _IdColumn(NamedTuple):
    table_name: str
    column_name: str
    is_key: bool


def compute_key_containment(tables: Tables, parent_tables: Iterable[str]) -> DataFrame:
    """Count the distinct values of each id column that occur in each other parent table's key.

    A parent's key is its first column. No joins are needed: one shuffle builds a bitmask per value
    of the columns that contain it, and the remaining steps aggregate the few distinct masks.
    """
    parent_keys = {(name, tables[name].columns[0]) for name in parent_tables}
    columns = [
        _IdColumn(name, column, (name, column) in parent_keys)
        for name, df in tables.items()
        for column in df.columns
        if column.endswith(ID_SUFFIX) or (name, column) in parent_keys
    ]
    child = F.col("child")

    def is_parent_or_self(other: Column) -> Column:
        """Match other tables' keys, plus the child column itself to get its distinct count."""
        return (other == child) | (
            other["is_key"] & (other["table_name"] != child["table_name"])
        )

    return (
        _count_values_by_column_set(tables, columns)
        .withColumn("child", F.explode("holders"))
        .filter(child["column_name"].endswith(ID_SUFFIX))
        .withColumn("parent", F.explode(F.filter("holders", is_parent_or_self)))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
        .withColumn(
            "child_values", F.max("shared_values").over(Window.partitionBy("child"))
        )
        .filter("parent <> child")
        .selectExpr(
            "child.table_name AS child_table",
            "child.column_name AS child_column",
            "parent.table_name AS parent_table",
            "parent.column_name AS parent_column",
            "child_values",
            "shared_values",
            "shared_values / child_values AS containment",
        )
    )


def _count_values_by_column_set(
    tables: Tables, columns: Sequence[_IdColumn]
) -> DataFrame:
    """Count distinct values, grouped by the set of columns (`holders`) that contain them."""

    def unpivot_id_columns(table_name: str) -> DataFrame:
        indexed_values = (
            record(number=F.lit(index), value=normalized(quote(column.column_name)))
            for index, column in enumerate(columns)
            if column.table_name == table_name
        )
        return (
            tables[table_name]
            .select(explode_records(indexed_values))
            .filter("value <> ''")
        )

    def word_index(index: Column) -> Column:
        return F.floor(index / _WORD_BITS).cast("int")

    def is_bit_set(_: Column, index: Column) -> Column:
        return F.getbit(F.get("mask", word_index(index)), index % _WORD_BITS) == 1

    bit = F.expr(f"shiftleft(1L, number % {_WORD_BITS})")
    mask_words = [
        F.bit_or(F.when(word_index(F.col("number")) == word, bit).otherwise(0))
        for word in range(len(columns) // _WORD_BITS + 1)
    ]
    column_metadata = struct_array_literal(
        (column._asdict() for column in columns),
        "table_name string, column_name string, is_key boolean",
    )
    return (
        union_all(
            map(
                unpivot_id_columns,
                dict.fromkeys(column.table_name for column in columns),
            )
        )
        .groupBy("value")
        .agg(F.array(*mask_words).alias("mask"))
        .groupBy("mask")
        .count()
        .select(F.filter(column_metadata, is_bit_set).alias("holders"), "count")
    )
