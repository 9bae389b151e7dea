"""Row numbers and running totals without a window over an entire table or hot key.

Rows are range-partitioned into sorted partitions of similar size. Each partition is processed
independently and then offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubwright.sources.scratch import materialize
from hubwright.sources.tables import create_local_dataframe


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`, sorted ascending by `order_by`."""
    partitioned = _materialize_range_partitions(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = []
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_position))
        start += row_count
    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_slice INT, _shift BIGINT")
    )
    row_number = F.col("_position") + F.col("_shift")
    return partitioned.join(offsets_df, "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` per non-null key, including the current row."""
    partitioned = _materialize_range_partitions(df, [*keys, *order_by])
    group_cols = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one row per shuffle partition: only its first key can continue from an earlier one.
    offsets_df = (
        partitioned.groupBy(*group_cols)
        .agg(F.sum(value_col).alias("_total"))
        .select(*group_cols, F.sum("_total").over(preceding_window).alias("_carried"))
        .dropna(subset=["_carried"])
    )
    local_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.zeroifnull("_carried") + F.sum(F.zeroifnull(value_col)).over(local_window)
    return partitioned.join(F.broadcast(offsets_df), group_cols, "left").select(
        *df.columns, total.alias(output_col)
    )


def _materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize sorted range partitions, since range boundaries vary between executions."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "slices")
