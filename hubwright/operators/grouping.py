"""Union and deduplication helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import quote_all


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` and then the other columns, nulls first.

    Unlike `dropDuplicates`, the result is deterministic regardless of input order. Partial
    aggregation shuffles only one row per key from each partition, so hot keys stay cheap.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    min_row = F.expr(f"min(struct({', '.join(quote_all(sort_cols))})) AS _least")
    first_rows = df.groupBy(*quote_all(keys)).agg(min_row)
    return first_rows.selectExpr(
        *(
            quoted if name in keys else f"_least.{quoted}"
            for name, quoted in zip(df.columns, quote_all(df.columns))
        )
    )
