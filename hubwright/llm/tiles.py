"""Compare selected members of a group with the whole group, using tiling to bound task size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.llm.tasks import Batches, Columns, split_batch_by_keys, map_groups
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize


def map_tiles(
    members: DataFrame,
    group: str,
    member: str,
    is_row: Column,
    share: Column,
    work: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Call `work(rows, columns)` on each tile of a group's pairwise comparison matrix.

    Each member matching `is_row` is paired exactly once with every member of its group. `share` is
    the fraction of one side of a tile that a member occupies. Members are assigned by a hash of
    their id, so partitioning is deterministic across task retries. `members` is scanned several
    times.
    """

    def process_tile(_: tuple, batches: Batches) -> Iterator[Columns]:
        sides = list(split_batch_by_keys(pa.concat_batches(batches), ["_is_column"]))
        if len(sides) == 2:
            yield from work(*sides)

    def hash_to_bucket(count_column: str) -> Column:
        return F.pmod(F.xxhash64(member), count_column)

    def explode_buckets(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    grid_sizes = members.groupBy(group).agg(
        F.ceil(F.sum(F.when(is_row, share))).alias("_rows"),
        F.ceil(F.sum(share)).alias("_columns"),
    )
    members = lookup_join(
        members, materialize(grid_sizes.filter("_rows > 0"), "grids"), [group]
    )
    row_exprs = {
        "_row": hash_to_bucket("_rows"),
        "_column": explode_buckets("_columns"),
        "_is_column": F.lit(False),
    }
    column_exprs = {
        "_row": explode_buckets("_rows"),
        "_column": hash_to_bucket("_columns"),
        "_is_column": F.lit(True),
    }
    tiled_members = (
        members.filter(is_row)
        .withColumns(row_exprs)
        .unionByName(members.withColumns(column_exprs))
    )
    return map_groups(
        tiled_members,
        [group, "_row", "_column"],
        process_tile,
        ddl,
        order=["_is_column"],
    )
