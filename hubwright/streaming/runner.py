"""Shared options and helpers for running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hubwright.session import setting

# By default, Spark skips files a week older than the latest one it has seen. Late-arriving files
# may keep their original modification time, so the age limit is effectively disabled.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def run_until_caught_up(
    stream_df: DataFrame,
    checkpoint_path: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Process all data available since the last checkpoint, then stop.

    An interrupted batch is replayed with the same batch ID, so `handle_batch` must be idempotent.
    `state_partitions` is fixed by the checkpoint's first run and defaults to the session's number
    of shuffle partitions.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    with setting(
        stream_df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
