"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 16

# Performance tuning only: job results do not depend on these settings.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run executes many similar query plans. These settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoids a shuffle when a satellite bucketed by hash key is joined on (hash key, timestamp).
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "hubwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned SparkSession. Omit `master` when using spark-submit.

    `SQL_DEFAULTS` apply only to keys not set by `settings` or the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | None) -> Iterator[None]:
    """Temporarily override a session config within a `with` block. No-op if `value` is None."""
    if value is None:
        yield
        return
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def map_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    needs: Callable[[Item], Collection[Item]] = lambda item: (),
) -> list[Result]:
    """Run `job` on all items concurrently, so one table's straggler tasks do not idle the cluster.

    `needs` returns the earlier items that must succeed before an item starts. All jobs finish
    before the first failure is raised. Jobs inherit the caller's job group and tags, so
    cancelling the caller also cancels them.
    """

    def run_job(item: Item, dependencies: list[Future]) -> Result:
        for future in dependencies:
            future.result()
        return job(item)

    submitted: list[tuple[Item, Future]] = []
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        for item in items:
            dependencies = [
                future for prior_item, future in submitted if prior_item in needs(item)
            ]
            submitted.append(
                (
                    item,
                    pool.submit(
                        inheritable_thread_target(spark)(run_job), item, dependencies
                    ),
                )
            )
    return [future.result() for _, future in submitted]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently. See `map_in_parallel`."""
    return map_in_parallel(spark, lambda job: job(), jobs)
