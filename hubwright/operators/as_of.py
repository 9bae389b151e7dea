"""As-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubwright.operators.skew import salt_hot_keys


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    fact_time_col: str,
    version_time_col: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's timestamp.

    Facts with a null timestamp or no matching version get nulls. Facts and versions are unioned
    and sorted into one timeline per key, which avoids join fan-out. Hot keys are salted, with all
    their versions replicated to each salt. `key_source` is sampled to detect hot keys; see `census`
    in `skew.lookup_join`.
    """
    fact_columns = facts.columns
    version = F.struct(*(name for name in versions.columns if name not in on))
    versions = versions.dropna(subset=[*on, version_time_col])
    facts, versions, keys = salt_hot_keys(facts, versions, on, key_source)
    timeline = facts.withColumn("_time", F.col(fact_time_col)).unionByName(
        versions.select(
            *keys, F.col(version_time_col).alias("_time"), version.alias("_version")
        ),
        allowMissingColumns=True,
    )
    is_fact = F.isnull("_version")
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_first("_time"), is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(as_of_window)
        )
        .filter(is_fact)
        .select(*fact_columns, "_in_force.*")
    )
