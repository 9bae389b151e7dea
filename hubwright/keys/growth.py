"""Estimate business key growth per dataset from small, mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions.clock import utc_literal
from hubwright.functions.columns import quote
from hubwright.functions.hashing import normalized
from hubwright.functions.text import null_if_empty
from hubwright.keys.profiling import sketch_precision
from hubwright.operators.grouping import union_all
from hubwright.sources.catalog import Table
from hubwright.sources.tables import Tables

ESTIMATE_ERROR = 0.01


def append_ingestion_sketches(bronze: Tables, sketch_table: Table) -> None:
    """Append sketches for unprocessed ingestion runs, including backfills.

    For runs already processed, only the ingestion timestamp is read, and their rows no longer
    need to exist. Each table's first column is used as its key.
    """
    runs = union_all(
        bronze[name].select(F.lit(name).alias("table_name"), "_ingested_at")
        for name in bronze
    )
    new_runs = None
    if sketch_table.exists():
        processed_runs = sketch_table.read().select(
            "table_name", F.explode("covered_runs")
        )
        new_runs = runs.distinct().subtract(processed_runs).collect()

    def select_new_keys(name: str) -> DataFrame:
        df = bronze[name]
        if new_runs is not None:
            timestamps = [
                utc_literal(timestamp) for table, timestamp in new_runs if table == name
            ]
            df = df.filter(F.col("_ingested_at").isin(timestamps))
        key = normalized(quote(df.columns[0]))
        return df.select(
            F.lit(name).alias("table_name"), "_ingested_at", key.alias("key")
        )

    sketch = F.hll_sketch_agg(null_if_empty("key"), sketch_precision(ESTIMATE_ERROR))
    daily_sketches = (
        union_all(map(select_new_keys, bronze))
        .groupBy("table_name", F.to_date("_ingested_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.collect_set("_ingested_at").alias("covered_runs"),
            sketch.alias("sketch"),
        )
    )
    sketch_table.append(daily_sketches)


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Return daily row counts with daily and cumulative distinct key estimates per table."""
    daily_sketches = sketches.groupBy("table_name", "load_date").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sketches.select(
        "table_name",
        "load_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "approx_keys_to_date"
        ),
    )
