"""Key analysis queries over a directory of tables (`<name>.parquet`)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubwright.keys import growth, profiling, review, screening
from hubwright.keys.containment import compute_key_containment
from hubwright.keys.discovery import discover_keys
from hubwright.keys.registry import KeyRegistry
from hubwright.keys.settings import DiscoverySettings
from hubwright.sources.datasets import DATASETS, SOURCE_EXPORTS
from hubwright.sources.scratch import new_scratch_schema
from hubwright.sources.tables import read_tables

# Schema name used for these tables in stored analyses and review requests.
SOURCE_SCHEMA = "bronze"

DEFAULT_SEARCH = DiscoverySettings()
WIDE_SEARCH = DiscoverySettings(max_columns=3, threshold=0.99, min_column_ratio=0)
WIDE_SEARCH_TABLES = (
    "order_items",
    "source_customers",
    "erp_payments",
    "loyalty_customers",
)

_ANALYSIS_COLUMNS = ("analysis_id", "analyzed_at", "source_schema")


def key_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact uniqueness and null counts for candidate columns in each latest snapshot."""
    latest = _read_latest_snapshots(spark, data_dir)
    return profiling.compute_exact_profile(
        latest.rows, profiling.list_single_column_candidates(latest.rows)
    ).select(
        "table_name",
        F.get("key_columns", 0).alias("column_name"),
        latest.date_of("table_name").alias("snapshot_date"),
        "total_rows",
        "distinct_values",
        "null_rows",
        "uniqueness_ratio",
    )


def key_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen candidate columns over the full history using cheap approximate distinct counts."""
    return screening.screen_columns(
        read_tables(spark, data_dir, DATASETS), DEFAULT_SEARCH
    )


def key_combination_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's top-ranked columns for building composite keys."""
    return (
        screening.rank_columns(
            _read_latest_snapshots(spark, data_dir).rows, DEFAULT_SEARCH
        )
        .filter("position IS NOT NULL")
        .select(
            "table_name",
            "column_name",
            "position",
            "identifier_like",
            "uniqueness_ratio",
        )
    )


def key_pair_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen column pairs by estimated cardinality and confirm the shortlist with exact counts."""
    return screening.screen_pairs(
        _read_latest_snapshots(spark, data_dir).rows, DEFAULT_SEARCH
    )


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze table's candidate business keys after storing them in a new registry."""
    registry = KeyRegistry(new_scratch_schema(spark, "metadata"))
    registry.record(
        discover_keys(read_tables(spark, data_dir, DATASETS)), SOURCE_SCHEMA
    )
    return registry.candidates().drop(*_ANALYSIS_COLUMNS, "snapshot_date", "null_rows")


def key_minimal_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal keys of up to three columns for tables with composite keys."""
    return discover_keys(
        read_tables(spark, data_dir, WIDE_SEARCH_TABLES), WIDE_SEARCH
    ).select(
        "table_name",
        "rank",
        "key_columns",
        "key_size",
        "uniqueness_ratio",
        "stability_ratio",
        "score",
        "classification",
    )


def key_snapshot_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table's declared business key against every daily snapshot."""
    declared_keys = [(name, dataset.key) for name, dataset in DATASETS.items()]
    bronze = read_tables(spark, data_dir, DATASETS)
    snapshots = profiling.validate_keys_by_snapshot(
        bronze, declared_keys, DEFAULT_SEARCH.threshold
    )
    stability = F.avg(F.col("valid").cast("double")).over(
        Window.partitionBy("table_name")
    )
    return snapshots.withColumn("stability_ratio", stability).drop("key_columns")


def key_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one review request per table from its candidate key metadata."""
    candidates = discover_keys(read_tables(spark, data_dir, DATASETS))
    return review.build_review_requests(candidates, DATASETS, SOURCE_SCHEMA)


def key_model_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a key per table. `answered_by` is the model name, or 'rules' if none is used."""
    registry = KeyRegistry(new_scratch_schema(spark, "metadata"))
    analysis = registry.record(
        discover_keys(read_tables(spark, data_dir, DATASETS)), SOURCE_SCHEMA
    )
    return registry.recommend(analysis, DATASETS).drop(*_ANALYSIS_COLUMNS)


def key_reference_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover foreign keys among id columns, to help model links and their contexts."""
    tables = read_tables(spark, data_dir, [*DATASETS, *SOURCE_EXPORTS])
    single_key_tables = [
        name for name, dataset in DATASETS.items() if len(dataset.key) == 1
    ]
    return compute_key_containment(tables, [*single_key_tables, "source_customers"])


def key_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per dataset, for sizing hubs."""
    sketch_table = new_scratch_schema(spark, "metadata").table("daily_key_sketches")
    growth.append_ingestion_sketches(
        read_tables(spark, data_dir, DATASETS), sketch_table
    )
    return growth.estimate_key_growth(sketch_table.read())


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> profiling.Snapshots:
    return profiling.get_latest_snapshots(read_tables(spark, data_dir, DATASETS))
