"""Audit queries over a directory of tables (`<name>.parquet`)."""

from pyspark.sql import DataFrame, SparkSession

from hubwright.audit import deliveries, quality, shape
from hubwright.operators.grouping import union_all
from hubwright.sources.datasets import (
    DATASETS,
    GRAIN_KEYS,
    INTERNAL_TABLES,
    SOURCE_EXPORTS,
)
from hubwright.sources.scratch import new_scratch_schema
from hubwright.sources.tables import read_table, read_tables

_ALL_TABLES = (*DATASETS, *SOURCE_EXPORTS, *INTERNAL_TABLES)


def bronze_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value rescued during ingestion."""
    return deliveries.extract_rescued_values(read_tables(spark, data_dir, DATASETS))


def payments_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze payments with rescued values restored, so totals can include them.

    `_ingested_at` is kept to distinguish a corrected amount from the one it replaces.
    """
    restored_df = deliveries.restore_rescued_values(
        read_table(spark, data_dir, "erp_payments")
    )
    lineage_columns = {name for name in restored_df.columns if name.startswith("_")}
    return restored_df.drop(*lineage_columns - {"_ingested_at"})


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every Bronze row as accepted or quarantined, and return each row's failed columns."""
    target = new_scratch_schema(spark, "quality")
    quality.run_quality_gate(read_tables(spark, data_dir, DATASETS), target)
    return union_all(
        quality.read_validation_results(target, name) for name in DATASETS
    ).drop("source_date")


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row counts and ingestion delay, and any earlier file it duplicates."""
    return deliveries.audit_files(read_tables(spark, data_dir, DATASETS))


def dataset_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every table."""
    return shape.get_table_shapes(read_tables(spark, data_dir, _ALL_TABLES))


def dataset_previews(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return up to ten arbitrary rows from every table."""
    return shape.preview_tables(read_tables(spark, data_dir, _ALL_TABLES))


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts to show the grain of the customer and order sources."""
    return shape.key_counts(read_tables(spark, data_dir, GRAIN_KEYS), GRAIN_KEYS)


def duplicate_payment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment keys that occur more than once in Bronze."""
    payments_df = read_table(spark, data_dir, "erp_payments")
    return shape.find_duplicate_keys(payments_df, DATASETS["erp_payments"].key)
