"""Audit columns that track each vault row's load time and record source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from hubwright.functions.clock import as_utc, utc_now

AUDIT_COLUMNS = ("load_datetime", "record_source")


def audit_columns(df: DataFrame, fallback_source: str) -> list[Column]:
    """Derive `load_datetime` and `record_source` from the Bronze lineage columns.

    If the lineage columns are missing, default to the current time and `fallback_source`.
    """
    record_source = F.lit(fallback_source)
    if "_source_system" in df.columns:
        record_source = F.coalesce("_source_system", record_source)
    return [load_time(df).alias("load_datetime"), record_source.alias("record_source")]


def load_time(df: DataFrame) -> Column:
    """Return the ingestion time in UTC, or the current time if `_ingested_at` is missing."""
    if "_ingested_at" not in df.columns:
        return utc_now()
    if isinstance(df.schema["_ingested_at"].dataType, TimestampType):
        return as_utc("_ingested_at")
    return F.col("_ingested_at").cast("timestamp_ntz")
