"""Audits of delivered files, based on Bronze lineage columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hubwright.functions.columns import quote, quote_all, record
from hubwright.functions.parsing import json_members
from hubwright.operators.grouping import union_all
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import source_columns
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import Tables

# Number of independent sums of 64-bit row hashes in a file's content fingerprint.
FINGERPRINT_HASH_COUNT = 3

_FINGERPRINT_COLUMNS = [f"word_{n}" for n in range(FINGERPRINT_HASH_COUNT)]


def count_daily_ingestion(bronze: Tables) -> DataFrame:
    """Count ingested rows and distinct ids per dataset and source date."""
    ids_df = union_all(
        df.select(
            F.lit(table_name),
            "_source_date",
            "_source_system",
            "_source_entity",
            F.col(quote(df.columns[0])).cast("string"),
        ).toDF("table_name", "source_date", "source_system", "source_entity", "id")
        for table_name, df in bronze.items()
    )
    return ids_df.groupBy(
        "table_name", "source_date", "source_system", "source_entity"
    ).agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("key_count"))


def extract_rescued_values(bronze: Tables) -> DataFrame:
    """Return one row per value in `_rescued_data`, with its business key and source file.

    Rescued data that is not a JSON object is returned whole, with a null column name.
    """
    rescued_df = union_all(
        df.filter("_rescued_data IS NOT NULL")
        .select(
            F.lit(table_name),
            F.col(quote(df.columns[0])).cast("string"),
            "_source_file",
            "_source_date",
            "_rescued_data",
        )
        .toDF("table_name", "business_key", "source_file", "source_date", "text")
        for table_name, df in bronze.items()
    )
    raw_text_fallback = F.array(record(name=F.lit(None).cast("string"), value="text"))
    members = F.inline(F.coalesce(json_members("text"), raw_text_fallback))
    return (
        rescued_df.select("*", members.alias("column_name", "rescued_value"))
        .filter("column_name IS DISTINCT FROM '_file_path'")
        .drop("text")
    )


def restore_rescued_values(df: DataFrame) -> DataFrame:
    """Fill nulls in string columns with their raw rescued values and add `restored_columns`.

    Strings can hold any value, so no casting or inference is needed. Other columns are unchanged.
    """

    def get_rescued_value(name: str) -> Column:
        return F.get(F.filter("_members", lambda member: member["name"] == name), 0)[
            "value"
        ]

    string_columns = [
        name for name in source_columns(df) if df.schema[name].dataType == StringType()
    ]
    rescued_values = {
        name: F.when(F.isnull(quote(name)), get_rescued_value(name))
        for name in string_columns
    }
    restored_columns = F.array(
        *(F.when(value.isNotNull(), name) for name, value in rescued_values.items())
    )
    return (
        df.withColumn("_members", json_members("_rescued_data"))
        .withColumn("restored_columns", F.array_compact(restored_columns))
        .withColumns(
            {
                name: F.coalesce(quote(name), value)
                for name, value in rescued_values.items()
            }
        )
        .drop("_members")
    )


def audit_files(bronze: Tables) -> DataFrame:
    """Report each file's row counts and ingestion delay, and any earlier file it duplicates."""
    files_df = (
        union_all(_hash_rows(table_name, df) for table_name, df in bronze.items())
        .groupBy("table_name", F.col("_source_file").alias("source_file"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("_source_date").alias("source_date"),
            F.min("_ingested_at").alias("ingested_at"),
            F.count("_rescued_data").alias("rescued_rows"),
            F.concat_ws(
                ":", "table_name", F.count("*"), *map(F.sum, _FINGERPRINT_COLUMNS)
            ).alias("content"),
        )
    )
    files_df = materialize(files_df, "files")
    first_file = F.min_by("source_file", F.struct("ingested_at", "source_file"))
    originals_df = files_df.groupBy("content").agg(first_file.alias("original"))
    return lookup_join(files_df, originals_df, ["content"]).select(
        "table_name",
        "source_file",
        "row_count",
        "source_date",
        "ingested_at",
        F.datediff(F.to_date("ingested_at"), "source_date").alias("days_late"),
        "rescued_rows",
        F.nullif("original", "source_file").alias("repeat_of"),
    )


def _hash_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the row hashes that are summed into a file's fingerprint.

    The sums are order-independent, count duplicates, and allow partial aggregation before the
    shuffle. Spark's hash skips nulls, so a null indicator for each value is hashed as well.
    """
    values = [*map(F.col, quote_all(source_columns(df)))]
    content = F.struct(*map(F.isnull, values), *values)
    hashes = {
        name: F.xxhash64(F.lit(name), content).cast("decimal(28,0)")
        for name in _FINGERPRINT_COLUMNS
    }
    return df.withColumns({"table_name": F.lit(table_name), **hashes}).selectExpr(
        "table_name",
        "_source_file",
        "_source_date",
        "_ingested_at",
        "_rescued_data",
        *_FINGERPRINT_COLUMNS,
    )
