"""Tests for vault file compaction, using synthetic customer data."""

import pytest
from pyspark.sql import functions as F

from hubwright.sources.catalog import Schema
from hubwright.vault import model
from hubwright.vault.compaction import compact, compact_vault
from hubwright.vault.loader import load_increment, sightings, stage
from tests.comparing import assert_same_rows, collect_sorted_tuples

SATELLITE = model.SAT_CUSTOMER_CRM


@pytest.mark.parametrize("buckets", [None, 2])
def test_compaction_does_not_affect_rows_or_subsequent_loads(spark, schema, buckets):
    def load_day(day: int) -> None:
        batch = {SATELLITE.table: bronze_df.filter(F.day("_ingested_at") == day)}
        load_increment(SATELLITE, sightings(SATELLITE, batch), vault)

    vault = Schema(spark, schema.name, schema.location, buckets)
    bronze_df = spark.range(160).selectExpr(
        "'C' || id % 40 AS crm_customer_id",
        "IF(id % 2 = 0, 'home', 'town' || id DIV 40) AS city",
        "make_timestamp_ntz(2026, 7, int(id DIV 40) + 1, 0, 0, 0) AS _ingested_at",
    )
    for day in (1, 2, 3):
        load_day(day)
    [(table_name, files_before, files_after)] = collect_sorted_tuples(
        compact_vault(vault)
    )
    assert table_name == SATELLITE.name and files_before > files_after == (buckets or 1)
    assert collect_sorted_tuples(compact_vault(vault)) == [
        (table_name, files_after, files_after)
    ]
    load_day(4)

    actual_df = vault.table(table_name).read()
    expected_df = stage(SATELLITE, {SATELLITE.table: bronze_df})
    assert_same_rows(actual_df, expected_df)
    key_filter = F.col(SATELLITE.hash_key) == expected_df.first()[SATELLITE.hash_key]
    assert_same_rows(actual_df.filter(key_filter), expected_df.filter(key_filter))
    assert [table.name for table in spark.catalog.listTables(vault.name)] == [
        table_name
    ]


def test_compaction_range_partitions_large_table_by_key(spark, schema):
    table = schema.table("numbers")
    table.append(spark.range(3000).repartition(30))
    files_before, files_after = compact(table, ["id"], file_bytes=10_000)
    assert files_before == 30 and 1 < files_after < 15
    file_ranges_df = (
        table.read().groupBy("_metadata.file_name").agg(F.min("id"), F.max("id"))
    )
    bounds = [
        bound
        for key_range in collect_sorted_tuples(file_ranges_df.drop("file_name"))
        for bound in key_range
    ]
    assert bounds == sorted(bounds) and table.read().count() == 3000


def test_failed_rewrite_leaves_table_unchanged(spark, schema):
    table = schema.table("numbers")
    table.append(spark.range(10))
    with pytest.raises(Exception, match="stopped"):
        table.replace_files(
            table.read().filter(F.assert_true(F.col("id") < 9, "stopped").isNull())
        )
    assert_same_rows(table.read(), spark.range(10))
    assert len(spark.catalog.listTables(schema.name)) == 1
