"""Tests that incremental loads limit the data read and shuffled without changing results."""

import pytest
from pyspark.sql import functions as F

from hubwright.operators import narrowing
from hubwright.sources.snapshots import Snapshot
from hubwright.sources.tables import read_tables
from hubwright.vault import model
from hubwright.vault.loader import load_increment, load_object, sightings, stage
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_tuples


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(narrowing, "MIN_STORED_BYTES", 0)


@pytest.mark.usefixtures("as_if_large")
def test_batch_is_broadcast_only_within_key_limit(spark, monkeypatch):
    stored_df = spark.range(1000)
    batch_df = spark.range(998, 1003)
    broadcast_join_df = narrowing.filter_by_batch_keys(stored_df, batch_df, ["id"])
    monkeypatch.setattr(narrowing, "MAX_BATCH_KEYS", 4)
    shuffle_join_df = narrowing.filter_by_batch_keys(stored_df, batch_df, ["id"])
    assert "hashpartitioning" not in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    assert (
        collect_sorted_tuples(broadcast_join_df)
        == collect_sorted_tuples(shuffle_join_df)
        == [(998,), (999,)]
    )


def test_snapshot_limits_reads_to_two_rows_per_key(spark, schema):
    table = schema.table("versions")
    snapshot = Snapshot(table, "id", "turn")
    for version in range(6):
        table.append(spark.range(10).withColumn("turn", F.lit(version)))
        snapshot.fold_if_due()
        assert snapshot.recent_rows().count() <= 20
    assert collect_sorted_tuples(snapshot.newest_rows()) == [
        (key, 5) for key in range(10)
    ]
    assert snapshot.rows_needed_from(F.lit(5)).count() == 20
    assert snapshot.rows_needed_from(F.lit(4)).count() == 60
    table.overwrite(spark.range(1).withColumn("turn", F.lit(0)))
    assert collect_sorted_tuples(snapshot.newest_rows()) == [(0, 0)]


@pytest.mark.parametrize(
    "item",
    [
        model.HUB_ORDER,
        model.LINK_CUSTOMER_ORDER,
        model.SAME_AS_CUSTOMER,
        model.SAT_SELLER,
    ],
    ids=lambda item: item.name,
)
def test_replayed_increments_produce_same_keys_as_full_load(
    spark, odd_dir, schema, item
):
    def get_batch(first_day: int, last_day: int) -> dict:
        in_date_range = F.dayofyear("_ingested_at").between(first_day, last_day)
        return {name: df.filter(in_date_range) for name, df in bronze_tables.items()}

    bronze_tables = read_tables(spark, odd_dir, item.tables)
    table = load_object(item, get_batch(0, 202), schema)
    for day_range in ((203, 209), (203, 209), (210, 366)):
        load_increment(item, sightings(item, get_batch(*day_range)), schema)
    assert_same_rows(
        table.read().select(*item.key), stage(item, bronze_tables).select(*item.key)
    )


def test_snapshot_is_skipped_for_table_without_history(spark, schema):
    table = schema.table("versions")
    table.append(spark.range(10).withColumn("turn", F.lit(0)))
    snapshot = Snapshot(table, "id", "turn")
    snapshot.fold_if_due()
    assert set(snapshot.recent_rows().inputFiles()) == set(table.read().inputFiles())
    assert collect_sorted_tuples(snapshot.newest_rows()) == [
        (key, 0) for key in range(10)
    ]
