"""Tests for streams and incremental refreshes that resume from a checkpoint."""

import pytest
from pyspark.sql import functions as F

from hubwright.plans.landing_to_vault import refresh_vault
from hubwright.sources.scratch import new_scratch_schema
from hubwright.sources.tables import read_table, read_tables
from hubwright.streaming.activity import (
    aggregate_activity,
    read_current_activity,
    upsert_activity,
)
from hubwright.streaming.vault import stream_vault
from hubwright.vault import duckdb_sql, model
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit to simulate a crash between a batch's write and its commit."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for pattern in (f"{last_batch_id}*", f".{last_batch_id}.*"):
        for file in (checkpoint_dir / "commits").glob(pattern):
            file.unlink()


def test_stream_vault_loads_bronze_batches_incrementally(
    spark, odd_dir, schema, tmp_path
):
    sellers_df = read_table(spark, odd_dir, "ecommerce_sellers")
    vault = new_scratch_schema(spark, "vault")
    table_names = ["hub_seller", "sat_seller_ecommerce"]
    is_first_batch = F.dayofyear("_ingested_at") < 208
    for batch_id, batch_filter in enumerate((is_first_batch, ~is_first_batch)):
        schema.table("ecommerce_sellers").append_batch(
            sellers_df.filter(batch_filter), batch_id
        )
        stream_vault(schema, vault, str(tmp_path), table_names)
        for name in table_names:
            delete_last_commit(tmp_path / name)

    hub_df, satellite_df = vault.read(table_names).values()
    assert_matches_sql(satellite_df, odd_dir, duckdb_sql.SAT_SELLER_ECOMMERCE)
    expected_hub_sql = (
        f"SELECT * EXCLUDE (record_source) FROM ({duckdb_sql.HUB_SELLER})"
    )
    assert_matches_sql(hub_df.drop("record_source"), odd_dir, expected_hub_sql)


@pytest.mark.parametrize(
    "item", [model.HUB_ORDER, model.SAME_AS_CUSTOMER], ids=lambda x: x.name
)
def test_multi_source_vault_load_is_idempotent_on_replay(
    spark, odd_dir, schema, tmp_path, item
):
    vault = new_scratch_schema(spark, "vault")
    is_first_batch = F.dayofyear("_ingested_at") < 208
    for batch_id, batch_filter in enumerate((is_first_batch, ~is_first_batch)):
        for name, df in read_tables(spark, odd_dir, item.tables).items():
            schema.table(name).append_batch(df.filter(batch_filter), batch_id)
        stream_vault(schema, vault, str(tmp_path), [item.name])
        delete_last_commit(tmp_path / item.name)

    stored_df = vault.table(item.name).read().select(item.hash_key, "load_datetime")
    expected_sql = (
        f"SELECT {item.hash_key}, load_datetime FROM ({duckdb_sql.VAULT[item.name][1]})"
    )
    assert_matches_sql(stored_df, odd_dir, expected_sql)


def test_refresh_loads_only_new_committed_batches(spark, frame, schema, tmp_path):
    def append_and_refresh(*rows: tuple) -> set[str]:
        if rows:
            sellers_df = frame("seller_id STRING, seller_city STRING", *rows)
            sellers_df.write.parquet(
                str(tmp_path / "landing/ecommerce/sellers"), mode="append"
            )
        refresh_vault(
            str(tmp_path / "landing"), str(tmp_path / "checkpoints"), schema, vault
        )
        return set(satellite.read().inputFiles())

    vault = new_scratch_schema(spark, "vault")
    satellite = vault.table("sat_seller_ecommerce")
    initial_files = append_and_refresh(("a", "Natal"), ("b", "Recife"))
    bronze = schema.table("ecommerce_sellers")
    with pytest.raises(InterruptedError), bronze.folder.publishing(
        "_batch_id=1"
    ) as staging_dir:
        bronze.read().withColumn("seller_id", F.lit("half written")).write.parquet(
            staging_dir
        )
        raise InterruptedError
    assert append_and_refresh() == initial_files
    assert append_and_refresh(("a", "Natal"), ("b", "Olinda")) > initial_files
    assert collect_sorted_tuples(satellite.read(), "seller_city") == [
        ("Natal",),
        ("Olinda",),
        ("Recife",),
    ]


def test_activity_counts_late_duplicate_and_replayed_events_once(
    spark, odd_dir, schema, tmp_path
):
    events_df = read_table(spark, odd_dir, "change_events")
    table = schema.table("activity")
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "checkpoint"
    for batch_filter in ("event_id >= 3000", "event_id < 6000"):
        events_df.filter(batch_filter).write.parquet(str(input_dir), mode="append")
        stream_df = spark.readStream.schema(events_df.schema).parquet(str(input_dir))
        upsert_activity(stream_df, table, str(checkpoint_dir))
        delete_last_commit(checkpoint_dir)

    assert_same_rows(read_current_activity(table), aggregate_activity(events_df))
    with pytest.raises(ValueError, match="another checkpoint"):
        upsert_activity(stream_df, table, str(tmp_path / "other"))
