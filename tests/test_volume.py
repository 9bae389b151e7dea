"""Tests for the shuffle volume and storage size of vault loads. All customer data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubwright.functions.hashing import hash_key, pack_hashes, unpack_hashes
from hubwright.operators import skew
from hubwright.sources.scratch import materialize
from hubwright.vault.loader import stage
from hubwright.vault.model import SAT_CUSTOMER_CRM
from hubwright.vault.satellites import get_latest_versions
from tests.comparing import get_shuffle_schemas, collect_sorted_tuples


@pytest.fixture
def bronze(spark):
    """Return three batches of CRM records in which nearly all customer IDs are null."""
    customers_df = spark.range(3000).selectExpr(
        "IF(id < 3, 'c', NULL) AS crm_customer_id",
        "IF(id % 3 = 2, 'Recife', IF(id % 2 = 0, 'natal', 'Natal')) AS city",
        "make_timestamp_ntz(2026, 7, int(id % 3) + 1, 0, 0, 0) AS _ingested_at",
    )
    return {"crm_customers": customers_df}


def test_satellite_shuffles_once_with_binary_key_and_no_hashdiff(bronze):
    (shuffle_schema,) = get_shuffle_schemas(
        get_latest_versions(stage(SAT_CUSTOMER_CRM, bronze), "customer_hk")
    )
    assert (
        shuffle_schema["customer_hk"] == "binary" and "hashdiff" not in shuffle_schema
    )


def test_salting_skewed_key_preserves_versions(bronze, monkeypatch):
    unsalted_df = stage(SAT_CUSTOMER_CRM, bronze)
    monkeypatch.setattr(skew, "CENSUS_MIN_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    salted_df = stage(SAT_CUSTOMER_CRM, bronze)
    assert len(get_shuffle_schemas(salted_df)) == 2 and collect_sorted_tuples(
        salted_df
    ) == collect_sorted_tuples(unsalted_df)
    assert collect_sorted_tuples(salted_df, "city") == [
        ("Natal",),
        ("Recife",),
        ("Recife",),
        ("natal",),
    ]


def test_pack_hashes_preserves_sort_order_and_nulls(spark):
    keys_df = spark.range(200).select(
        F.when(F.col("id") > 0, hash_key("id")).alias("key")
    )
    assert (
        unpack_hashes(pack_hashes(keys_df, "key").sort("key"), "key").collect()
        == keys_df.sort("key").collect()
    )


def test_stored_hashes_compress_to_near_binary_size(spark, schema):
    keys_df = spark.range(5000, numPartitions=1).select(hash_key("id").alias("key"))
    schema.table("appended").append(keys_df)
    schema.table("rebuilt").overwrite(keys_df)
    for stored_df in (
        *schema.read(["appended", "rebuilt"]).values(),
        materialize(keys_df, "keys"),
    ):
        (file_path,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(file_path).row_group(0).column(0).total_compressed_size
            < 40 * 5000
        )
