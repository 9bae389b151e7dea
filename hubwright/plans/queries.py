"""End-to-end jobs that read `<name>.parquet` tables and write to the shared scratch folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubwright.changes.events import last_receipt_date
from hubwright.functions.hashing import hash_key
from hubwright.operators.grouping import union_all
from hubwright.plans.daily_increment import (
    PUBLISHED,
    TRANSACTIONS,
    publish_daily_increment,
    seed_state,
    build_state_from_bronze,
    read_unprocessed_events,
)
from hubwright.sources.datasets import DATASETS, FEED_COLUMNS
from hubwright.sources.landing import read_drop
from hubwright.sources.scratch import new_scratch_path, new_scratch_schema
from hubwright.sources.tables import read_tables, table_path
from hubwright.vault.loader import load_objects
from hubwright.vault.model import SATELLITE_BY_TABLE, get_source_tables
from hubwright.vault.satellites import get_source_attributes

_MART_COLUMNS = """
    object_name STRING, customer_hk STRING, as_of_date DATE, order_hk STRING, group_hk STRING,
    satellite STRING, version_load_datetime TIMESTAMP_NTZ, hashdiff STRING, order_status STRING,
    payment_count BIGINT, paid_total DECIMAL(18,2), business_key_context STRING, customer_bk STRING,
    group_size BIGINT, identities BIGINT, name STRING, cpf STRING, email STRING, phone STRING,
    order_count BIGINT"""


def daily_increment_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the state from Bronze, apply all events in one run, and return the row counts."""
    return _run_once(
        spark, data_dir, new_scratch_path(spark, "landing"), change_feed=False
    )


def daily_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one run as a change feed and return its records with their expected hashdiffs."""
    landing = new_scratch_path(spark, "landing")
    run_date = _run_once(spark, data_dir, landing, change_feed=True).first().run_date

    def read_feed_records(name: str) -> DataFrame:
        records = read_drop(spark, landing, DATASETS[name], run_date)
        has_hashdiff = F.lit(name in TRANSACTIONS) | (F.col("operation_type") == "U")
        hashdiff = F.when(
            has_hashdiff,
            hash_key(*get_source_attributes(SATELLITE_BY_TABLE[name], records)),
        )
        return records.select(
            F.lit(name).alias("dataset"),
            records[0].alias("business_key"),
            *FEED_COLUMNS,
            hashdiff.alias("hashdiff"),
        )

    return union_all(map(read_feed_records, PUBLISHED))


def _run_once(
    spark: SparkSession, data_dir: str, landing: str, change_feed: bool
) -> DataFrame:
    tables = read_tables(spark, data_dir, ["customer_master", *PUBLISHED])
    state_root = new_scratch_path(spark, "state")
    events = read_unprocessed_events(
        spark, table_path(data_dir, "change_events"), state_root
    )
    run_date = last_receipt_date(events)
    initial_state = build_state_from_bronze(tables["customer_master"], tables)
    seed_state(initial_state, state_root, as_of=run_date - timedelta(days=1))
    return publish_daily_increment(
        events, state_root, landing, run_date, change_feed=change_feed
    )
