"""Standalone queries for each step of the daily run, over a directory of `<name>.parquet` tables.

State is initialized from the latest satellite versions. Steps that save or publish write to the
shared scratch directory and return the data read back from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.changes import apply, ledger, onboarding, outputs
from hubwright.changes.events import last_receipt_date
from hubwright.changes.screening import find_invalid_events
from hubwright.changes.state import get_customer_state, get_existing_system_ids
from hubwright.sources.datasets import (
    CUSTOMER_DATASETS,
    DATASETS,
    INTERNAL_TABLES,
    PERSON_KEY,
    drop_lineage_columns,
)
from hubwright.sources.landing import write_drop
from hubwright.sources.scratch import new_scratch_path
from hubwright.sources.state import VersionedState
from hubwright.sources.tables import Tables, read_tables
from hubwright.vault.loader import stage
from hubwright.vault.model import SATELLITE_BY_TABLE
from hubwright.vault.satellites import versions

_BALANCE = ("redeemed_points", "available_points")


def apply_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM contact details after applying phone, email and address events."""
    tables = _read(spark, data_dir, "crm_customers")
    crm_customers = apply.apply_contact_changes(
        _load_customer_state(tables, "crm_customers"), tables["change_events"]
    )
    return _save_and_reload(crm_customers, "crm_customers").select(
        PERSON_KEY,
        "crm_customer_id",
        "phone",
        "email",
        "street",
        "city",
        "state",
        "changed",
    )


def apply_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each e-commerce account's last login, browser and device after applying login events."""
    tables = _read(spark, data_dir, "ecommerce_customers")
    accounts = apply.apply_logins(
        _load_customer_state(tables, "ecommerce_customers"), tables["change_events"]
    )
    return _save_and_reload(accounts, "ecommerce_customers").select(
        PERSON_KEY,
        "ecommerce_customer_id",
        "last_login",
        "browser",
        "device",
        "login_count",
    )


def apply_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP customer totals and credit terms after applying order events."""
    tables = _read(spark, data_dir, "erp_customers")
    erp_customers = apply.apply_new_orders(
        _load_customer_state(tables, "erp_customers"), tables["change_events"]
    )
    return _save_and_reload(erp_customers, "erp_customers").select(
        PERSON_KEY,
        "new_orders",
        "total_orders",
        "total_spent",
        "average_ticket",
        "customer_group",
        "payment_terms",
        "credit_limit",
    )


def apply_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption request with the points granted."""
    tables = _read(spark, data_dir, "loyalty_customers")
    members = _load_customer_state(tables, "loyalty_customers", _BALANCE)
    return ledger.grant_redemptions(members, tables["change_events"])


def recompute_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's points, tier and wallet balance after orders and redemptions."""
    tables = _read(spark, data_dir, "loyalty_customers", "erp_customers")
    events = tables["change_events"]
    erp_customers = apply.apply_new_orders(
        _load_customer_state(tables, "erp_customers", ["total_spent"]), events
    )
    members = apply.recompute_loyalty(
        _load_customer_state(tables, "loyalty_customers"), erp_customers, events
    )
    return _save_and_reload(members, "loyalty_customers").select(
        PERSON_KEY, "points", *_BALANCE, "tier", "wallet_balance", "changed"
    )


def loyalty_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily loyalty balances for a multi-day batch, carrying each closing balance forward."""
    tables = _read(spark, data_dir, "loyalty_customers", "erp_customers")
    return ledger.build_daily_ledger(
        _load_customer_state(tables, "loyalty_customers", _BALANCE),
        _load_customer_state(tables, "erp_customers", ["total_spent"]),
        tables["change_events"],
    )


def onboard_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save master and system records for new customers and return their ids and initial values."""
    tables = _read(spark, data_dir)
    customers = onboarding.build_new_customers(
        tables["change_events"], tables["customer_master"]
    )
    _create_scratch_state(spark).commit(
        "onboarded", append=onboarding.build_system_records(customers)
    )
    return customers.select(
        PERSON_KEY,
        "global_customer_id",
        *(DATASETS[name].id_column for name in CUSTOMER_DATASETS),
        "full_name",
        "customer_name",
        "email",
        "phone",
        "join_date",
        "status",
        "total_orders",
        "credit_limit",
        "customer_group",
        "payment_terms",
        "points",
        "tier",
    )


def changed_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the inserted and updated customer records each system must publish."""
    tables = _read(spark, data_dir, *CUSTOMER_DATASETS)
    master = tables["customer_master"]
    events = tables["change_events"]
    return outputs.get_changed_keys(
        _held(tables), events, onboarding.build_new_customers(events, master)
    )


def publish_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's new orders, with ERP customer ids, to the landing zone and return them."""
    tables = _read(spark, data_dir, "erp_customers")
    events = tables["change_events"]
    erp_ids = get_existing_system_ids(
        tables["customer_master"], tables["erp_customers"], "erp_customer_id"
    )
    orders = outputs.extract_new_orders(events, erp_ids)
    landing_root = new_scratch_path(spark, "landing")
    return write_drop(
        orders, landing_root, DATASETS["erp_orders"], last_receipt_date(events)
    )


def append_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new payments, which have fewer columns, to the saved payments and return the result."""
    payments, events = read_tables(
        spark, data_dir, ["erp_payments", "change_events"]
    ).values()
    existing_payments = drop_lineage_columns(payments).withColumn(
        "is_new", F.lit(False)
    )
    new_payments = outputs.extract_new_payments(events).withColumn(
        "is_new", F.lit(True)
    )
    state = _create_scratch_state(spark)
    state.commit("initial", replace={"erp_payments": existing_payments})
    state.commit("appended", append={"erp_payments": new_payments})
    return state.read("erp_payments")


def change_event_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the daily run skips or only partially applies, with error codes."""
    tables = _read(spark, data_dir, *CUSTOMER_DATASETS)
    return find_invalid_events(
        tables["change_events"], tables["customer_master"], _held(tables)
    )


def _read(spark: SparkSession, data_dir: str, *datasets: str) -> Tables:
    return read_tables(spark, data_dir, [*INTERNAL_TABLES, *datasets])


def _held(tables: Tables) -> Tables:
    return {
        name: get_existing_system_ids(
            tables["customer_master"], tables[name], DATASETS[name].id_column
        )
        for name in CUSTOMER_DATASETS
    }


def _load_customer_state(
    tables: Tables, dataset: str, attributes: Sequence[str] | None = None
) -> DataFrame:
    satellite = SATELLITE_BY_TABLE[dataset]
    history = (
        versions(satellite, tables, attributes)
        if attributes
        else stage(satellite, tables)
    )
    return get_customer_state(tables["customer_master"], satellite, history)


def _create_scratch_state(spark: SparkSession) -> VersionedState:
    return VersionedState(spark, new_scratch_path(spark, "state"))


def _save_and_reload(rows: DataFrame, dataset: str) -> DataFrame:
    state = _create_scratch_state(rows.sparkSession)
    state.commit("applied", replace={dataset: rows})
    return state.read(dataset)
