"""Tests for consecutive daily runs, using synthetic customers and events."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from hubwright.changes import apply
from hubwright.customers.layouts import TABLE_SCHEMAS, conform_to_schema
from hubwright.operators import narrowing
from hubwright.plans import queries
from hubwright.plans.daily_increment import (
    TRANSACTIONS,
    build_customer_overview,
    publish_daily_increment,
    seed_state,
    read_unprocessed_events,
)
from hubwright.sources.datasets import (
    DATASETS,
    FEED_COLUMNS,
    PERSON_KEY,
    source_columns,
)
from hubwright.sources.landing import read_drop
from hubwright.sources.state import VersionedState
from hubwright.sources.tables import read_table
from hubwright.vault.duckdb_sql import hashed
from hubwright.vault.loader import stage
from hubwright.vault.model import SATELLITE_BY_TABLE
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_tuples


def day(day_of_month: int) -> date:
    return date(2026, 8, day_of_month)


@pytest.fixture
def state(spark, frame, sample_dir, tmp_path) -> VersionedState:
    """Seed the state as of day 1 with one customer who exists in every source system."""
    customer_df = frame(
        f"{PERSON_KEY} STRING, {TABLE_SCHEMAS['customer_master']}", ("ana", *["A"] * 5)
    )
    tables = {name: conform_to_schema(customer_df, name) for name in TABLE_SCHEMAS}
    tables |= {
        name: read_table(spark, sample_dir, name).filter("false")
        for name in TRANSACTIONS
    }
    seed_state(tables, str(tmp_path / "state"), day(1))
    return VersionedState(spark, str(tmp_path / "state"))


@pytest.fixture
def deliver(spark, sample_dir, tmp_path):
    """Return a helper that writes one file of events (id, event day, received day, person key, type, payload)."""
    schema = read_table(spark, sample_dir, "change_events").schema

    def write_events(*events: tuple) -> None:
        rows = [
            (
                event_id,
                datetime(2026, 8, event_day, 9, 0, 0, 5),
                datetime(2026, 8, received_day),
                *rest,
            )
            for event_id, event_day, received_day, *rest in events
        ]
        inbox_path = str(tmp_path / "inbox")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            inbox_path, mode="append"
        )

    return write_events


@pytest.fixture
def unread(spark, state, tmp_path):
    return lambda: read_unprocessed_events(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state")
    )


@pytest.fixture
def run(unread, tmp_path):
    roots = str(tmp_path / "state"), str(tmp_path / "landing")
    return lambda run_day, **options: publish_daily_increment(
        unread(), *roots, day(run_day), **options
    )


def test_consecutive_runs_handle_late_duplicate_and_early_events(
    state, deliver, unread, run, tmp_path
):
    order_event = (1, 2, 2, "ana", "NEW_ORDER", {"amount": Decimal(10)})
    deliver(
        order_event,
        (2, 2, 2, "ana", "LOYALTY_REDEEM", {"points": 30}),
        (3, 2, 2, "ana", "PHONE_CHANGED", {"phone": "on time"}),
        (4, 2, 2, "bia", "NEW_CUSTOMER", {"phone": "first"}),
        (5, 2, 2, "bia", "PHONE_CHANGED", {"phone": "too soon"}),
    )
    deliver((6, 4, 4, "bia", "NEW_ORDER", {"amount": Decimal(1)}))
    run(2)
    assert collect_sorted_tuples(unread(), "event_id") == [(6,)]
    first_run_files = set((tmp_path / "landing").rglob("*.parquet"))
    deliver(order_event, (7, 1, 2, "ana", "PHONE_CHANGED", {"phone": "late"}))
    run(3)
    deliver((8, 4, 4, "ana", "LOYALTY_REDEEM", {"points": 30}))
    deliver((9, 4, 4, "cy", "NEW_CUSTOMER", None))
    assert (
        dict(collect_sorted_tuples(run(4), "dataset", "state_rows"))["erp_orders"] == 2
    )

    columns = (
        PERSON_KEY,
        "global_customer_id",
        "phone",
        "total_orders",
        "available_points",
    )
    assert collect_sorted_tuples(
        build_customer_overview(state), *columns, "published_rows"
    ) == [
        ("ana", "A", "late", 1, 70, 5),
        ("bia", "CUST00000002", "first", 1, 10, 6),
        ("cy", "CUST00000003", None, 0, 0, 4),
    ]
    assert unread().isEmpty() and all(file.exists() for file in first_run_files)
    superseded_versions = [
        Path(path).parent.name for path in state.superseded("crm_customers", keep=2)
    ]
    assert superseded_versions == ["00000000-seeded", "00000001-applied-2026-08-02"]


def test_stale_run_dates_are_rejected_and_rerun_is_idempotent(deliver, run, tmp_path):
    deliver((1, 1, 1, "ana", "LOGIN", None))
    with pytest.raises(ValueError, match="up to 2026-08-01"):
        run(1)
    assert not (tmp_path / "landing").exists()
    counts = collect_sorted_tuples(run(3))
    files = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="up to 2026-08-03"):
        run(2)
    assert collect_sorted_tuples(run(3)) == counts and set(tmp_path.rglob("*")) == files


def test_change_feed_metadata_is_excluded_from_satellite_attributes(
    spark, sample_dir, deliver, run, tmp_path
):
    deliver((1, 2, 2, "ana", "NEW_ORDER", {"order_id": "o"}))
    deliver((2, 2, 2, "bia", "NEW_CUSTOMER", None))
    for (name,) in collect_sorted_tuples(run(2, change_feed=True), "dataset"):
        feed_df = read_drop(spark, str(tmp_path / "landing"), DATASETS[name], day(2))
        assert feed_df.columns == [
            *source_columns(read_table(spark, sample_dir, name)),
            *FEED_COLUMNS,
        ]
        expected_updates = [("U",)] * (name in ("erp_customers", "loyalty_customers"))
        assert collect_sorted_tuples(feed_df, "operation_type") == [
            ("I",),
            *expected_updates,
        ]
        actual_df, expected_df = (
            stage(SATELLITE_BY_TABLE[name], {name: df})
            for df in (feed_df, feed_df.drop(*FEED_COLUMNS))
        )
        assert collect_sorted_tuples(
            actual_df.drop("load_datetime")
        ) == collect_sorted_tuples(expected_df.drop("load_datetime"))


def test_change_feed_payment_hashdiff_matches_satellite(spark, odd_dir):
    payments_df = queries.daily_change_feed(spark, odd_dir).filter(
        "dataset = 'erp_payments'"
    )
    expected_sql = f"""
        SELECT payload.order_id AS business_key, 'I' AS operation_type, 'erp' AS record_source,
               {hashed("NULL", "NULL", "payload.amount")} AS hashdiff
        FROM (SELECT DISTINCT * FROM change_events) WHERE event_type = 'NEW_ORDER'"""
    assert_matches_sql(
        payments_df.drop("dataset", "batch_id", "load_datetime"), odd_dir, expected_sql
    )


@pytest.mark.usefixtures("as_if_large")
def test_customers_without_events_bypass_join(frame, deliver, unread, monkeypatch):
    monkeypatch.setattr(narrowing, "MIN_STORED_BYTES", 0)
    logins = enumerate(["ana", "stranger", None])
    deliver(
        *(
            (event_id, 2, 2, person_id, "LOGIN", {"device": "new"})
            for event_id, person_id in logins
        )
    )
    account_rows = [(person_id, "old") for person_id in ("ana", "ana", "bia", None)]
    accounts_df = frame(f"{PERSON_KEY} STRING, device STRING", *account_rows)
    broadcast_join_df = apply.apply_logins(accounts_df, unread())
    monkeypatch.setattr(narrowing, "MAX_BATCH_KEYS", 1)
    shuffle_join_df = apply.apply_logins(accounts_df, unread())
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    expected = [
        (None, "old", 0, False),
        *[("ana", "new", 1, True)] * 2,
        ("bia", "old", 0, False),
    ]
    assert (
        collect_sorted_tuples(broadcast_join_df)
        == collect_sorted_tuples(shuffle_join_df)
        == expected
    )


def test_run_applies_all_events_when_state_is_filtered_by_batch_keys(
    state, deliver, run, monkeypatch
):
    monkeypatch.setattr(narrowing, "MIN_STORED_BYTES", 0)
    deliver(
        (1, 2, 2, "ana", "NEW_ORDER", {"amount": Decimal(10)}),
        (2, 2, 2, "ana", "NEW_CUSTOMER", {"phone": "again"}),
        (3, 2, 2, "bia", "NEW_CUSTOMER", {"phone": "first"}),
    )
    run(2)
    overview_rows = collect_sorted_tuples(
        build_customer_overview(state), PERSON_KEY, "phone", "total_orders", "points"
    )
    assert overview_rows == [("ana", None, 1, 100), ("bia", "first", 0, 0)]
    assert collect_sorted_tuples(state.read("erp_orders"), "erp_customer_id") == [
        ("A",)
    ]
