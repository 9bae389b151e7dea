"""Tests for the initial load and the daily incremental load on edge-case data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hubwright.changes import duckdb_sql as changes_sql
from hubwright.changes import outputs
from hubwright.changes.queries import change_event_problems
from hubwright.changes.screening import DATASET_BY_EVENT_TYPE
from hubwright.customers import duckdb_sql as customers_sql
from hubwright.plans import daily_increment
from hubwright.plans import duckdb_sql as plans_sql
from hubwright.plans.initial_load import publish_initial_snapshot
from hubwright.sources.csv_exports import write_csv_export
from hubwright.sources.datasets import (
    DATASETS,
    INTERNAL_TABLES,
    PERSON_KEY,
    SOURCE_EXPORTS,
)
from hubwright.sources.state import VersionedState
from hubwright.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql, run_sql, collect_sorted_tuples


def test_initial_load_publishes_metrics_for_every_source_system(
    spark, odd_dir, tmp_path
):
    for name, df in read_tables(spark, odd_dir, SOURCE_EXPORTS).items():
        write_csv_export(df, str(tmp_path / f"{name}.csv"))
    landing_dir = tmp_path / "landing"
    load_result = publish_initial_snapshot(
        spark, odd_dir, str(landing_dir), date(2026, 7, 21), str(tmp_path)
    )

    assert len(list(landing_dir.glob("*/*/2026/07/21"))) == len(DATASETS)
    assert not any(PERSON_KEY in df.columns for df in load_result.drops.values())
    assert (load_result.input_shapes.count(), load_result.key_counts.count()) == (6, 4)
    customers = run_sql(
        odd_dir,
        f"""FROM ({customers_sql.MASTER_CUSTOMER_IDS})
            LEFT JOIN ({customers_sql.CUSTOMER_PURCHASE_METRICS}) USING ({PERSON_KEY})
            LEFT JOIN ({customers_sql.LOYALTY_OPENING_BALANCE}) USING ({PERSON_KEY})
            LEFT JOIN (SELECT {PERSON_KEY}, replace(preferred_category, 'Ã£', 'ã') AS preferred_category
                       FROM ({customers_sql.FAVORITE_CATEGORY})) USING ({PERSON_KEY})""",
    )
    for name, min_coverage, value_columns in (
        ("crm_customers", 1, []),
        ("erp_customers", 0.7, ["total_orders", "total_spent"]),
        ("ecommerce_customers", 0.55, ["preferred_category"]),
        ("loyalty_customers", 0.05, ["points", "tier"]),
    ):
        columns = [DATASETS[name].id_column, *value_columns]
        published_rows = collect_sorted_tuples(load_result.drops[name], *columns)
        assert (
            len(published_rows)
            == len(set(published_rows))
            >= min_coverage * len(customers)
        )
        assert set(published_rows) <= {
            tuple(customer[column] for column in columns) for customer in customers
        }


def test_interrupted_daily_run_resumes_idempotently(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_increment(run_date: date):
        root_dirs = str(tmp_path / "state"), str(tmp_path / "landing")
        return daily_increment.publish_daily_increment(events_df, *root_dirs, run_date)

    tables = read_tables(spark, odd_dir, [*INTERNAL_TABLES, *daily_increment.PUBLISHED])
    events_df = tables["change_events"]
    (last_event_date,) = events_df.agg(F.to_date(F.max("received_at"))).first()
    initial_state = daily_increment.build_state_from_bronze(
        tables["customer_master"], tables
    )
    daily_increment.seed_state(
        initial_state, str(tmp_path / "state"), date(2026, 7, 21)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_increment, "publish_drops", raise_interrupted)
        run_increment(last_event_date)

    for _ in range(2):
        assert_matches_sql(
            run_increment(last_event_date), odd_dir, plans_sql.DAILY_INCREMENT_PUBLISH
        )
    assert set(
        collect_sorted_tuples(run_increment(date(2027, 1, 1)), "incremental_rows")
    ) == {(0,)}
    state = VersionedState(spark, str(tmp_path / "state"))
    for name, sql, value_columns in (
        ("crm_customers", changes_sql.APPLY_CONTACT_CHANGES, ["phone", "street"]),
        (
            "erp_customers",
            changes_sql.APPLY_NEW_ORDERS,
            ["total_spent", "credit_limit"],
        ),
        ("ecommerce_customers", changes_sql.APPLY_LOGINS, ["last_login", "device"]),
        (
            "loyalty_customers",
            changes_sql.RECOMPUTE_LOYALTY,
            ["available_points", "tier"],
        ),
    ):
        existing_customers_df = state.read(name).join(
            tables["customer_master"], PERSON_KEY, "left_semi"
        )
        expected_sql = f"SELECT {PERSON_KEY}, {', '.join(value_columns)} FROM ({sql})"
        assert_matches_sql(
            existing_customers_df.select(PERSON_KEY, *value_columns),
            odd_dir,
            expected_sql,
        )


def test_events_reported_as_skipped_match_unapplied_events(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir, [*INTERNAL_TABLES, *daily_increment.PUBLISHED])
    events_df = tables["change_events"]
    state_dir = str(tmp_path / "state")
    initial_state = daily_increment.build_state_from_bronze(
        tables["customer_master"], tables
    )
    daily_increment.seed_state(initial_state, state_dir, date(2026, 7, 21))
    daily_increment.publish_daily_increment(
        events_df, state_dir, str(tmp_path / "drops"), date(2027, 1, 1)
    )

    reported_problems = collect_sorted_tuples(
        change_event_problems(spark, odd_dir), "event_id", "problem"
    )
    non_blocking_problems = ("INCOMPLETE_PAYLOAD", "NEGATIVE_POINTS")
    skipped_ids = {
        event_id
        for event_id, problem in reported_problems
        if problem not in non_blocking_problems
    }
    operations = {
        name: dict(collect_sorted_tuples(df, PERSON_KEY, "_operation"))
        for name, df in VersionedState(spark, state_dir)
        .read_all(list(set(DATASET_BY_EVENT_TYPE.values())))
        .items()
    }
    new_customer_keys = []
    for event_id, event_type, person_key in set(
        collect_sorted_tuples(events_df, "event_id", "event_type", PERSON_KEY)
    ):
        if event_type != "NEW_CUSTOMER":
            was_applied = (
                event_type in DATASET_BY_EVENT_TYPE
                and operations[DATASET_BY_EVENT_TYPE[event_type]].get(person_key) == "U"
            )
            assert was_applied == (event_id not in skipped_ids)
        elif event_id not in skipped_ids:
            new_customer_keys.append(person_key)
    inserted_keys = [
        person_key
        for person_key, operation in operations["crm_customers"].items()
        if operation == "I"
    ]
    assert sorted(new_customer_keys) == inserted_keys


def test_extract_new_orders_rejects_duplicate_person_keys_in_erp(spark, frame, odd_dir):
    erp_ids_df = frame(
        f"{PERSON_KEY} STRING, erp_customer_id STRING", ("p1", "a"), ("p1", "b")
    )
    with pytest.raises(ValueError, match="2 records of person p1"):
        outputs.extract_new_orders(
            read_table(spark, odd_dir, "change_events"), erp_ids_df
        )
