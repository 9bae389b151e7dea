"""Tests for customer transformations that cannot be fully expressed in reference SQL."""

from collections import Counter
from math import sqrt

import pytest

from hubwright.customers import duckdb_sql, master, queries, terms
from hubwright.sources.datasets import PERSON_KEY
from tests.comparing import (
    assert_matches_sql,
    assert_same_records,
    run_sql,
    collect_records,
    collect_sorted_tuples,
)


def repair_mojibake(value):
    if not isinstance(value, str) or not set(value) & set("ÃÂâ"):
        return value
    try:
        return value.encode("latin-1").decode()
    except UnicodeError:
        return value


def test_encoding_repair_matches_python_reference(spark, data_dir):
    rows = run_sql(data_dir, "SELECT COLUMNS('^[^_]') FROM crm_customers")
    expected = [
        {name: repair_mojibake(value) for name, value in row.items()} for row in rows
    ]
    assert expected != rows
    assert_same_records(
        collect_records(queries.text_encoding_repair(spark, data_dir)), expected
    )


def test_erp_terms_match_sql(spark, data_dir):
    actual_df = queries.erp_customer_terms(spark, data_dir).drop("manager_slot")
    assert_matches_sql(actual_df, data_dir, duckdb_sql.ERP_CREDIT_TERMS)


def test_customers_are_balanced_across_group_managers(spark):
    spending_df = spark.range(2000).selectExpr(
        f"string(id) AS {PERSON_KEY}",
        "1 AS total_orders",
        "IF(id = 0, 2000, 5) AS total_spent",
    )
    assigned_df = terms.with_erp_terms(
        spending_df, managers={"Retail": ["first", "second"]}
    )
    counts = Counter(
        manager for (manager,) in collect_sorted_tuples(assigned_df, "account_manager")
    )
    assert counts[None] == 1
    assert 900 < counts["first"] < 1100 and counts["first"] + counts["second"] == 1999


def test_membership_sampling_is_deterministic_and_matches_fractions(spark, sample_dir):
    sampled = collect_sorted_tuples(queries.system_membership_sample(spark, sample_dir))
    people_df = master.get_distinct_people(
        spark.read.parquet(f"{sample_dir}/source_customers.parquet")
    )
    assert (
        sampled
        == sorted(set(sampled))
        == collect_sorted_tuples(master.sample_memberships(people_df.repartition(3)))
    )
    assert sampled != collect_sorted_tuples(
        master.sample_memberships(people_df, seed=7)
    )
    person_ids = [person_id for (person_id,) in collect_sorted_tuples(people_df)]
    for population in (set(person_ids), set(person_ids[: len(person_ids) // 2])):
        counts = Counter(
            system for system, person_id in sampled if person_id in population
        )
        for system, fraction in master.MEMBERSHIP_SHARES.items():
            mean = len(population) * fraction
            assert counts[system] == pytest.approx(
                mean, abs=5 * sqrt(mean * (1 - fraction)) + 1
            )


def test_long_customer_numbers_are_not_truncated(frame):
    numbers_df = frame("n BIGINT", (7,), (123456789,))
    ids_df = numbers_df.withColumns(master.generate_customer_ids("n", 7))
    assert collect_sorted_tuples(ids_df, "ecommerce_customer_id") == [
        ("WEB0000007",),
        ("WEB123456789",),
    ]
