"""Tests for key discovery, approximate counts and candidate review. Model responses are mocked."""

import json
from datetime import date
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from hubwright.keys import advisors, duckdb_sql, growth, queries
from hubwright.keys.containment import compute_key_containment
from hubwright.keys.discovery import discover_keys
from hubwright.keys.registry import KeyRegistry
from hubwright.keys.review import parse_answers, build_review_requests
from hubwright.keys.settings import DiscoverySettings
from hubwright.session import run_in_parallel
from hubwright.sources.datasets import DATASETS
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import read_tables
from tests.comparing import (
    assert_matches_sql,
    run_sql,
    collect_records,
    collect_sorted_tuples,
)

TABLES = ("members", "payments", "empty")


@pytest.fixture(scope="module")
def candidates(spark, frame):
    """Key candidates discovered across four snapshots.

    Members have duplicate emails in the first snapshot, and payments need a composite key.
    """
    snapshots_df = spark.range(160).selectExpr(
        "id % 40 AS n", "date_add(DATE'2026-07-01', int(id DIV 40)) AS _source_date"
    )
    members_df = snapshots_df.selectExpr(
        "'secret' || n AS member_id",
        "IF(day(_source_date) = 1, 'shared', 'secret' || n) AS email",
        "n % 2 AS tier",
        "double(n) AS weight",
        "_source_date",
    )
    payments_df = snapshots_df.selectExpr(
        "n DIV 2 AS order_id", "n % 2 AS sequential", "_source_date"
    )
    tables = dict(zip(TABLES, (members_df, payments_df, frame("thing_id STRING"))))
    return materialize(discover_keys(tables), "candidates")


def index_by_key(records: list[dict], *key_columns: str) -> dict:
    return {tuple(row[name] for name in key_columns): row for row in records}


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_keys_are_minimal_scored_and_classified(candidates):
    assert collect_sorted_tuples(
        candidates, "table_name", "rank", "key_columns", "score", "classification"
    ) == [
        ("members", 1, ["member_id"], 125, "STRONG"),
        ("members", 2, ["email"], 120, "REVIEW"),
        ("payments", 1, ["order_id", "sequential"], 120, "STRONG"),
    ]
    composite_key = candidates.filter("key_size = 2").first()
    assert composite_key.snapshot_date == date(2026, 7, 4)
    assert composite_key.reason == (
        "100.0000% unique; 0 null rows; valid in 100.0% of 4 snapshots; "
        "identifier-like column name; composite key with 2 columns"
    )


def test_lower_threshold_does_not_change_review_ratio(spark):
    df = spark.range(2000).selectExpr(
        "greatest(id, 1) AS near", "greatest(id, 10) AS far"
    )
    candidates_df = discover_keys(
        {"t": df}, DiscoverySettings(max_columns=1, threshold=0.99)
    )
    assert collect_sorted_tuples(
        candidates_df, "rank", "key_columns", "classification", "stability_ratio"
    ) == [
        (1, ["near"], "REVIEW", None),
        (2, ["far"], "WEAK", None),
    ]


def test_batched_pruning_matches_exhaustive_search(spark, sample_dir):
    name = "loyalty_customers"
    settings = DiscoverySettings(max_columns=3, threshold=0.6, batch_size=16)
    df = read_tables(spark, sample_dir, [name])[name].withColumn(
        "_source_date", F.current_date()
    )
    relation = f"(SELECT * REPLACE (today() AS _source_date) FROM {name})"
    expected_sql = duckdb_sql.discovery_sql(
        {name: relation}, max_columns=3, threshold=0.6
    )
    actual_df = discover_keys({name: df}, settings).select(
        "rank", "key_columns", "score"
    )
    assert_matches_sql(
        actual_df, sample_dir, f"SELECT rank, key_columns, score FROM ({expected_sql})"
    )


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        ("max_columns", 0),
        ("max_columns", 4),
        ("threshold", 0),
        ("threshold", 1.01),
        ("estimate_error", 0),
        ("estimate_error", 0.11),
        ("max_candidates", 0),
        ("batch_size", 0),
        ("combination_limit", 1),
    ],
)
def test_limits_out_of_range_are_rejected(limit, value):
    with pytest.raises(ValueError, match=limit):
        DiscoverySettings(**{limit: value})


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    key_columns = ("table_name", "column_name", "total_rows", "null_rows")
    expected = index_by_key(
        run_sql(data_dir, duckdb_sql.HISTORY_COLUMN_COUNTS), *key_columns
    )
    actual = index_by_key(
        collect_records(queries.key_profile_approx(spark, data_dir)), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert is_close(row["approx_distinct"], expected[key]["distinct_values"])
        uniqueness_ratio = row["approx_distinct"] / row["total_rows"]
        assert row["shortlisted"] == (
            not row["null_rows"] and uniqueness_ratio >= 0.969
        )


def test_approximate_screening_confirms_same_pairs_as_exact_counts(spark, data_dir):
    key_columns = ("table_name", "column_a", "column_b", "total_rows", "null_rows")
    expected = index_by_key(
        run_sql(data_dir, duckdb_sql.COLUMN_PAIR_COUNTS), *key_columns
    )
    actual = index_by_key(
        collect_records(queries.key_pair_screen(spark, data_dir)), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        distinct_count = expected[key]["distinct_values"]
        is_key = not row["null_rows"] and distinct_count / row["total_rows"] >= 0.999
        assert is_close(row["approx_distinct"], distinct_count)
        assert (row["confirmed"], row["distinct_values"]) == (
            is_key,
            distinct_count if is_key else None,
        )


def test_key_growth_estimates_are_within_tolerance(spark, data_dir):
    key_columns = ("table_name", "load_date", "row_count")
    expected = index_by_key(
        run_sql(data_dir, duckdb_sql.DAILY_KEY_COUNTS), *key_columns
    )
    actual = index_by_key(
        collect_records(queries.key_growth_approx(spark, data_dir)), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert is_close(row["approx_keys"], expected[key]["keys"])
        assert is_close(row["approx_keys_to_date"], expected[key]["keys_to_date"])


def test_key_growth_updates_incrementally_without_historical_rows(spark, schema):
    sketch_table = schema.table("sketches")
    for start_id, load_date in (
        (0, "2026-07-01"),
        (5, "2026-07-02"),
        (5, "2026-07-02"),
    ):
        ingested_at = F.lit(load_date).cast("timestamp_ntz")
        df = spark.range(start_id, start_id + 10).withColumn(
            "_ingested_at", ingested_at
        )
        growth.append_ingestion_sketches({"t": df}, sketch_table)
    growth_df = growth.estimate_key_growth(sketch_table.read())
    assert collect_sorted_tuples(growth_df, "row_count", "approx_keys_to_date") == [
        (10, 10),
        (10, 15),
    ]


def test_key_growth_includes_backfilled_day(spark, schema):
    sketch_table = schema.table("sketches")
    ingested_at = F.expr("make_timestamp_ntz(2026, 7, id, 0, 0, 0)")
    df = spark.range(1, 4).withColumn("_ingested_at", ingested_at)
    for ingested_df in (df.filter("id <> 2"), df):
        growth.append_ingestion_sketches({"t": ingested_df}, sketch_table)
    growth_df = growth.estimate_key_growth(sketch_table.read())
    assert collect_sorted_tuples(growth_df, "row_count", "approx_keys_to_date") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_containment_supports_columns_spanning_multiple_bitmask_words(spark):
    child_df = spark.range(100).selectExpr(*(f"id + {n} AS c{n}_id" for n in range(70)))
    actual_df = compute_key_containment(
        {"child": child_df, "parent": spark.range(100).toDF("key")}, ["parent"]
    )
    assert dict(collect_sorted_tuples(actual_df, "child_column", "shared_values")) == {
        f"c{n}_id": 100 - n for n in range(70)
    }


def test_latest_decision_applies_to_all_analyses(candidates, schema):
    registry = KeyRegistry(schema)
    first_analysis = registry.record(candidates, "bronze")
    registry.decide("REJECTED", "members")
    registry.decide("CONFIRMED", "members", ["member_id"])
    registry.decide("CONFIRMED", "payments", ["sequential", "order_id"])
    second_analysis = registry.record(candidates, "bronze")
    for analysis in (first_analysis, second_analysis):
        candidate_rows = KeyRegistry(schema).candidates_of(analysis.id).collect()
        assert [row.status for row in candidate_rows] == [
            "CONFIRMED",
            "REJECTED",
            "SUGGESTED",
        ]
    assert [row.score for row in registry.strong_candidates().collect()] == [
        125,
        125,
        120,
        120,
    ]
    with pytest.raises(ValueError, match="MAYBE"):
        registry.decide("MAYBE", "members")


def test_review_requests_contain_ranked_metadata_and_no_data_values(candidates):
    requests = {
        row.table_name: row
        for row in build_review_requests(candidates, TABLES, "raw").collect()
    }
    assert (requests["empty"].candidate_count, requests["empty"].candidates_json) == (
        0,
        "[]",
    )
    request = requests["members"]
    entries = json.loads(request.candidates_json)
    assert [entry["columns"] for entry in entries] == [["member_id"], ["email"]]
    assert entries[1]["stability_ratio"] == 0.75
    assert request.prompt.endswith(
        f"Table: raw.members\n\nCandidates:\n{request.candidates_json}"
    )
    assert "secret" not in request.prompt


def test_every_bronze_table_is_reviewed_with_its_discovered_keys(spark, sample_dir):
    expected_keys = {name: [] for name in DATASETS}
    for row in run_sql(sample_dir, f"FROM ({duckdb_sql.KEY_DISCOVERY}) ORDER BY rank"):
        expected_keys[row["table_name"]].append(row["key_columns"])
    requests, recommendations = run_in_parallel(
        spark,
        lambda: queries.key_review_requests(spark, sample_dir).collect(),
        lambda: queries.key_model_recommendation(spark, sample_dir).collect(),
    )
    assert expected_keys == {
        row.table_name: [entry["columns"] for entry in json.loads(row.candidates_json)]
        for row in requests
    }
    assert {row.table_name: row.recommended_bk for row in recommendations} == {
        "crm_customers": ["crm_customer_id"],
        "erp_customers": ["erp_customer_id"],
        "ecommerce_customers": ["ecommerce_customer_id"],
        "loyalty_customers": ["loyalty_customer_id"],
        "erp_orders": ["order_id"],
        "erp_payments": ["order_id", "payment_sequential"],
        "ecommerce_products": [],
        "ecommerce_sellers": ["seller_id"],
    }
    assert {row.status for row in recommendations} == {
        "RULE_RECOMMENDED",
        "NEEDS_REVIEW",
    }


def test_rules_prefer_id_matching_table_name_and_flag_ties_for_review(spark):
    columns_by_table = {
        "erp_orders": ["customer_id", "order_id"],
        "invoices": ["customer_id"],
        "stores": ["old_store_id", "new_store_id"],
    }
    tables = {
        name: spark.range(20).select([F.col("id").alias(column) for column in columns])
        for name, columns in columns_by_table.items()
    }
    candidates_df = materialize(discover_keys(tables), "candidates")
    answers_df = parse_answers(
        advisors.answer(build_review_requests(candidates_df, tables, "raw")),
        candidates_df,
    )
    assert collect_sorted_tuples(
        answers_df, "table_name", "recommended_bk", "status"
    ) == [
        ("erp_orders", ["order_id"], "RULE_RECOMMENDED"),
        ("invoices", [], "NEEDS_REVIEW"),
        ("stores", [], "NEEDS_REVIEW"),
    ]


def test_invalid_answer_does_not_affect_other_rows(frame, candidates):
    def build_recommendation(*columns: str) -> str:
        return json.dumps({"decision": "RECOMMENDED", "recommended_columns": columns})

    error_prefix = "Unexpected AI result JSON: "
    cases = {
        (build_recommendation("email"), None): ("AI_RECOMMENDED", True, None),
        (build_recommendation("invented"), None): ("AI_RECOMMENDED", False, None),
        (build_recommendation(), None): ("NEEDS_REVIEW", False, None),
        ("not json", None): ("AI_ERROR", False, error_prefix + "not json"),
        ("{}", None): ("AI_ERROR", False, error_prefix + "{}"),
        (None, "timeout"): ("AI_ERROR", False, "timeout"),
    }
    answers_df = frame(
        "n INT, table_name STRING, result STRING, error_message STRING",
        *((n, "members", *answer) for n, answer in enumerate(cases)),
    )
    parsed_rows = collect_sorted_tuples(
        parse_answers(answers_df, candidates), "n", "status", "offered", "ai_error"
    )
    assert [row[1:] for row in parsed_rows] == list(cases.values())


def test_rules_recommend_source_ids_when_no_model_is_configured(candidates, schema):
    registry = KeyRegistry(schema)
    stored_df = registry.recommend(registry.record(candidates, "bronze"), TABLES)
    assert collect_sorted_tuples(
        stored_df, "table_name", "recommended_bk", "ai_decision", "answered_by"
    ) == [
        ("empty", [], "NEEDS_REVIEW", "rules"),
        ("members", ["member_id"], "RECOMMENDED", "rules"),
        ("payments", ["order_id", "sequential"], "RECOMMENDED", "rules"),
    ]


def test_configured_model_is_called_once_per_table(candidates, configure, monkeypatch):
    prompts = []

    def mock_urlopen(request, timeout):
        body = json.loads(request.data)
        assert (
            "recommended_columns"
            in body["response_format"]["json_schema"]["schema"]["required"]
        )
        prompt = body["messages"][0]["content"]
        prompts.append(prompt)
        if "raw.empty" in prompt:
            raise TimeoutError("too slow")
        return BytesIO(
            json.dumps({"choices": [{"message": {"content": "{}"}}]}).encode()
        )

    monkeypatch.setattr(advisors, "urlopen", mock_urlopen)
    configure(f"{advisors.MODEL_SETTING}.url", "https://model.invalid/chat")
    configure(f"{advisors.MODEL_SETTING}.name", "small")
    answers_df = advisors.answer(build_review_requests(candidates, TABLES, "raw"))
    assert answers_df.count() == 3
    assert collect_sorted_tuples(answers_df) == [
        ("empty", "small", None, "TimeoutError: too slow"),
        ("members", "small", "{}", None),
        ("payments", "small", "{}", None),
    ]
    assert len(prompts) == 3
