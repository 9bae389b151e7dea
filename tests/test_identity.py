"""Tests for match scoring (against brute-force results and held-out pairs) and identity group maintenance."""

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from hubwright.identity import (
    candidates,
    duckdb_sql,
    match_model,
    queries,
    rule_quality,
)
from hubwright.identity.match_weights import MatchWeights
from hubwright.vault import model, same_as
from hubwright.vault.loader import sightings, stage
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_tuples


def test_match_weights_round_trip_through_dataframe(spark):
    weights = MatchWeights(0.3, (0.9, 0.8, 0.7, 0.6), (0.1, 0.2, 0.3, 0.4))
    assert MatchWeights.from_frame(weights.as_frame(spark).orderBy("m")) == weights


def test_saved_model_scores_held_out_pairs_and_single_class_skips_training(
    frame, schema
):
    pairs_df = frame(
        "outcomes ARRAY<BOOLEAN>, split STRING, label DOUBLE",
        *(([True, None], split, 1.0) for split in ("train", "test")),
        *(([False, True], split, 0.0) for split in ("train", "test")),
    )
    match_model.train_and_store(pairs_df, schema)
    (metrics,) = schema.table("match_model_quality").read().collect()
    assert (metrics.test_pairs, metrics.positive_share, metrics.area_under_roc) == (
        2,
        0.5,
        1,
    )
    saved_model = LogisticRegressionModel.load(metrics.model_path)
    scored_df = match_model.predict(pairs_df.filter("split = 'test'"), saved_model)
    (_, non_match_score), (_, match_score) = collect_sorted_tuples(
        scored_df, "label", "match_probability"
    )
    assert non_match_score < 0.1 and match_score > 0.9

    fallback_df = match_model.train_and_store(pairs_df.filter("label = 1"), schema)
    assert collect_sorted_tuples(fallback_df, "match_probability") == [(0.5,), (0.5,)]


def test_link_counts_are_exact_for_high_frequency_values(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rule_quality, "CROWD_SIZE", 2)
    actual_df = queries.match_rule_quality(spark, odd_dir)
    assert_matches_sql(actual_df, odd_dir, duckdb_sql.MATCH_RULE_QUALITY)


def make_crm_and_erp_tables(
    spark, num_customers: int, tax_number: str, day_expr: str = "1"
) -> dict:
    """Build synthetic CRM and ERP tables where each customer `id` has the same tax number in both."""
    return {
        f"{system}_customers": spark.range(num_customers).selectExpr(
            f"IF(id = 0, '', string(id)) AS {system}_customer_id",
            f"string({tax_number}) AS cpf",
            f"make_timestamp_ntz(2026, 7, {day_expr}, 0, 0, 0) AS _ingested_at",
        )
        for system in ("crm", "erp")
    }


def test_orphan_matching_skips_pairs_of_non_orphans(spark):
    bronze_tables = make_crm_and_erp_tables(spark, 3000, tax_number="7")
    evidence_df = same_as.evidence(sightings(model.SAME_AS_CUSTOMER, bronze_tables))
    links_df = same_as.match_orphans(
        model.SAME_AS_CUSTOMER, evidence_df, stage(model.HUB_CUSTOMER, bronze_tables)
    )
    assert links_df.count() == 2 * 3000 - 1


def test_oversized_blocks_are_capped_before_shuffle(spark):
    contact_exprs = (
        f"'x' AS {attribute}" for attribute in candidates.CONTACT_ATTRIBUTES
    )
    identities_df = spark.range(100).selectExpr(
        "id AS customer_hk", "id % 2 AS context", *contact_exprs
    )
    pairs_df = candidates.generate_candidate_pairs(identities_df)
    assert "row_number(), 11, Partial" in get_query_plan(pairs_df)
    assert pairs_df.isEmpty()
