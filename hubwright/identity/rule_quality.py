"""Precision and recall of the same-as rules, using the customer master as ground truth.

Links are counted from the match evidence. The number of links for a high-frequency value is
quadratic in the number of identities that share it, but the cost of counting them here is linear.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.functions.hashing import is_not_blank
from hubwright.identity import labels
from hubwright.operators.grouping import union_all
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize, materialize_all
from hubwright.sources.tables import Tables, create_local_dataframe
from hubwright.vault import same_as
from hubwright.vault.model import SAME_AS_CUSTOMER, KeySource
from hubwright.vault.same_as import EVIDENCE_KEY, MATCH_KEY

# A value shared by more identities than this is a hot key: its links are counted, not enumerated.
CROWD_SIZE = 100

_SCOPE = ["match_rule", "context_a", "context_b"]
_FIGURES = ["links", "labelled_links", "correct_links", "true_pairs"]


def evaluate_match_rules(bronze: Tables, master: DataFrame) -> DataFrame:
    """Return precision and recall for each rule and pair of source systems that it compares."""
    evidence = same_as.sightings(SAME_AS_CUSTOMER, bronze).select(
        *EVIDENCE_KEY, "context"
    )
    person_identities = labels.identities_by_person(master, KeySource.qualified)
    master_ids = labels.get_distinct_identities(person_identities).withColumn(
        "labelled", F.lit(1)
    )
    holders = lookup_join(
        evidence.distinct(), master_ids, ["identity"], "left", census=evidence
    )
    holders, ground_truth = materialize_all(
        [holders, _get_observed_true_pairs(bronze, person_identities)], "quality"
    )
    scopes = {
        (a.rule, *sorted([a.identity.context, b.identity.context]))
        for a, b in combinations(SAME_AS_CUSTOMER.evidence, 2)
        if a.rule == b.rule and a.identity.context != b.identity.context
    }
    true_pair_counts = ground_truth.groupBy("context_a", "context_b").agg(
        F.count("*").alias("true_pairs")
    )
    return (
        create_local_dataframe(
            master.sparkSession, scopes, ", ".join(f"{name} STRING" for name in _SCOPE)
        )
        .join(_count_links(holders), _SCOPE, "left")
        .join(_count_true_positives(holders, ground_truth), _SCOPE, "left")
        .join(true_pair_counts, ["context_a", "context_b"], "left")
        .fillna(0, _FIGURES)
        .select(
            *_SCOPE,
            *_FIGURES,
            F.try_divide("correct_links", "labelled_links").alias("match_precision"),
            F.try_divide("correct_links", "true_pairs").alias("match_recall"),
        )
    )


def _get_observed_true_pairs(bronze: Tables, person_identities: DataFrame) -> DataFrame:
    """Return the distinct ground truth pairs whose ids both exist in their source systems."""
    source_ids = union_all(
        bronze[source.table]
        .filter(is_not_blank(source.column))
        .select(source.qualified().alias("id"))
        for source in SAME_AS_CUSTOMER.identities
    ).distinct()
    pairs = master_pairs = labels.build_ground_truth_pairs(person_identities)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, source_ids.toDF(side), [side], "left_semi", census=master_pairs
        )
    return pairs.select("a", "b", "context_a", "context_b").distinct()


def _count_true_positives(holders: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count the ground truth pairs that share a match value, without enumerating the links."""
    evidence = holders.select(*EVIDENCE_KEY)
    return (
        lookup_join(evidence.toDF("a", *MATCH_KEY), ground_truth, ["a"])
        .join(evidence.toDF("b", *MATCH_KEY), ["b", *MATCH_KEY], "left_semi")
        .groupBy(*_SCOPE)
        .agg(F.count_distinct("a", "b").alias("correct_links"))
    )


def _count_links(holders: DataFrame) -> DataFrame:
    """Count links, with each pair of identity groups contributing the product of their sizes.

    Two individual identities that also share a hot key are counted through their equivalence
    classes (see `_group_equivalent_identities`).
    """
    identity_groups = materialize(_group_equivalent_identities(holders), "quality")
    return (
        same_as.build_cross_context_pairs(identity_groups, SAME_AS_CUSTOMER.contexts)
        .filter("arrays_overlap(lhs.crowds, rhs.crowds) IS NOT TRUE")
        .selectExpr(
            "match_rule",
            "lhs.identity AS a",
            "rhs.identity AS b",
            "least(lhs.context, rhs.context) AS context_a",
            "greatest(lhs.context, rhs.context) AS context_b",
            "lhs.members * rhs.members AS links",
            "lhs.labelled * rhs.labelled AS labelled_links",
        )
        .distinct()
        .groupBy(*_SCOPE)
        .agg(
            F.sum("links").alias("links"),
            F.sum("labelled_links").alias("labelled_links"),
        )
    )


def _group_equivalent_identities(holders: DataFrame) -> DataFrame:
    """Return the identities for each match value, grouped into equivalence classes for hot keys.

    An equivalence class contains the identities of one source system with the same set of hot keys.
    """
    value_counts = holders.groupBy(*MATCH_KEY).agg(F.count("*").alias("crowd"))
    hot_keys = value_counts.filter(F.col("crowd") > CROWD_SIZE)
    flagged_evidence = materialize(
        lookup_join(holders, hot_keys, MATCH_KEY, "left"), "quality"
    )
    hot_keys_by_identity = (
        flagged_evidence.filter("crowd IS NOT NULL")
        .groupBy("identity", "match_rule", "context", "labelled")
        .agg(F.sort_array(F.collect_set("match_value")).alias("crowds"))
    )
    equivalence_classes = (
        hot_keys_by_identity.groupBy("match_rule", "context", "crowds")
        .agg(F.count("*").alias("members"), F.sum("labelled").alias("labelled"))
        .withColumn("identity", F.sha2(F.to_json(F.struct("context", "crowds")), 256))
        .withColumn("match_value", F.explode("crowds"))
        .drop("crowds")
    )
    singletons = lookup_join(
        flagged_evidence.filter("crowd IS NULL")
        .withColumn("members", F.lit(1))
        .drop("crowd"),
        hot_keys_by_identity.select("identity", "match_rule", "crowds"),
        ["identity", "match_rule"],
        "left",
        census=holders,
    )
    return singletons.unionByName(equivalence_classes, allowMissingColumns=True)
