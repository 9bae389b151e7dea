"""Data quality audits for same-as links: widely shared values, stale links and validity periods."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions.columns import explode_records, record
from hubwright.functions.hashing import normalized
from hubwright.operators.grouping import union_all
from hubwright.operators.skew import lookup_join
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import Tables
from hubwright.vault.model import SAME_AS_CUSTOMER
from hubwright.vault.same_as import EVIDENCE_KEY

# The current attribute that each same-as match rule compares.
RULE_ATTRIBUTES = {"EXACT_CPF": "cpf", "EXACT_EMAIL": "email"}

_LINK_COLUMNS = (SAME_AS_CUSTOMER.hash_key, *SAME_AS_CUSTOMER.pair, "match_rule")


def shared_values(evidence: DataFrame) -> DataFrame:
    """Find values shared by multiple identities in one system, and count the pairs each creates."""
    counts = {
        f"{context.lower()}_ids": F.count_if(F.col("context") == context)
        for context in SAME_AS_CUSTOMER.contexts
    }
    pair_count = sum(a * b for a, b in combinations(counts.values(), 2))
    return (
        evidence.select(*EVIDENCE_KEY, "context")
        .distinct()
        .groupBy("match_rule", "match_value")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            pair_count.alias("pair_count"),
        )
        .filter(F.greatest(*counts) > 1)
    )


def find_stale_links(links: DataFrame, details: DataFrame) -> DataFrame:
    """Find links whose identities no longer share a non-blank value for the link's match rule."""
    value_columns = ["left_value", "right_value"]
    match_values = (
        record(rule=F.lit(rule), value=normalized(attribute))
        for rule, attribute in RULE_ATTRIBUTES.items()
    )
    current_values = details.select("customer_hk", explode_records(match_values))
    enriched_links = links.select(*_LINK_COLUMNS)
    for key_column, value_column in zip(SAME_AS_CUSTOMER.pair, value_columns):
        join_keys = [key_column, "match_rule"]
        enriched_links = lookup_join(
            enriched_links,
            current_values.toDF(*join_keys, value_column),
            join_keys,
            "left",
            census=links,
        )
    stale_links = enriched_links.filter(
        "(left_value = right_value AND left_value <> '') IS NOT TRUE"
    )
    return stale_links.select(*_LINK_COLUMNS, *value_columns)


def compute_link_validity_periods(links: DataFrame, histories: Tables) -> DataFrame:
    """Compute the contiguous periods during which each link's identities shared a non-blank value.

    `histories` maps each matched table to its satellite. A link's timeline includes only timestamps
    at which either value changed, so each window partition has at most two rows per load.
    """
    changes = materialize(_detect_value_changes(histories), "evidence-changes")
    left_changes, right_changes = (
        lookup_join(
            links.select(*_LINK_COLUMNS),
            changes.withColumnsRenamed({"customer_hk": key_column, "value": side}),
            [key_column, "match_rule"],
        )
        for key_column, side in zip(SAME_AS_CUSTOMER.pair, ("lhs", "rhs"))
    )
    # The default RANGE frame includes rows with equal timestamps, so both sides can change at once.
    link_window = Window.partitionBy(SAME_AS_CUSTOMER.hash_key).orderBy("load_datetime")
    forward_filled = {
        side: F.last(side, ignorenulls=True).over(link_window)
        for side in ("lhs", "rhs")
    }
    return (
        left_changes.unionByName(right_changes, allowMissingColumns=True)
        .withColumns(forward_filled)
        .withColumn("supported", F.expr("(lhs = rhs AND lhs <> '') IS TRUE"))
        .withColumn(
            "was_supported", F.lag("supported", default=False).over(link_window)
        )
        .filter("supported <> was_supported")
        .withColumn("effective_to", F.lead("load_datetime").over(link_window))
        .filter("supported")
        .selectExpr(
            *_LINK_COLUMNS,
            "load_datetime AS effective_from",
            "effective_to",
            "effective_to IS NULL AS is_current",
            "lhs AS shared_value",
        )
    )


def _detect_value_changes(histories: Tables) -> DataFrame:
    """Return the initial value and each change per identity and rule, treating null as empty."""
    match_values = union_all(
        histories[evidence.identity.table].select(
            "customer_hk",
            "load_datetime",
            F.lit(evidence.rule).alias("match_rule"),
            F.coalesce(normalized(evidence.column), F.lit("")).alias("value"),
        )
        for evidence in SAME_AS_CUSTOMER.evidence
    )
    history_window = Window.partitionBy("customer_hk", "match_rule").orderBy(
        "load_datetime"
    )
    with_previous = match_values.withColumn(
        "before", F.lag("value").over(history_window)
    )
    return with_previous.filter("value IS DISTINCT FROM before").drop("before")
