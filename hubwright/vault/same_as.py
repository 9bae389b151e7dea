"""Build same-as links between identities in different systems that ever shared a match value.

Until the final link row is built, `identity` holds the qualified id, not the longer hash key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import map_lookup, explode_records, quote, record
from hubwright.functions.hashing import digest, hash_key, normalized
from hubwright.operators.grouping import get_first_row_per_key, union_all
from hubwright.operators.skew import lookup_join, tiled_join
from hubwright.sources.scratch import materialize
from hubwright.sources.tables import Tables
from hubwright.vault.lineage import AUDIT_COLUMNS, audit_columns
from hubwright.vault.model import Evidence, KeySource, SameAsLink

MATCH_KEY = ("match_value", "match_rule")
EVIDENCE_KEY = ("identity", *MATCH_KEY)

# Score and status assigned to every exact match.
EXACT_SCORE = 1.0
EXACT_STATUS = "AUTO_MATCHED"


def sightings(link: SameAsLink, bronze: Tables) -> DataFrame:
    """Return every occurrence of an identity's match values, including outdated and blank ones."""
    source_dfs = [
        _extract_evidence(link, identity, bronze[identity.table])
        for identity in link.identities
        if identity.table in bronze
    ]
    if not source_dfs:
        raise ValueError(f"{link.name} needs at least one of {', '.join(link.tables)}")
    return union_all(source_dfs).filter("match_value IS NOT NULL")


def evidence(staged_df: DataFrame) -> DataFrame:
    """Deduplicate to the earliest row per identity, match rule and match value."""
    return get_first_row_per_key(staged_df, [*EVIDENCE_KEY, "context"], AUDIT_COLUMNS)


def consolidate(link: SameAsLink, staged_df: DataFrame) -> DataFrame:
    """Build one link row per match rule and identity pair."""
    return match(link, materialize(evidence(staged_df), "evidence"))


def match(
    link: SameAsLink, new_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build link rows by matching new evidence against itself and any existing evidence.

    If a pair shares several values under one rule, the earliest match is kept.
    """
    matches_df = build_cross_context_pairs(
        new_df, link.contexts, existing_df
    ).selectExpr(
        "*",
        "lhs.identity AS a",
        "rhs.identity AS b",
        "greatest(lhs.load_datetime, rhs.load_datetime) AS load_datetime",
    )
    hashed_sides = {
        side: record(key=digest(f"{side}.identity"), holder=side)
        for side in ("lhs", "rhs")
    }
    left_key, right_key = link.pair
    return (
        get_first_row_per_key(
            matches_df, ["a", "b", "match_rule"], ["load_datetime", "match_value"]
        )
        .withColumns(hashed_sides)
        .withColumns({"lhs": F.least("lhs", "rhs"), "rhs": F.greatest("lhs", "rhs")})
        .select(
            hash_key("lhs.key", "rhs.key", "match_rule").alias(link.hash_key),
            F.col("lhs.key").alias(left_key),
            F.col("rhs.key").alias(right_key),
            F.col("lhs.holder.context").alias("context_left"),
            F.col("rhs.holder.context").alias("context_right"),
            "match_rule",
            "match_value",
            F.lit(EXACT_SCORE).alias("match_score"),
            F.lit(EXACT_STATUS).alias("match_status"),
            "load_datetime",
            F.expr(
                "lhs.holder.record_source || '+' || rhs.holder.record_source AS record_source"
            ),
        )
    )


def match_orphans(
    link: SameAsLink, evidence_df: DataFrame, hub_df: DataFrame
) -> DataFrame:
    """Build only the link rows that reference an identity missing from the hub.

    `evidence_df` is the output of `evidence` and should be cheap to read. Non-orphan identities
    are never paired with each other, however many share a value.
    """
    hub_key = link.hub.hash_key
    hashed_df = evidence_df.withColumn(hub_key, digest("identity"))
    orphans_df = materialize(
        lookup_join(hashed_df, hub_df.select(hub_key), [hub_key], "left_anti").drop(
            hub_key
        ),
        "orphans",
    )
    return match(link, orphans_df, evidence_df)


def build_cross_context_pairs(
    holders: DataFrame, contexts: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Pair rows from different contexts that share a match rule and value.

    Returns the match key and both rows as structs `lhs` and `rhs`, with the smaller `identity` on
    the left. The target context is part of the join key, so rows from the same system are never
    compared and no post-join filter is needed. If `existing_df` is given, `holders` is also joined
    to it, and pairs with both rows in `holders` appear twice.
    """
    if existing_df is None:
        candidates_df = holders
        target_contexts = {
            context: [other for other in contexts if other > context]
            for context in contexts
        }
    else:
        candidates_df = holders.unionByName(existing_df)
        target_contexts = {
            context: [other for other in contexts if other != context]
            for context in contexts
        }
    payload = F.struct(*(name for name in holders.columns if name not in MATCH_KEY))
    target_context = F.explode(map_lookup("context", target_contexts))
    left_df = holders.select(
        *MATCH_KEY, payload.alias("a"), target_context.alias("partner")
    )
    right_df = candidates_df.select(
        *MATCH_KEY, payload.alias("b"), F.col("context").alias("partner")
    )
    return tiled_join(left_df, right_df, [*MATCH_KEY, "partner"]).selectExpr(
        *MATCH_KEY,
        "IF(a.identity < b.identity, a, b) AS lhs",
        "IF(a.identity < b.identity, b, a) AS rhs",
    )


def _extract_evidence(
    link: SameAsLink, identity: KeySource, rows: DataFrame
) -> DataFrame:
    """Extract all match values from a table in a single scan. Missing columns yield nulls."""

    def build_match_struct(spec: Evidence) -> Column:
        value = quote(spec.column) if spec.column in rows.columns else F.lit(None)
        return record(match_rule=F.lit(spec.rule), match_value=normalized(value))

    return (
        rows.filter(F.isnotnull(quote(identity.column)))
        .withColumn("identity", identity.qualified())
        .select(
            "identity",
            F.lit(identity.context).alias("context"),
            explode_records(
                build_match_struct(spec)
                for spec in link.evidence
                if spec.identity == identity
            ),
            *audit_columns(rows, identity.context.lower()),
        )
    )
