"""Candidate pair generation by blocking current identities on standardized CPF, email and phone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubwright.functions import text
from hubwright.functions.columns import explode_records, record
from hubwright.identity.profiles import is_hash_of
from hubwright.vault.model import SAME_AS_CUSTOMER
from hubwright.vault.same_as import MATCH_KEY

# The attribute that each match rule compares, and the rule's confidence score.
RULE_ATTRIBUTES = {"CPF": "cpf", "EMAIL": "email", "PHONE": "phone"}
RULE_SCORES = {"CPF": 1.0, "EMAIL": 0.9, "PHONE": 0.7}
CONTACT_ATTRIBUTES = tuple(RULE_ATTRIBUTES.values())

# Values shared by more identities are placeholders or office contacts and don't identify a person.
MAX_BLOCK_SIZE = 10

PAIR_COLUMNS = SAME_AS_CUSTOMER.pair


def standardize_identities(details: DataFrame) -> DataFrame:
    """Standardize contact attributes from `profiles.current_details`, dropping null or blank IDs."""
    contact_columns = {
        "cpf": text.standard_cpf("cpf"),
        "email": text.standard_email("email"),
        "phone": text.standard_phone("phone"),
    }
    valid_identities = details.filter(~is_hash_of("customer_hk", None, ""))
    return valid_identities.withColumns(contact_columns).drop("load_datetime")


def generate_candidate_pairs(
    identities: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Pair identities from different source systems that share a match value.

    Expects the output of `standardize_identities`. The `lhs` and `rhs` structs hold each side's
    columns. Keeping `max_block_size + 1` rows is enough to detect an oversized block. Spark applies
    that rank limit before the shuffle, so a hot key never sends all its rows to one task.
    """

    def is_valid_pair(other: Column) -> Column:
        is_greater = other["customer_hk"] > F.col("lhs.customer_hk")
        return is_greater & (other["context"] != F.col("lhs.context"))

    row_number = F.row_number().over(
        Window.partitionBy(*MATCH_KEY).orderBy("holder.customer_hk")
    )
    blocks = (
        _explode_match_values(identities)
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_block_size + 1)
        .groupBy(*MATCH_KEY)
        .agg(F.collect_list("holder").alias("holders"))
        .filter(F.size("holders").between(2, max_block_size))
    )
    matches = blocks.withColumn("lhs", F.explode("holders")).select(
        "match_rule", "lhs", F.explode(F.filter("holders", is_valid_pair)).alias("rhs")
    )
    rule_matched = {
        rule: F.bool_or(F.col("match_rule") == rule) for rule in sorted(RULE_ATTRIBUTES)
    }
    rules = F.concat_ws(
        "+", *(F.when(rule_matched[rule], rule) for rule in rule_matched)
    )
    score = F.greatest(
        *(F.when(rule_matched[rule], RULE_SCORES[rule]) for rule in rule_matched)
    )
    return (
        matches.groupBy("lhs", "rhs")
        .agg(rules.alias("match_rules"), score.alias("match_score"))
        .selectExpr(
            "lhs.customer_hk AS customer_hk_left",
            "rhs.customer_hk AS customer_hk_right",
            "lhs.context AS context_left",
            "rhs.context AS context_right",
            "*",
        )
    )


def find_high_frequency_values(
    identities: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return values that `generate_candidate_pairs` skips as too common, with identity counts."""
    counts = (
        _explode_match_values(identities)
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("identities"))
    )
    return counts.filter(F.col("identities") > max_block_size)


def agree(detail: str) -> Column:
    """Check whether an attribute is equal on both sides of a pair; null if either side is null."""
    return F.col(f"lhs.{detail}") == F.col(f"rhs.{detail}")


def _explode_match_values(identities: DataFrame) -> DataFrame:
    match_values = (
        record(match_rule=F.lit(rule), match_value=attribute)
        for rule, attribute in RULE_ATTRIBUTES.items()
    )
    identity_struct = F.struct(*identities.columns).alias("holder")
    return identities.select(identity_struct, explode_records(match_values)).filter(
        "match_value IS NOT NULL"
    )
