"""Ground truth labels from the customer master, used for evaluation and never for matching."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import explode_records, record
from hubwright.functions.hashing import is_not_blank
from hubwright.sources.datasets import PERSON_KEY
from hubwright.vault.model import SAME_AS_CUSTOMER, KeySource


def identities_by_person(
    master: DataFrame, key_fn: Callable[[KeySource], Column]
) -> DataFrame:
    """Return each person with one identity key column per same-as context, built by `key_fn`."""
    identity_columns = (
        F.when(is_not_blank(source.column), key_fn(source)).alias(source.context)
        for source in SAME_AS_CUSTOMER.identities
    )
    return master.select(PERSON_KEY, *identity_columns)


def get_distinct_identities(person_identities: DataFrame) -> DataFrame:
    """Return the distinct non-null keys from `identities_by_person` as an `identity` column."""
    identity = F.explode(F.array(*SAME_AS_CUSTOMER.contexts)).alias("identity")
    return person_identities.select(identity).dropna().distinct()


def build_ground_truth_pairs(person_identities: DataFrame) -> DataFrame:
    """Build each person's identity pairs (a, b) from `identities_by_person`, smaller key first."""
    pairs = (
        record(context_a=F.lit(a), context_b=F.lit(b), a=a, b=b)
        for a, b in combinations(sorted(SAME_AS_CUSTOMER.contexts), 2)
    )
    complete_pairs = person_identities.select(
        PERSON_KEY, explode_records(pairs)
    ).dropna(subset=["a", "b"])
    return complete_pairs.withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )
