"""The customer master: one record per person, with an id for each system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubwright.functions.columns import explode_records, record
from hubwright.operators.grouping import get_first_row_per_key
from hubwright.operators.ordering import number_rows
from hubwright.sources.datasets import DATASETS, ID_PREFIXES, PERSON_KEY

INITIAL_ID_DIGITS = 7
GLOBAL_ID_PREFIX = "CUST"
GLOBAL_ID_DIGITS = 8

# Fraction of all customers sampled into each system other than the CRM.
MEMBERSHIP_SHARES = {"erp": 0.90, "ecommerce": 0.80, "loyalty": 0.35}
MEMBERSHIP_SEED = 42

_SAMPLE_HASH_RANGE = 2**40


def get_distinct_people(source_customers: DataFrame) -> DataFrame:
    """Return the distinct non-null person keys from the per-order customer rows."""
    return (
        source_customers.filter(F.isnotnull(PERSON_KEY)).select(PERSON_KEY).distinct()
    )


def build_master_records(source_customers: DataFrame) -> DataFrame:
    """Deduplicate per-order customer rows by person key and assign consecutive ids in key order.

    City and state come from the same source row, preferring one with a non-null city.
    """
    locations = source_customers.filter(F.isnotnull(PERSON_KEY)).selectExpr(
        PERSON_KEY,
        "customer_city AS city",
        "customer_state AS state",
        "isnull(customer_city) AS vague",
    )
    customers = number_rows(
        get_first_row_per_key(locations, [PERSON_KEY], ["vague"]),
        [PERSON_KEY],
        "customer_no",
    )
    id_columns = generate_customer_ids("customer_no", INITIAL_ID_DIGITS)
    return customers.withColumns(id_columns).select(
        PERSON_KEY, "customer_no", *id_columns, "city", "state"
    )


def generate_customer_ids(number_column: str, digits: int) -> dict[str, Column]:
    """Build the global and per-system ids from the customer number, keyed by column name."""
    number_str = F.col(number_column).cast("string")

    def format_id(prefix: str, width: int) -> Column:
        return F.concat(
            F.lit(prefix),
            F.lpad(number_str, F.greatest(F.lit(width), F.length(number_str)), "0"),
        )

    system_ids = {
        DATASETS[name].id_column: format_id(prefix, digits)
        for name, prefix in ID_PREFIXES.items()
    }
    return {
        "global_customer_id": format_id(GLOBAL_ID_PREFIX, GLOBAL_ID_DIGITS),
        **system_ids,
    }


def is_sampled(system: str, fraction: float, seed: int = MEMBERSHIP_SEED) -> Column:
    """Return a boolean column indicating whether a customer is in the system's sample.

    Sampling hashes the person key, so the result is independent of partitioning, row order and retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share of {system} must be from 0 to 1, got {fraction}")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.lit(system), PERSON_KEY), _SAMPLE_HASH_RANGE
    )
    return hash_bucket < int(fraction * _SAMPLE_HASH_RANGE)


def sample_memberships(
    customers: DataFrame,
    fractions: Mapping[str, float] = MEMBERSHIP_SHARES,
    seed: int = MEMBERSHIP_SEED,
) -> DataFrame:
    """Return one row per system and sampled customer."""
    sample_flags = (
        record(source_system=F.lit(system), drawn=is_sampled(system, fraction, seed))
        for system, fraction in fractions.items()
    )
    return (
        customers.select(explode_records(sample_flags), PERSON_KEY)
        .filter("drawn")
        .drop("drawn")
    )
