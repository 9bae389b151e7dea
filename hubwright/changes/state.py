"""Build a system's initial state from its latest record for each customer in the master."""

from pyspark.sql import DataFrame

from hubwright.functions.hashing import is_not_blank, normalized
from hubwright.operators.skew import lookup_join
from hubwright.sources.datasets import PERSON_KEY
from hubwright.vault.lineage import AUDIT_COLUMNS
from hubwright.vault.model import Satellite
from hubwright.vault.satellites import get_latest_versions


def get_customer_state(
    master: DataFrame, satellite: Satellite, history: DataFrame
) -> DataFrame:
    """Join the master's person keys and system ids to their latest satellite attributes."""
    hash_key = satellite.hash_key
    (key_source,) = satellite.key_sources
    master_ids = master.filter(is_not_blank(key_source.column)).select(
        PERSON_KEY, key_source.column, key_source.hashed().alias(hash_key)
    )
    return lookup_join(
        master_ids, get_latest_versions(history, hash_key), [hash_key]
    ).drop(hash_key, *AUDIT_COLUMNS, "hashdiff")


def get_existing_system_ids(
    master: DataFrame, system_records: DataFrame, id_column: str
) -> DataFrame:
    """Return the person key and system id of customers whose reserved id exists in the system."""
    business_key = normalized(id_column).alias("business_key")
    master_ids = master.filter(is_not_blank(id_column)).select(
        PERSON_KEY, id_column, business_key
    )
    existing_keys = system_records.select(business_key).distinct()
    return lookup_join(master_ids, existing_keys, ["business_key"], "left_semi").drop(
        "business_key"
    )
