"""Identity resolution queries over a directory of tables (`<name>.parquet`).

Any data a job persists is written to a new location in the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hubwright.functions.hashing import pack_hashes
from hubwright.identity import candidates, link_audit, match_model, match_weights
from hubwright.identity.rule_quality import evaluate_match_rules
from hubwright.session import run_in_parallel
from hubwright.sources.datasets import CUSTOMER_DATASETS
from hubwright.sources.scratch import materialize, new_scratch_schema
from hubwright.sources.tables import Tables, read_tables
from hubwright.vault.loader import sightings, stage
from hubwright.vault.model import (
    HUB_CUSTOMER,
    LINK_CUSTOMER_ORDER,
    SAME_AS_CUSTOMER,
    SAT_CUSTOMER_CRM,
)
from hubwright.vault.satellites import versions

_MATCHED_TABLES = SAME_AS_CUSTOMER.tables


def same_as_shared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax numbers and emails shared within a source system, and the pairs each generates."""
    bronze = read_tables(spark, data_dir, _MATCHED_TABLES)
    return link_audit.shared_values(sightings(SAME_AS_CUSTOMER, bronze))


def match_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each same-as rule against the customer master."""
    tables = read_tables(spark, data_dir, [*_MATCHED_TABLES, "customer_master"])
    return evaluate_match_rules(tables, tables["customer_master"])
