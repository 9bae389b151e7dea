"""Vault load and report queries over a directory of Bronze tables (`<name>.parquet`).

Loads write to a new scratch schema in the shared folder and return the stored rows. Reports build
their vault objects on the fly; to avoid that, pass stored tables to the underlying functions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.operators.grouping import union_all
from hubwright.session import map_in_parallel
from hubwright.sources.catalog import Schema
from hubwright.sources.scratch import materialize, new_scratch_schema
from hubwright.sources.tables import Tables, read_tables
from hubwright.vault import hubs, integrity, model, same_as
from hubwright.vault.lineage import AUDIT_COLUMNS
from hubwright.vault.loader import load_object, load_objects, sightings, stage
from hubwright.vault.satellites import versions


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer hub: one row per system and id, including ids found only in orders."""
    return _load_into_scratch_vault(spark, data_dir, model.HUB_CUSTOMER)


def hub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order hub, including orders referenced only by a payment."""
    return _load_into_scratch_vault(spark, data_dir, model.HUB_ORDER)


def hub_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hub of e-commerce products."""
    return _load_into_scratch_vault(spark, data_dir, model.HUB_PRODUCT)


def hub_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hub of e-commerce sellers."""
    return _load_into_scratch_vault(spark, data_dir, model.HUB_SELLER)


def link_customer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between customer identities and their orders."""
    return _load_into_scratch_vault(spark, data_dir, model.LINK_CUSTOMER_ORDER)


def link_order_payment_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment link, keyed by order and payment sequence number."""
    return _load_into_scratch_vault(spark, data_dir, model.LINK_ORDER_PAYMENT)


def link_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order item link, which relates products and sellers to orders."""
    return _load_into_scratch_vault(spark, data_dir, model.LINK_ORDER_ITEM)


def same_as_link_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same-as link, matching across systems on any past or current tax number or email."""
    return _load_into_scratch_vault(spark, data_dir, model.SAME_AS_CUSTOMER)


def sat_customer_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of CRM customer attributes."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_CUSTOMER_CRM)


def sat_customer_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of ERP customer terms and totals."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_CUSTOMER_ERP)


def sat_customer_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of e-commerce accounts."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_CUSTOMER_ECOMMERCE)


def sat_customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of loyalty memberships."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_CUSTOMER_LOYALTY)


def sat_order_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of order statuses and dates."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_ORDER)


def sat_order_payment_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of payment attributes."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_ORDER_PAYMENT)


def sat_product_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of product attributes."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_PRODUCT)


def sat_seller_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the satellite of seller attributes."""
    return _load_into_scratch_vault(spark, data_dir, model.SAT_SELLER)


def raw_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hubs, simulate a restart with a full load, and list all stored rows."""
    bronze = _read_source_tables(spark, data_dir, *model.RAW_VAULT)
    vault = new_scratch_schema(spark, "vault")
    load_objects(model.HUBS, bronze, vault)
    load_objects(model.RAW_VAULT, bronze, vault)
    return list_vault_rows(vault)


def list_vault_rows(vault: Schema) -> DataFrame:
    """Return the object name, hash key, audit columns and hashdiff of every raw vault row."""
    tables = vault.read(item.name for item in model.RAW_VAULT)
    null_hashdiff = F.lit(None).cast("string").alias("hashdiff")
    return union_all(
        tables[item.name].select(
            F.lit(item.name).alias("object_name"),
            F.col(item.hash_key).alias("hash_key"),
            *AUDIT_COLUMNS,
            "hashdiff" if isinstance(item, model.Satellite) else null_hashdiff,
        )
        for item in model.RAW_VAULT
    )


def customer_key_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each customer key was first and last seen in a customer record or an order."""
    bronze = _read_source_tables(spark, data_dir, model.HUB_CUSTOMER)
    return hubs.build_record_tracking(
        model.HUB_CUSTOMER, hubs.sightings(model.HUB_CUSTOMER, bronze)
    )


def vault_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vault keys with no parent and hub keys with no satellite rows."""
    bronze = _read_source_tables(spark, data_dir, *model.RAW_VAULT)

    def stage_keys(item: model.VaultObject) -> DataFrame:
        if isinstance(item, model.Satellite):
            return versions(item, bronze, [])
        if isinstance(item, model.SameAsLink):
            evidence_df = materialize(
                same_as.evidence(sightings(item, bronze)), "evidence"
            )
            return same_as.match_orphans(item, evidence_df, stage(item.hub, bronze))
        return stage(item, bronze)

    names = [item.name for item in model.RAW_VAULT]
    return integrity.find_orphans(
        dict(zip(names, map_in_parallel(spark, stage_keys, model.RAW_VAULT)))
    )


def vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's Bronze rows against their target satellite."""
    bronze = _read_source_tables(spark, data_dir, *model.SATELLITES)
    return integrity.compute_expected_reconciliation(bronze, model.SATELLITES)


def _read_source_tables(
    spark: SparkSession, data_dir: str, *objects: model.VaultObject
) -> Tables:
    return read_tables(spark, data_dir, model.get_source_tables(*objects))


def _load_into_scratch_vault(
    spark: SparkSession, data_dir: str, item: model.VaultObject
) -> DataFrame:
    bronze = _read_source_tables(spark, data_dir, item)
    return load_object(item, bronze, new_scratch_schema(spark, "vault")).read()


def _materialize_objects(
    spark: SparkSession, bronze: Tables, *objects: model.VaultObject
) -> list[DataFrame]:
    return map_in_parallel(
        spark, lambda item: materialize(stage(item, bronze), item.name), objects
    )
