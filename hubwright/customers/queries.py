"""Customer queries over a directory of Parquet tables (`<name>.parquet`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubwright.customers import master, purchases, terms
from hubwright.functions import text
from hubwright.operators.encoding import repair_text_columns
from hubwright.sources.datasets import PERSON_KEY, drop_lineage_columns
from hubwright.sources.tables import read_table, read_tables
from hubwright.vault.model import SAT_PRODUCT
from hubwright.vault.satellites import versions

_PURCHASE_TABLES = ("source_customers", "erp_orders", "erp_payments")


def master_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per customer, with consecutive IDs for the four source systems."""
    return master.build_master_records(read_table(spark, data_dir, "source_customers"))


def system_membership_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample customers deterministically for the ERP, e-commerce and loyalty extracts."""
    return master.sample_memberships(
        master.get_distinct_people(read_table(spark, data_dir, "source_customers"))
    )


def text_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM records with mojibake repaired."""
    return repair_text_columns(
        drop_lineage_columns(read_table(spark, data_dir, "crm_customers"))
    )


def contact_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize CRM names, phone numbers, CPFs (tax IDs) and emails for matching."""
    return read_table(spark, data_dir, "crm_customers").select(
        "crm_customer_id",
        F.col("_ingested_at").alias("ingested_at"),
        text.standardize_name("first_name", "middle_name", "last_name").alias(
            "full_name"
        ),
        text.standard_phone("phone").alias("phone"),
        text.standard_cpf("cpf").alias("cpf"),
        text.standard_email("email").alias("email"),
    )


def order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payment amount for each order."""
    return purchases.aggregate_order_payments(
        read_table(spark, data_dir, "erp_payments")
    )


def customer_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, first and last purchase, total spend and average order value per buyer."""
    return purchases.compute_purchase_metrics(
        *read_tables(spark, data_dir, _PURCHASE_TABLES).values()
    )


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased product category."""
    tables = read_tables(
        spark,
        data_dir,
        ["source_customers", "erp_orders", "order_items", "ecommerce_products"],
    )
    product_history = versions(SAT_PRODUCT, tables, [purchases.CATEGORY])
    return purchases.find_favorite_categories(
        tables["source_customers"],
        tables["erp_orders"],
        tables["order_items"],
        product_history,
    )


def erp_customer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's group, payment terms, credit limit and account manager slot."""
    return terms.with_erp_terms(_load_customer_spending(spark, data_dir))


def loyalty_opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's opening loyalty points, tier and wallet balance."""
    balances = terms.with_opening_balance(_load_customer_spending(spark, data_dir))
    return balances.drop("total_orders", "total_spent")


def _load_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order count and total spend for all customers, including those with no orders."""
    tables = read_tables(spark, data_dir, _PURCHASE_TABLES)
    return (
        master.get_distinct_people(tables["source_customers"])
        .join(purchases.compute_purchase_metrics(*tables.values()), PERSON_KEY, "left")
        .select(
            PERSON_KEY,
            F.zeroifnull("total_orders").alias("total_orders"),
            "total_spent",
        )
    )
