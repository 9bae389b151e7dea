"""Customer table schemas for the master and each source system."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hubwright.sources.datasets import PERSON_KEY

TABLE_SCHEMAS = {
    "customer_master": """
        global_customer_id STRING, crm_customer_id STRING, erp_customer_id STRING,
        ecommerce_customer_id STRING, loyalty_customer_id STRING""",
    "crm_customers": """
        crm_customer_id STRING, first_name STRING, middle_name STRING, last_name STRING,
        full_name STRING, cpf STRING, birth_date DATE, gender STRING, marital_status STRING,
        profession STRING, annual_income INT, email STRING, phone STRING, street STRING,
        city STRING, state STRING, status STRING, risk_score INT, created_at DATE,
        updated_at DATE""",
    "erp_customers": """
        erp_customer_id STRING, customer_name STRING, cpf STRING, tax_category STRING,
        customer_group STRING, payment_terms STRING, credit_limit DECIMAL(18,2),
        account_manager STRING, invoice_email STRING, total_orders BIGINT,
        first_purchase TIMESTAMP_NTZ, last_purchase TIMESTAMP_NTZ, total_spent DECIMAL(18,2),
        average_ticket DECIMAL(18,2)""",
    "ecommerce_customers": """
        ecommerce_customer_id STRING, username STRING, display_name STRING, email_address STRING,
        phone_number STRING, browser STRING, operating_system STRING, device STRING,
        marketing_source STRING, preferred_language STRING, newsletter_optin BOOLEAN,
        preferred_category STRING, wishlist_items INT, abandoned_carts INT, account_created DATE,
        last_login TIMESTAMP_NTZ""",
    "loyalty_customers": """
        loyalty_customer_id STRING, member_name STRING, join_date DATE, points BIGINT,
        redeemed_points BIGINT, available_points BIGINT, tier STRING, wallet_balance DECIMAL(18,2),
        preferred_store STRING, last_campaign STRING, active_member BOOLEAN""",
}


def conform_to_schema(customers: DataFrame, table: str) -> DataFrame:
    """Select and cast the person key and the table's columns by name; missing columns become null."""
    return customers.to(
        StructType.fromDDL(f"{PERSON_KEY} STRING, {TABLE_SCHEMAS[table]}")
    )
