"""Independent DuckDB SQL implementations of the audit reports, used as a reference in tests."""

from hubwright.sources.datasets import (
    DATASETS,
    GRAIN_KEYS,
    INTERNAL_TABLES,
    SOURCE_EXPORTS,
)
from hubwright.vault.duckdb_sql import parse_amount_sql, parse_timestamp_sql

BRONZE_FILE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, source_file, row_count, source_date, ingested_at,
               (ingested_at::DATE - source_date)::INT AS days_late, rescued_rows,
               nullif(first_value(source_file) OVER (
                   PARTITION BY content ORDER BY ingested_at, source_file), source_file)
                   AS repeat_of
        FROM (SELECT _source_file AS source_file, count(*) AS row_count,
                     min(_source_date) AS source_date, min(_ingested_at) AS ingested_at,
                     count(_rescued_data) AS rescued_rows, list(record ORDER BY record) AS content
              FROM (SELECT *, to_json(struct_pack(*COLUMNS('^[^_]')))::VARCHAR AS record
                    FROM {table})
              GROUP BY 1)"""
    for table in DATASETS
)

DATASET_SHAPE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, count(*) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count
        FROM {table}""" for table in (*DATASETS, *SOURCE_EXPORTS, *INTERNAL_TABLES)
)

SOURCE_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
               count(DISTINCT {column}) AS distinct_values, count(*) - count({column}) AS null_rows
        FROM {table}""" for table, columns in GRAIN_KEYS.items() for column in columns
)

DUPLICATE_PAYMENT_KEYS = """
    SELECT order_id, payment_sequential, count(*) AS row_count
    FROM erp_payments GROUP BY 1, 2 HAVING row_count > 1"""

_EMAIL = r"regexp_full_match(trim(#, ' '), '[^@\x20\x09-\x0D]+@[^@\x20\x09-\x0D]+')"
_TIME = parse_timestamp_sql("trim(#, ' ')") + " IS NOT NULL"
_COUNT = "regexp_full_match(trim(#, ' '), '[0-9]{1,9}')"
# Validation rules as (table, column, predicate), where # is a placeholder for the column name.
_CONDITIONS = (
    ("crm_customers", "annual_income", "# BETWEEN 25000 AND 350000"),
    ("crm_customers", "email", _EMAIL),
    ("crm_customers", "status", "trim(#, ' ') IN ('ACTIVE', 'INACTIVE', 'PROSPECT')"),
    ("crm_customers", "risk_score", "# BETWEEN 0 AND 100"),
    ("erp_customers", "tax_category", "trim(#, ' ') IN ('Normal', 'Simples', 'MEI')"),
    ("erp_customers", "invoice_email", _EMAIL),
    ("ecommerce_customers", "email_address", _EMAIL),
    (
        "loyalty_customers",
        "tier",
        "trim(#, ' ') IN ('Bronze', 'Silver', 'Gold', 'Platinum')",
    ),
    ("erp_orders", "order_purchase_timestamp", _TIME),
    ("erp_orders", "order_approved_at", _TIME),
    ("erp_orders", "order_delivered_carrier_date", _TIME),
    ("erp_orders", "order_delivered_customer_date", _TIME),
    ("erp_orders", "order_estimated_delivery_date", _TIME),
    ("erp_payments", "payment_sequential", _COUNT),
    ("erp_payments", "payment_installments", _COUNT),
    ("erp_payments", "payment_value", parse_amount_sql("#") + " IS NOT NULL"),
    ("ecommerce_sellers", "seller_rating", "# BETWEEN 3.5 AND 5"),
)


def _validation_sql(table: str) -> str:
    key = DATASETS[table].id_column
    failure_exprs = "".join(
        f", IF(# IS NULL OR {condition}, NULL, '#')".replace("#", column)
        for rule_table, column, condition in _CONDITIONS
        if rule_table == table
    )
    return f"""
        SELECT '{table}' AS table_name, {key} AS business_key, _ingested_at AS ingested_at,
               list_sort(list_distinct([
                   IF(trim({key}, ' ') <> '', NULL, '{key}'),
                   IF(_rescued_data IS NULL, NULL, '_rescued_data'){failure_exprs}])) AS failed_columns,
               len(failed_columns) = 0 AS accepted
        FROM {table}"""


BRONZE_QUALITY_GATE = " UNION ALL ".join(map(_validation_sql, DATASETS))
