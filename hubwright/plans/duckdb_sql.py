"""Independent reference implementations of the jobs in DuckDB SQL, for comparison in tests."""

from hubwright.changes.duckdb_sql import CHANGED_CUSTOMER_KEYS, holds
from hubwright.identity.duckdb_sql import GOLDEN_CUSTOMER, IDENTITY_GROUPS
from hubwright.vault.duckdb_sql import (
    CUSTOMER_ORDER_PAYMENT_BRIDGE,
    POINT_IN_TIME_ON_CHANGE_DAYS,
)

_CUSTOMER_COUNTS = [
    f"""SELECT '{system}_customers' AS dataset, count(*) AS incremental_rows,
               count(*) FILTER (operation = 'I')
                   + (SELECT count(*) FROM customer_master WHERE {holds(system)}) AS state_rows
        FROM changed WHERE dataset = '{system}_customers'"""
    for system in ("crm", "erp", "ecommerce", "loyalty")
]
_TRANSACTION_COUNTS = [
    f"""SELECT '{table}', count(DISTINCT event_id) AS n, n + (SELECT count(*) FROM {table})
        FROM change_events WHERE event_type = 'NEW_ORDER'"""
    for table in ("erp_orders", "erp_payments")
]

DAILY_INCREMENT_PUBLISH = f"""
    WITH changed AS ({CHANGED_CUSTOMER_KEYS})
    SELECT dataset, (SELECT max(received_at)::DATE FROM change_events) AS run_date,
           (SELECT max(received_at)::DATE + 1 FROM change_events) AS next_run_date,
           incremental_rows, state_rows
    FROM ({" UNION ALL ".join(_CUSTOMER_COUNTS + _TRANSACTION_COUNTS)})"""

BUSINESS_VAULT_BUILD = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS object_name, * FROM ({query})"
    for name, query in (
        ("customer_point_in_time", POINT_IN_TIME_ON_CHANGE_DAYS),
        ("customer_order_payment_bridge", CUSTOMER_ORDER_PAYMENT_BRIDGE),
        ("identity_groups", IDENTITY_GROUPS),
        ("golden_customer", GOLDEN_CUSTOMER),
    )
)
