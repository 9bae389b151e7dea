"""Independent DuckDB SQL implementations of the customer queries, used as a reference in tests."""

from hubwright.vault.duckdb_sql import (
    SAT_PRODUCT_ECOMMERCE,
    hashed,
    latest,
    norm,
    parse_amount_sql,
    parse_timestamp_sql,
)


def group_and_terms_sql(spent: str) -> tuple[str, str]:
    band = f"""CASE WHEN {spent} IS NULL THEN 1 WHEN {spent} < 1000 THEN 2
                    WHEN {spent} < 5000 THEN 3
                    WHEN {spent} < 15000 THEN 4 ELSE 5 END"""
    return (
        f"['Prospect', 'Retail', 'Silver', 'Gold', 'Corporate'][{band}]",
        f"['PREPAID', 'NET15', 'NET30', 'NET45', 'NET60'][{band}]",
    )


def credit_limit_sql(spent: str, order_count: str) -> str:
    return f"""least(250000, round(greatest(3000, coalesce({spent}, 0) * 3.5)
                                   * IF({order_count} > 20, 1.5, 1), 2))::DECIMAL(18,2)"""


def tier(points: str) -> str:
    return f"""CASE WHEN {points} < 1000 THEN 'Bronze' WHEN {points} < 5000 THEN 'Silver'
                    WHEN {points} < 15000 THEN 'Gold' ELSE 'Platinum' END"""


MASTER_CUSTOMER_IDS = """
    SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS customer_no,
           printf('CUST%08d', customer_no) AS global_customer_id,
           printf('CRM%07d', customer_no) AS crm_customer_id,
           printf('ERP%07d', customer_no) AS erp_customer_id,
           printf('WEB%07d', customer_no) AS ecommerce_customer_id,
           printf('LOY%07d', customer_no) AS loyalty_customer_id,
           customer_city AS city, customer_state AS state
    FROM (SELECT * FROM source_customers WHERE customer_unique_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY customer_unique_id
              ORDER BY customer_city NULLS LAST, customer_state NULLS FIRST) = 1)"""

CONTACT_STANDARDIZE = r"""
    SELECT crm_customer_id, _ingested_at AS ingested_at,
           nullif(concat_ws(' ', nullif(trim(first_name, ' '), ''),
               nullif(trim(middle_name, ' '), ''), nullif(trim(last_name, ' '), '')), '')
               AS full_name,
           IF(length(p) >= 11, right(p, 11), NULL) AS phone,
           IF(length(c) = 11 AND c <> repeat(left(c, 1), 11), c, NULL) AS cpf,
           IF(regexp_full_match(e, '[^@]+@[^@]+'), e, NULL) AS email
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS p,
                 regexp_replace(cpf, '[^0-9]', '', 'g') AS c,
                 regexp_replace(lower(regexp_replace(email, '[\s\v]', '', 'g')), '@+', '@', 'g')
                     AS e
          FROM crm_customers)"""

ORDER_VALUE = f"""
    WITH deliveries AS (
        SELECT *, {norm("order_id")} AS order_bk, {parse_amount_sql("payment_value")} AS amount
        FROM erp_payments)
    SELECT order_bk, count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS order_value
    FROM (SELECT * FROM deliveries WHERE order_bk <> ''
          QUALIFY row_number() OVER (
              PARTITION BY order_bk, {norm("payment_sequential")}, {norm("payment_id")}
              ORDER BY amount IS NULL, _ingested_at DESC, amount DESC) = 1)
    GROUP BY order_bk"""

_PERSON_ORDERS = f"""
    SELECT customer_unique_id, {norm("order_id")} AS order_bk,
           min({parse_timestamp_sql("order_purchase_timestamp")}) AS first_time,
           max({parse_timestamp_sql("order_purchase_timestamp")}) AS last_time
    FROM source_customers JOIN erp_orders USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_bk <> '' GROUP BY ALL"""

CUSTOMER_PURCHASE_METRICS = f"""
    SELECT customer_unique_id, count(*) AS total_orders, min(first_time) AS first_purchase,
           max(last_time) AS last_purchase, sum(order_value)::DECIMAL(18,2) AS total_spent,
           avg(order_value)::DOUBLE AS average_ticket
    FROM ({_PERSON_ORDERS}) LEFT JOIN ({ORDER_VALUE}) USING (order_bk) GROUP BY ALL"""

FAVORITE_CATEGORY = f"""
    SELECT customer_unique_id, product_category_name AS preferred_category, count(*) AS line_count
    FROM ({_PERSON_ORDERS}) JOIN order_items ON order_bk = {norm("order_id")}
    JOIN ({latest(SAT_PRODUCT_ECOMMERCE, "product_hk")})
      ON product_hk = {hashed("'ECOMMERCE'", "product_id")}
    WHERE {norm("product_id")} <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY line_count DESC, preferred_category NULLS LAST) = 1"""

_SPENDING = f"""
    SELECT customer_unique_id, coalesce(total_orders, 0) AS total_orders, total_spent
    FROM (SELECT DISTINCT customer_unique_id FROM source_customers
          WHERE customer_unique_id IS NOT NULL)
    LEFT JOIN ({CUSTOMER_PURCHASE_METRICS}) USING (customer_unique_id)"""

# Omits manager_slot, which depends on a Spark-specific hash function.
ERP_CREDIT_TERMS = f"""
    SELECT *, {group_and_terms_sql("total_spent")[0]} AS customer_group,
           {group_and_terms_sql("total_spent")[1]} AS payment_terms,
           {credit_limit_sql("total_spent", "total_orders")} AS credit_limit
    FROM ({_SPENDING})"""

LOYALTY_OPENING_BALANCE = f"""
    SELECT customer_unique_id, trunc(coalesce(total_spent, 0) * 10)::BIGINT AS points,
           trunc(points * 0.4)::BIGINT AS redeemed_points,
           points - redeemed_points AS available_points, {tier("points")} AS tier,
           (points * 0.01)::DECIMAL(18,2) AS wallet_balance
    FROM ({_SPENDING})"""
