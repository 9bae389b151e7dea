"""Independent DuckDB SQL implementations of the change queries, used as a reference in tests."""

from hubwright.customers.duckdb_sql import credit_limit_sql, group_and_terms_sql, tier
from hubwright.vault import duckdb_sql as vault
from hubwright.vault.duckdb_sql import hashed, latest, norm

EVENTS = "(SELECT DISTINCT * FROM change_events)"


def last_value_sql(value: str, condition: str) -> str:
    return f"last({value} ORDER BY event_time, event_id) FILTER ({condition})"


def customer_state_sql(satellite: str, system: str) -> str:
    id_column = f"{system.lower()}_customer_id"
    return f"""(
        SELECT customer_unique_id, {id_column}, version.*
        FROM customer_master JOIN ({latest(satellite, "customer_hk")}) version
          ON customer_hk = {hashed(f"'{system}'", id_column)}
        WHERE {norm(id_column)} <> '')"""


def holds(system: str) -> str:
    id_column = f"{system}_customer_id"
    known_ids_sql = f"SELECT {norm(id_column)} FROM {system}_customers"
    return f"{norm(id_column)} <> '' AND {norm(id_column)} IN ({known_ids_sql})"


_CRM = customer_state_sql(vault.SAT_CUSTOMER_CRM, "CRM")
_ERP = customer_state_sql(vault.SAT_CUSTOMER_ERP, "ERP")
_ACCOUNTS = customer_state_sql(vault.SAT_CUSTOMER_ECOMMERCE, "ECOMMERCE")
_MEMBERS = customer_state_sql(vault.SAT_CUSTOMER_LOYALTY, "LOYALTY")

_FULL_ADDRESS = (
    "event_type = 'ADDRESS_CHANGED' AND payload.street || payload.city || payload.state"
)
APPLY_CONTACT_CHANGES = f"""
    SELECT customer_unique_id, crm_customer_id, coalesce(new_phone, phone) AS phone,
           coalesce(new_email, email) AS email, coalesce(address.street, street) AS street,
           coalesce(address.city, city) AS city, coalesce(address.state, state) AS state,
           n IS NOT NULL AS changed
    FROM {_CRM} LEFT JOIN (
        SELECT customer_unique_id, count(*) AS n,
            {last_value_sql("payload.phone", "event_type = 'PHONE_CHANGED' AND payload.phone IS NOT NULL")}
                AS new_phone,
            {last_value_sql("payload.email", "event_type = 'EMAIL_CHANGED' AND payload.email IS NOT NULL")}
                AS new_email,
            {last_value_sql("payload", f"{_FULL_ADDRESS} IS NOT NULL")} AS address
        FROM {EVENTS} WHERE event_type IN ('PHONE_CHANGED', 'EMAIL_CHANGED', 'ADDRESS_CHANGED')
        GROUP BY 1) USING (customer_unique_id)"""

APPLY_LOGINS = f"""
    SELECT customer_unique_id, ecommerce_customer_id, greatest(last_login, newest) AS last_login,
           coalesce(new_browser, browser) AS browser, coalesce(new_device, device) AS device,
           coalesce(n, 0) AS login_count
    FROM {_ACCOUNTS} LEFT JOIN (
        SELECT customer_unique_id, count(*) AS n, max(event_time) AS newest,
               {last_value_sql("payload.browser", "payload.browser IS NOT NULL")} AS new_browser,
               {last_value_sql("payload.device", "payload.device IS NOT NULL")} AS new_device
        FROM {EVENTS} WHERE event_type = 'LOGIN' GROUP BY 1) USING (customer_unique_id)"""

APPLY_NEW_ORDERS = f"""
    WITH totals AS (
        SELECT *, coalesce(total_orders, 0) + n AS all_orders,
               (coalesce(total_spent, 0) + amount)::DECIMAL(18,2) AS spent
        FROM {_ERP} LEFT JOIN (
            SELECT customer_unique_id, count(*) AS n, coalesce(sum(payload.amount), 0) AS amount
            FROM {EVENTS} WHERE event_type = 'NEW_ORDER' GROUP BY 1) USING (customer_unique_id))
    SELECT customer_unique_id, 0::BIGINT AS new_orders, total_orders, total_spent, average_ticket,
           customer_group, payment_terms, credit_limit
    FROM totals WHERE n IS NULL
    UNION ALL
    SELECT customer_unique_id, n, all_orders, spent,
           IF(all_orders > 0,
              sign(spent) * (((abs(spent) * 200)::BIGINT + all_orders) // (2 * all_orders)) * 0.01,
              0)::DECIMAL(18,2),
           {", ".join(group_and_terms_sql("spent"))}, {credit_limit_sql("spent", "all_orders")}
    FROM totals WHERE n IS NOT NULL"""

APPLY_REDEMPTIONS = f"""
    WITH RECURSIVE requests AS (
        SELECT event_id, customer_unique_id, greatest(payload.points, 0)::BIGINT AS requested,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY event_time, event_id)
                   AS n
        FROM {EVENTS} WHERE event_type = 'LOYALTY_REDEEM'),
    steps AS (
        SELECT 0::BIGINT AS n, NULL::BIGINT AS event_id, customer_unique_id, 0::BIGINT AS requested,
               0::BIGINT AS granted, greatest(available_points, 0)::BIGINT AS available_after,
               coalesce(redeemed_points, 0)::BIGINT AS redeemed_after
        FROM {_MEMBERS}
        UNION ALL
        SELECT r.n, r.event_id, r.customer_unique_id, r.requested,
               least(r.requested, s.available_after) AS moved,
               s.available_after - moved, s.redeemed_after + moved
        FROM steps s JOIN requests r
          ON r.customer_unique_id = s.customer_unique_id AND r.n = s.n + 1)
    SELECT * EXCLUDE (n) FROM steps WHERE n > 0"""

RECOMPUTE_LOYALTY = f"""
    WITH members AS (
        SELECT member.*, coalesce(earned, points, 0) AS new_points,
               (coalesce(redeemed_points, 0) + coalesce(granted, 0))::BIGINT AS new_redeemed,
               EXISTS (SELECT 1 FROM change_events e
                       WHERE e.customer_unique_id = member.customer_unique_id
                         AND event_type IN ('NEW_ORDER', 'LOYALTY_REDEEM')) AS changed
        FROM {_MEMBERS} member
        LEFT JOIN (SELECT customer_unique_id, trunc(coalesce(total_spent, 0) * 10)::BIGINT AS earned
                   FROM ({APPLY_NEW_ORDERS})) USING (customer_unique_id)
        LEFT JOIN (SELECT customer_unique_id, sum(granted) AS granted
                   FROM ({APPLY_REDEMPTIONS}) GROUP BY 1) USING (customer_unique_id))
    SELECT customer_unique_id, points, redeemed_points, available_points, tier, wallet_balance,
           changed
    FROM members WHERE NOT changed
    UNION ALL
    SELECT customer_unique_id, new_points, new_redeemed, greatest(new_points - new_redeemed, 0),
           {tier("new_points")}, (new_points * 0.01)::DECIMAL(18,2), changed
    FROM members WHERE changed"""

LOYALTY_DAILY_LEDGER = f"""
    WITH RECURSIVE days AS (
        SELECT customer_unique_id, received_at::DATE AS run_date,
               sum(IF(event_type = 'NEW_ORDER', 0, greatest(payload.points, 0)))::BIGINT AS asked,
               sum(IF(event_type = 'NEW_ORDER', coalesce(payload.amount, 0), 0)) AS amount,
               row_number() OVER (PARTITION BY customer_unique_id ORDER BY run_date) AS n
        FROM {EVENTS} WHERE event_type IN ('NEW_ORDER', 'LOYALTY_REDEEM') GROUP BY 1, 2),
    steps AS (
        SELECT 0::BIGINT AS n, customer_unique_id, NULL::DATE AS run_date, 0::BIGINT AS granted,
               coalesce(redeemed_points, 0)::BIGINT AS redeemed_points,
               coalesce(total_spent, 0)::DECIMAL(18,2) AS total_spent, 0::BIGINT AS points,
               greatest(available_points, 0)::BIGINT AS available_points
        FROM {_MEMBERS} JOIN {_ERP} USING (customer_unique_id)
        UNION ALL
        SELECT d.n, d.customer_unique_id, d.run_date, least(s.available_points, asked) AS moved,
               s.redeemed_points + moved AS redeemed, s.total_spent + amount AS spent,
               trunc(spent * 10) AS earned, greatest(earned - redeemed, 0)
        FROM steps s JOIN days d ON d.customer_unique_id = s.customer_unique_id AND d.n = s.n + 1)
    SELECT * EXCLUDE (n), {tier("points")} AS tier FROM steps WHERE n > 0"""

ONBOARD_NEW_CUSTOMERS = f"""
    WITH sign_ups AS (
        SELECT customer_unique_id, event_time, event_id, payload.*
        FROM {EVENTS} ANTI JOIN customer_master USING (customer_unique_id)
        WHERE event_type = 'NEW_CUSTOMER' AND customer_unique_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_unique_id ORDER BY event_time, event_id) = 1),
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY event_time, event_id)
                  + (SELECT count(*) FROM customer_master) AS n
        FROM sign_ups)
    SELECT customer_unique_id, printf('CUST%08d', n) AS global_customer_id,
           printf('CRM%08d', n) AS crm_customer_id, printf('ERP%08d', n) AS erp_customer_id,
           printf('WEB%08d', n) AS ecommerce_customer_id,
           printf('LOY%08d', n) AS loyalty_customer_id,
           list_aggregate([first_name, middle_name, last_name], 'string_agg', ' ') AS full_name,
           list_aggregate([last_name, first_name], 'string_agg', ', ') AS customer_name,
           email, phone, event_time::DATE AS join_date, 'ACTIVE' AS status,
           0::BIGINT AS total_orders, 3000::DECIMAL(18,2) AS credit_limit,
           'Retail' AS customer_group, 'NET15' AS payment_terms, 0::BIGINT AS points,
           'Bronze' AS tier
    FROM numbered"""

CHANGED_CUSTOMER_KEYS = f"WITH onboarded AS ({ONBOARD_NEW_CUSTOMERS})" + " UNION ALL ".join(
    f"""SELECT '{system}_customers' AS dataset, customer_unique_id,
               {system}_customer_id AS business_key, 'U' AS operation
        FROM customer_master
        WHERE {holds(system)} AND customer_unique_id IN (
            SELECT customer_unique_id FROM change_events WHERE event_type IN ({event_types}))
        UNION ALL
        SELECT '{system}_customers', customer_unique_id, {system}_customer_id, 'I' FROM onboarded"""
    for system, event_types in (
        ("crm", "'PHONE_CHANGED', 'EMAIL_CHANGED', 'ADDRESS_CHANGED'"),
        ("erp", "'NEW_ORDER'"),
        ("ecommerce", "'LOGIN'"),
        ("loyalty", "'NEW_ORDER', 'LOYALTY_REDEEM'"),
    )
)

PUBLISH_NEW_ORDERS = f"""
    SELECT payload.order_id, event_time AS order_purchase_timestamp, 'delivered' AS order_status,
           erp_customer_id
    FROM {EVENTS}
    LEFT JOIN (SELECT * FROM customer_master WHERE {holds("erp")}) USING (customer_unique_id)
    WHERE event_type = 'NEW_ORDER'"""

APPEND_PAYMENT_STATE = f"""
    SELECT COLUMNS('^[^_]'), false AS is_new FROM erp_payments
    UNION ALL BY NAME
    SELECT payload.payment_id, payload.order_id, payload.amount::VARCHAR AS payment_value,
           true AS is_new
    FROM {EVENTS} WHERE event_type = 'NEW_ORDER'"""

CHANGE_EVENT_PROBLEMS = f"""
    SELECT event_id, event_type, customer_unique_id, received_at, CASE
        WHEN event_type NOT IN ('LOGIN', 'NEW_ORDER', 'LOYALTY_REDEEM', 'NEW_CUSTOMER',
            'PHONE_CHANGED', 'EMAIL_CHANGED', 'ADDRESS_CHANGED') THEN 'UNKNOWN_TYPE'
        WHEN customer_unique_id IS NULL THEN 'NO_PERSON'
        WHEN event_type = 'NEW_CUSTOMER' THEN CASE
            WHEN global_customer_id IS NOT NULL THEN 'ALREADY_A_CUSTOMER'
            WHEN row_number() OVER (
                PARTITION BY customer_unique_id, event_type ORDER BY event_time, event_id) > 1
                THEN 'REPEATED_SIGN_UP' END
        WHEN global_customer_id IS NULL THEN 'UNKNOWN_PERSON'
        WHEN CASE event_type
            WHEN 'LOGIN' THEN {holds("ecommerce")}
            WHEN 'NEW_ORDER' THEN {holds("erp")}
            WHEN 'LOYALTY_REDEEM' THEN {holds("loyalty")}
            ELSE {holds("crm")} END IS NOT TRUE THEN 'NOT_HELD'
        WHEN CASE event_type
            WHEN 'PHONE_CHANGED' THEN payload.phone
            WHEN 'EMAIL_CHANGED' THEN payload.email
            WHEN 'ADDRESS_CHANGED' THEN payload.street || payload.city || payload.state
            WHEN 'NEW_ORDER' THEN payload.order_id || payload.payment_id || payload.amount
            WHEN 'LOYALTY_REDEEM' THEN payload.points::VARCHAR
            ELSE '' END IS NULL THEN 'INCOMPLETE_PAYLOAD'
        WHEN event_type = 'LOYALTY_REDEEM' AND payload.points < 0 THEN 'NEGATIVE_POINTS'
        END AS problem
    FROM {EVENTS} LEFT JOIN customer_master USING (customer_unique_id)
    QUALIFY problem IS NOT NULL"""
