"""Independent DuckDB SQL implementations of the vault queries, used as a reference in tests."""


def norm(value: str) -> str:
    return f"upper(trim(CAST({value} AS VARCHAR), ' '))"


def hashed(*values: str) -> str:
    return (
        "sha256("
        + " || '||' || ".join(f"coalesce({norm(v)}, '^^')" for v in values)
        + ")"
    )


def parse_amount_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '-?[0-9]{{1,12}}([.][0-9]{{1,2}})?')
               THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(18,2)) END"""


def parse_timestamp_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def latest(satellite_sql: str, key: str) -> str:
    return f"""SELECT * FROM ({satellite_sql})
               QUALIFY load_datetime = max(load_datetime) OVER (PARTITION BY {key})"""


def _key_occurrences_sql(*sources: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {norm(column)} AS bk, '{context}' AS context, _ingested_at, _source_system "
        f"FROM {table}"
        for table, column, context in sources
    )


def hub(entity: str, *sources: tuple[str, str, str]) -> str:
    return f"""
        SELECT {hashed("context", "bk")} AS {entity}_hk, bk AS {entity}_bk,
               context AS business_key_context, min(_ingested_at) AS load_datetime,
               min(_source_system) AS record_source
        FROM ({_key_occurrences_sql(*sources)}) WHERE bk <> '' GROUP BY context, bk"""


def satellite_rows_sql(table: str, key: str, key_expr: str, attributes: str) -> str:
    return f"""
        SELECT {key_expr} AS {key}, _ingested_at AS load_datetime, _source_system AS record_source,
               {attributes}, {hashed(*attributes.split(","))} AS hashdiff
        FROM {table}"""


def satellite(table: str, key: str, key_expr: str, attributes: str) -> str:
    order_by = ", ".join(f"{name} NULLS FIRST" for name in attributes.split(","))
    return f"""
        SELECT * FROM (
            SELECT * FROM ({satellite_rows_sql(table, key, key_expr, attributes)})
            QUALIFY row_number() OVER (
                PARTITION BY {key}, load_datetime ORDER BY hashdiff, {order_by}, record_source) = 1)
        QUALIFY hashdiff IS DISTINCT FROM
                lag(hashdiff) OVER (PARTITION BY {key} ORDER BY load_datetime)"""


CUSTOMER_SOURCES = (
    ("crm_customers", "crm_customer_id", "CRM"),
    ("erp_customers", "erp_customer_id", "ERP"),
    ("ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE"),
    ("loyalty_customers", "loyalty_customer_id", "LOYALTY"),
    ("erp_orders", "customer_id", "ECOMMERCE"),
    ("erp_orders", "erp_customer_id", "ERP"),
)
ORDER_HK = hashed("'ERP'", "order_id")

HUB_CUSTOMER = hub("customer", *CUSTOMER_SOURCES)
HUB_ORDER = hub(
    "order", ("erp_orders", "order_id", "ERP"), ("erp_payments", "order_id", "ERP")
)
HUB_PRODUCT = hub("product", ("ecommerce_products", "product_id", "ECOMMERCE"))
HUB_SELLER = hub("seller", ("ecommerce_sellers", "seller_id", "ECOMMERCE"))

LINK_CUSTOMER_ORDER = f"""
    SELECT {hashed("customer_hk", "order_hk")} AS customer_order_hk, * FROM (
        SELECT {hashed("'ERP'", "erp_customer_id")} AS customer_hk, {ORDER_HK} AS order_hk,
               _ingested_at AS load_datetime, _source_system AS record_source
        FROM erp_orders WHERE erp_customer_id IS NOT NULL
        UNION ALL
        SELECT {hashed("'ECOMMERCE'", "customer_id")}, {ORDER_HK}, _ingested_at, _source_system
        FROM erp_orders WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_hk, order_hk ORDER BY load_datetime, record_source) = 1"""

LINK_ORDER_PAYMENT_OCCURRENCE = f"""
    SELECT {hashed("order_hk", "payment_sequence_bk")} AS order_payment_hk, * FROM (
        SELECT {ORDER_HK} AS order_hk, {norm("payment_sequential")} AS payment_sequence_bk,
               _ingested_at AS load_datetime, _source_system AS record_source
        FROM erp_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY order_hk, payment_sequence_bk ORDER BY load_datetime, record_source) = 1"""

# Excludes load_datetime, which depends on when the load runs.
ORDER_ITEM_KEYS = f"""
    SELECT {hashed("order_hk", "product_hk", "seller_hk", "item_sequence_bk")} AS order_item_hk, *
    FROM (
        SELECT DISTINCT {ORDER_HK} AS order_hk, {hashed("'ECOMMERCE'", "product_id")} AS product_hk,
               {hashed("'ECOMMERCE'", "seller_id")} AS seller_hk,
               {norm("order_item_id")} AS item_sequence_bk, 'erp' AS record_source
        FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)"""

EVIDENCE = " UNION ALL ".join(
    f"""SELECT {hashed(f"'{context}'", key)} AS hk, '{context}' AS context, '{rule}' AS match_rule,
               {norm(column)} AS match_value, _ingested_at, _source_system
        FROM {table} WHERE {key} IS NOT NULL AND {column} IS NOT NULL"""
    for (table, key, context), rule, column in (
        (CUSTOMER_SOURCES[0], "EXACT_CPF", "cpf"),
        (CUSTOMER_SOURCES[1], "EXACT_CPF", "cpf"),
        (CUSTOMER_SOURCES[0], "EXACT_EMAIL", "email"),
        (CUSTOMER_SOURCES[1], "EXACT_EMAIL", "invoice_email"),
        (CUSTOMER_SOURCES[2], "EXACT_EMAIL", "email_address"),
    )
)

SAME_AS_LINK_CUSTOMER = f"""
    WITH first_seen AS (
        SELECT * FROM ({EVIDENCE})
        QUALIFY row_number() OVER (
            PARTITION BY hk, match_rule, match_value ORDER BY _ingested_at, _source_system) = 1)
    SELECT {hashed("a.hk", "b.hk", "match_rule")} AS same_as_customer_hk,
           a.hk AS customer_hk_left, b.hk AS customer_hk_right, a.context AS context_left,
           b.context AS context_right, match_rule, match_value, 1::DOUBLE AS match_score,
           'AUTO_MATCHED' AS match_status,
           greatest(a._ingested_at, b._ingested_at) AS load_datetime,
           a._source_system || '+' || b._source_system AS record_source
    FROM first_seen a JOIN first_seen b USING (match_rule, match_value)
    WHERE a.context <> b.context AND a.hk < b.hk
    QUALIFY row_number() OVER (
        PARTITION BY a.hk, b.hk, match_rule ORDER BY load_datetime, match_value) = 1"""

SATELLITE_SOURCES = {
    "sat_customer_crm": (
        "crm_customers",
        "customer_hk",
        hashed("'CRM'", "crm_customer_id"),
        """first_name, middle_name, last_name, full_name, cpf, birth_date, gender, marital_status,
           profession, annual_income, email, phone, street, city, state, status, risk_score,
           created_at, updated_at""",
    ),
    "sat_customer_erp": (
        "erp_customers",
        "customer_hk",
        hashed("'ERP'", "erp_customer_id"),
        """customer_name, cpf, tax_category, customer_group, payment_terms, credit_limit,
           account_manager, invoice_email, total_orders, first_purchase, last_purchase,
           total_spent, average_ticket""",
    ),
    "sat_customer_ecommerce": (
        "ecommerce_customers",
        "customer_hk",
        hashed("'ECOMMERCE'", "ecommerce_customer_id"),
        """username, display_name, email_address, phone_number, browser, operating_system, device,
           marketing_source, preferred_language, newsletter_optin, preferred_category,
           wishlist_items, abandoned_carts, account_created, last_login""",
    ),
    "sat_customer_loyalty": (
        "loyalty_customers",
        "customer_hk",
        hashed("'LOYALTY'", "loyalty_customer_id"),
        """member_name, join_date, points, redeemed_points, available_points, tier,
           wallet_balance, preferred_store, last_campaign, active_member""",
    ),
    "sat_order_erp": (
        "erp_orders",
        "order_hk",
        ORDER_HK,
        """order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date""",
    ),
    "sat_order_payment_erp": (
        "erp_payments",
        "order_payment_hk",
        hashed(ORDER_HK, "payment_sequential"),
        "payment_type, payment_installments, payment_value",
    ),
    "sat_product_ecommerce": (
        "ecommerce_products",
        "product_hk",
        hashed("'ECOMMERCE'", "product_id"),
        """product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
           product_width_cm, brand, supplier_code, is_active, launch_year""",
    ),
    "sat_seller_ecommerce": (
        "ecommerce_sellers",
        "seller_hk",
        hashed("'ECOMMERCE'", "seller_id"),
        """seller_zip_code_prefix, seller_city, seller_state, seller_rating, premium_partner,
           account_manager""",
    ),
}

SAT_CUSTOMER_CRM = satellite(*SATELLITE_SOURCES["sat_customer_crm"])
SAT_CUSTOMER_ERP = satellite(*SATELLITE_SOURCES["sat_customer_erp"])
SAT_CUSTOMER_ECOMMERCE = satellite(*SATELLITE_SOURCES["sat_customer_ecommerce"])
SAT_CUSTOMER_LOYALTY = satellite(*SATELLITE_SOURCES["sat_customer_loyalty"])
SAT_ORDER_ERP = satellite(*SATELLITE_SOURCES["sat_order_erp"])
SAT_ORDER_PAYMENT_ERP = satellite(*SATELLITE_SOURCES["sat_order_payment_erp"])
SAT_PRODUCT_ECOMMERCE = satellite(*SATELLITE_SOURCES["sat_product_ecommerce"])
SAT_SELLER_ECOMMERCE = satellite(*SATELLITE_SOURCES["sat_seller_ecommerce"])

VAULT = {
    "hub_customer": ("customer_hk", HUB_CUSTOMER),
    "hub_order": ("order_hk", HUB_ORDER),
    "hub_product": ("product_hk", HUB_PRODUCT),
    "hub_seller": ("seller_hk", HUB_SELLER),
    "link_customer_order": ("customer_order_hk", LINK_CUSTOMER_ORDER),
    "link_order_payment_occurrence": (
        "order_payment_hk",
        LINK_ORDER_PAYMENT_OCCURRENCE,
    ),
    "same_as_link_customer": ("same_as_customer_hk", SAME_AS_LINK_CUSTOMER),
    **{
        name: (source[1], satellite(*source))
        for name, source in SATELLITE_SOURCES.items()
    },
}
WITH_VAULT = "WITH " + ", ".join(
    f"{name} AS ({sql})" for name, (_, sql) in VAULT.items()
)

RAW_VAULT_LOAD = WITH_VAULT + " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, {key} AS hash_key, load_datetime, record_source,
               {"hashdiff" if name in SATELLITE_SOURCES else "NULL"} AS hashdiff FROM {name}"""
    for name, (key, _) in VAULT.items()
)

CUSTOMER_HISTORY = f"""
    SELECT customer_bk, load_datetime, (row_number() OVER w)::INT AS version_no,
           lead(load_datetime) OVER w AS valid_to, valid_to IS NULL AS is_current, city, status
    FROM ({SAT_CUSTOMER_CRM})
    JOIN (SELECT customer_hk, customer_bk FROM ({HUB_CUSTOMER})) USING (customer_hk)
    WINDOW w AS (PARTITION BY customer_hk ORDER BY load_datetime)"""


def _attribute_changes_sql(satellite_name: str) -> str:
    changes_sql = " UNION ALL ".join(
        f"""SELECT b.customer_hk, b.load_datetime, '{name}' AS attribute,
                   a.{name}::VARCHAR AS old_value, b.{name}::VARCHAR AS new_value
            FROM versions a JOIN versions b ON a.customer_hk = b.customer_hk AND a.n + 1 = b.n
            WHERE {norm(f"a.{name}")} IS DISTINCT FROM {norm(f"b.{name}")}"""
        for name in map(str.strip, SATELLITE_SOURCES[satellite_name][3].split(","))
    )
    return f"""
        WITH versions AS (
            SELECT *, row_number() OVER (PARTITION BY customer_hk ORDER BY load_datetime) AS n
            FROM ({VAULT[satellite_name][1]}))
        {changes_sql}"""


_CUSTOMER_SATELLITES = [
    name for name in SATELLITE_SOURCES if name.startswith("sat_customer")
]

ATTRIBUTE_CHANGE_LOG = _attribute_changes_sql("sat_customer_crm")
ATTRIBUTE_CHANGE_RATES = " UNION ALL ".join(
    f"""SELECT '{name}' AS satellite, attribute, count(customer_hk) AS changes,
               count(DISTINCT customer_hk) AS changed_keys
        FROM unnest(regexp_extract_all('{SATELLITE_SOURCES[name][3]}', '[a-z_]+')) t(attribute)
        LEFT JOIN (
            FROM ({_attribute_changes_sql(name)})
            WHERE customer_hk IN (
                SELECT customer_hk FROM ({HUB_CUSTOMER}) WHERE customer_bk <> '^^')
        ) USING (attribute) GROUP BY 2""" for name in _CUSTOMER_SATELLITES
)

CUSTOMER_KEY_TRACKING = f"""
    SELECT {hashed("context", "bk")} AS customer_hk, bk AS customer_bk,
           context AS business_key_context, min(_ingested_at) AS first_seen,
           max(_ingested_at) AS last_seen, count(DISTINCT _ingested_at) AS batch_count,
           count(*) AS row_count
    FROM ({_key_occurrences_sql(*CUSTOMER_SOURCES)}) WHERE bk <> '' GROUP BY context, bk"""

_LOAD_DAYS = " UNION ".join(
    f"SELECT _ingested_at::DATE AS as_of_date FROM {SATELLITE_SOURCES[name][0]}"
    for name in _CUSTOMER_SATELLITES
)
_CUSTOMER_VERSIONS = " UNION ALL ".join(
    f"SELECT customer_hk, '{name}' AS satellite, load_datetime, hashdiff FROM ({VAULT[name][1]})"
    for name in _CUSTOMER_SATELLITES
)


def _point_in_time_sql(days: str) -> str:
    return f"""
        SELECT customer_hk, as_of_date, satellite, max(load_datetime) AS version_load_datetime,
               arg_max(hashdiff, load_datetime) AS hashdiff
        FROM ({_CUSTOMER_VERSIONS}) JOIN ({days}) ON load_datetime::DATE <= as_of_date
        GROUP BY ALL"""


CUSTOMER_POINT_IN_TIME = _point_in_time_sql(_LOAD_DAYS)
POINT_IN_TIME_ON_CHANGE_DAYS = _point_in_time_sql(
    f"SELECT DISTINCT load_datetime::DATE AS as_of_date FROM ({_CUSTOMER_VERSIONS})"
)

ORDER_CUSTOMER_AS_OF = f"""
    WITH purchases AS (
        SELECT {norm("order_id")} AS order_bk, {norm("erp_customer_id")} AS customer_bk,
               min({parse_timestamp_sql("order_purchase_timestamp")}) AS purchased_at
        FROM erp_orders WHERE order_bk <> '' AND customer_bk <> '' GROUP BY ALL)
    SELECT purchases.*, load_datetime AS version_load_datetime, customer_group, payment_terms,
           credit_limit
    FROM purchases LEFT JOIN ({SAT_CUSTOMER_ERP})
      ON customer_hk = {hashed("'ERP'", "customer_bk")} AND load_datetime <= purchased_at
    QUALIFY row_number() OVER (
        PARTITION BY order_bk, customer_bk ORDER BY load_datetime DESC) = 1"""

CUSTOMER_IDENTITY_LOOKUP = f"""
    WITH hub AS ({HUB_CUSTOMER}), links AS ({SAME_AS_LINK_CUSTOMER})
    SELECT own.business_key_context, own.customer_bk, other.business_key_context AS other_context,
           other.customer_bk AS other_bk, bool_or(match_rule = 'EXACT_CPF') AS by_cpf,
           bool_or(match_rule = 'EXACT_EMAIL') AS by_email, min(pair.load_datetime) AS matched_since
    FROM (SELECT customer_hk_left AS a, customer_hk_right AS b, * FROM links
          UNION ALL SELECT customer_hk_right, customer_hk_left, * FROM links) pair
    JOIN hub own ON own.customer_hk = a JOIN hub other ON other.customer_hk = b
    GROUP BY ALL"""

ORDER_IDENTITY_NAVIGATION = f"""
    WITH placed AS (
        SELECT order_bk, buyer.business_key_context, customer_bk
        FROM ({LINK_CUSTOMER_ORDER}) JOIN ({HUB_ORDER}) USING (order_hk)
        JOIN ({HUB_CUSTOMER}) buyer USING (customer_hk))
    SELECT order_bk, business_key_context, customer_bk, min(hops) AS hops
    FROM (SELECT *, 0 AS hops FROM placed
          UNION ALL
          SELECT order_bk, other_context, other_bk, 1
          FROM placed JOIN ({CUSTOMER_IDENTITY_LOOKUP}) USING (business_key_context, customer_bk))
    GROUP BY ALL"""

CUSTOMER_ORDER_PAYMENT_BRIDGE = f"""
    SELECT customer_hk, order_hk, order_status, count(payment.order_payment_hk) AS payment_count,
           sum({parse_amount_sql("payment_value")})::DECIMAL(18,2) AS paid_total
    FROM ({LINK_CUSTOMER_ORDER})
    LEFT JOIN ({latest(SAT_ORDER_ERP, "order_hk")}) USING (order_hk)
    LEFT JOIN ({LINK_ORDER_PAYMENT_OCCURRENCE}) payment USING (order_hk)
    LEFT JOIN ({latest(SAT_ORDER_PAYMENT_ERP, "order_payment_hk")}) USING (order_payment_hk)
    GROUP BY ALL"""

_PARENTS = {
    "customer_hk": "hub_customer",
    "order_hk": "hub_order",
    "product_hk": "hub_product",
    "seller_hk": "hub_seller",
    "order_payment_hk": "link_order_payment_occurrence",
}
_REFERENCES = (
    ("link_customer_order", "customer_hk", "customer_hk"),
    ("link_customer_order", "order_hk", "order_hk"),
    ("link_order_payment_occurrence", "order_hk", "order_hk"),
    ("same_as_link_customer", "customer_hk_left", "customer_hk"),
    ("same_as_link_customer", "customer_hk_right", "customer_hk"),
    *((name, source[1], source[1]) for name, source in SATELLITE_SOURCES.items()),
)
_WITHOUT_PARENT = [
    f"""SELECT '{name}' AS object_name, 'NO_PARENT' AS problem, {column} AS hash_key FROM {name}
        WHERE {column} NOT IN (SELECT {key} FROM {_PARENTS[key]})"""
    for name, column, key in _REFERENCES
]
_WITHOUT_SATELLITE = [
    f"SELECT '{parent}', 'NO_SATELLITE', {key} FROM {parent} WHERE "
    + " AND ".join(
        f"{key} NOT IN (SELECT {key} FROM {name})"
        for name, source in SATELLITE_SOURCES.items()
        if source[1] == key
    )
    for key, parent in _PARENTS.items()
    if parent.startswith("hub")
]
VAULT_ORPHAN_REPORT = f"""{WITH_VAULT}
    SELECT *, count(*) AS row_count
    FROM ({" UNION ALL ".join(_WITHOUT_PARENT + _WITHOUT_SATELLITE)}) GROUP BY ALL"""

VAULT_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS satellite, load_date, bronze_rows,
               bronze_rows - variants AS repeated_rows,
               variants - kept AS conflicting_rows, kept - coalesce(n, 0) AS unchanged_rows,
               coalesce(n, 0) AS stored_rows
        FROM (SELECT load_datetime::DATE AS load_date, count(*) AS bronze_rows,
                     count(DISTINCT ({source[1]}, load_datetime, hashdiff)) AS variants,
                     count(DISTINCT ({source[1]}, load_datetime)) AS kept
              FROM ({satellite_rows_sql(*source)}) GROUP BY ALL)
        LEFT JOIN (SELECT load_datetime::DATE AS load_date, count(*) AS n
                   FROM ({satellite(*source)}) GROUP BY ALL) USING (load_date)"""
    for name, source in SATELLITE_SOURCES.items()
)
