"""The identity queries in plain DuckDB SQL: an independent statement that tests compare with.

Unlike the library, these list every pair and follow every path.
"""

from hubwright.vault import duckdb_sql as vault
from hubwright.vault.duckdb_sql import (
    CUSTOMER_SOURCES,
    EVIDENCE,
    HUB_CUSTOMER,
    LINK_CUSTOMER_ORDER,
    SAME_AS_LINK_CUSTOMER,
    hashed,
    latest,
    norm,
)

CURRENT_DETAILS = " UNION ALL ".join(
    f"""SELECT customer_hk, '{context}' AS context, {place} AS precedence, load_datetime, {details}
        FROM ({latest(satellite, "customer_hk")})"""
    for place, (context, satellite, details) in enumerate(
        (
            (
                "CRM",
                vault.SAT_CUSTOMER_CRM,
                "full_name AS name, first_name, cpf, email, phone",
            ),
            (
                "ERP",
                vault.SAT_CUSTOMER_ERP,
                "customer_name, customer_name, cpf, invoice_email, NULL",
            ),
            (
                "ECOMMERCE",
                vault.SAT_CUSTOMER_ECOMMERCE,
                "display_name, display_name, NULL, email_address, phone_number",
            ),
            (
                "LOYALTY",
                vault.SAT_CUSTOMER_LOYALTY,
                "member_name, member_name, NULL, NULL, NULL",
            ),
        )
    )
)

SAME_AS_SHARED_VALUES = f"""
    SELECT match_rule, match_value, count(DISTINCT hk) FILTER (context = 'CRM') AS crm_ids,
           count(DISTINCT hk) FILTER (context = 'ERP') AS erp_ids,
           count(DISTINCT hk) FILTER (context = 'ECOMMERCE') AS ecommerce_ids,
           crm_ids * erp_ids + crm_ids * ecommerce_ids + erp_ids * ecommerce_ids AS pair_count
    FROM ({EVIDENCE}) GROUP BY 1, 2 HAVING greatest(crm_ids, erp_ids, ecommerce_ids) >= 2"""

SAME_AS_STALE_LINKS = f"""
    WITH details AS ({CURRENT_DETAILS})
    SELECT same_as_customer_hk, customer_hk_left, customer_hk_right, match_rule,
           {norm("IF(match_rule = 'EXACT_CPF', a.cpf, a.email)")} AS left_value,
           {norm("IF(match_rule = 'EXACT_CPF', b.cpf, b.email)")} AS right_value
    FROM ({SAME_AS_LINK_CUSTOMER})
    JOIN details a ON a.customer_hk = customer_hk_left
    JOIN details b ON b.customer_hk = customer_hk_right
    WHERE NOT coalesce(left_value = right_value AND left_value <> '', false)"""

_RULE_VALUE = norm("IF(match_rule = 'EXACT_CPF', v.cpf, v.email)")
SAME_AS_EFFECTIVITY = f"""
    WITH versions AS (
        SELECT customer_hk, load_datetime, cpf, email FROM ({vault.SAT_CUSTOMER_CRM})
        UNION ALL
        SELECT customer_hk, load_datetime, cpf, invoice_email FROM ({vault.SAT_CUSTOMER_ERP})
        UNION ALL
        SELECT customer_hk, load_datetime, NULL, email_address
        FROM ({vault.SAT_CUSTOMER_ECOMMERCE})),
    instants AS (
        SELECT DISTINCT same_as_customer_hk, customer_hk_left, customer_hk_right, match_rule,
               v.load_datetime AS instant
        FROM ({SAME_AS_LINK_CUSTOMER})
        JOIN versions v ON customer_hk IN (customer_hk_left, customer_hk_right)),
    judged AS (
        SELECT instants.*,
               last({_RULE_VALUE} ORDER BY load_datetime) FILTER (customer_hk = customer_hk_left) a,
               last({_RULE_VALUE} ORDER BY load_datetime) FILTER (customer_hk > customer_hk_left) b,
               coalesce(a = b AND a <> '', false) AS supported
        FROM instants JOIN versions v
          ON customer_hk IN (customer_hk_left, customer_hk_right) AND load_datetime <= instant
        GROUP BY 1, 2, 3, 4, 5)
    SELECT same_as_customer_hk, customer_hk_left, customer_hk_right, match_rule, effective_to,
           effective_to IS NULL AS is_current, min(instant) AS effective_from,
           arg_min(a, instant) AS shared_value
    FROM (SELECT *, (SELECT min(instant) FROM judged later
                     WHERE later.same_as_customer_hk = own.same_as_customer_hk
                       AND later.instant > own.instant AND NOT later.supported) AS effective_to
          FROM judged own WHERE supported)
    GROUP BY ALL"""

STANDARD_DETAILS = rf"""
    SELECT customer_hk, context, left({norm("first_name")}, 3) AS name_start,
           IF(length(c) = 11 AND c <> repeat(left(c, 1), 11), c, NULL) AS cpf,
           IF(regexp_full_match(e, '[^@]+@[^@]+'), e, NULL) AS email,
           IF(length(p) >= 11, right(p, 11), NULL) AS phone
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS p,
                 regexp_replace(cpf, '[^0-9]', '', 'g') AS c,
                 regexp_replace(lower(regexp_replace(email, '[\s\v]', '', 'g')), '@+', '@', 'g')
                     AS e
          FROM ({CURRENT_DETAILS})
          WHERE customer_hk NOT IN ({hashed("context", "NULL")}, {hashed("context", "''")}))"""

_HOLDINGS = f"""
    SELECT customer_hk, context, upper(detail) AS match_rule, match_value,
           count(*) OVER (PARTITION BY detail, match_value) AS identities
    FROM ({STANDARD_DETAILS}) UNPIVOT (match_value FOR detail IN (cpf, email, phone))"""

SAME_AS_CLEANSED = f"""
    WITH holdings AS (SELECT * FROM ({_HOLDINGS}) WHERE identities <= 10)
    SELECT a.customer_hk AS customer_hk_left, b.customer_hk AS customer_hk_right,
           a.context AS context_left, b.context AS context_right,
           string_agg(match_rule, '+' ORDER BY match_rule) AS match_rules,
           max(CASE match_rule WHEN 'CPF' THEN 1.0 WHEN 'EMAIL' THEN 0.9 ELSE 0.7 END)::DOUBLE
               AS match_score
    FROM holdings a JOIN holdings b USING (match_rule, match_value)
    WHERE a.context <> b.context AND a.customer_hk < b.customer_hk GROUP BY 1, 2, 3, 4"""

SAME_AS_SKIPPED_VALUES = f"""
    SELECT DISTINCT match_value, match_rule, identities FROM ({_HOLDINGS}) WHERE identities > 10"""

LABELLED_IDENTITIES = " UNION ALL ".join(
    f"""SELECT customer_unique_id, '{context}' AS context, {hashed(f"'{context}'", key)} AS hk
        FROM customer_master
        WHERE {norm(key)} <> '' AND {norm(key)} IN (SELECT {norm(key)} FROM {table})"""
    for table, key, context in CUSTOMER_SOURCES[:3]
)

MATCH_RULE_QUALITY = f"""
    WITH labelled AS ({LABELLED_IDENTITIES}),
    truth AS (
        SELECT DISTINCT a.context AS context_a, b.context AS context_b,
               least(a.hk, b.hk) || greatest(a.hk, b.hk) AS pair
        FROM labelled a JOIN labelled b USING (customer_unique_id) WHERE a.context < b.context),
    judged AS (
        SELECT match_rule, least(context_left, context_right) AS context_a,
               greatest(context_left, context_right) AS context_b,
               customer_hk_left IN (SELECT hk FROM labelled)
                   AND customer_hk_right IN (SELECT hk FROM labelled) AS is_labelled,
               customer_hk_left || customer_hk_right IN (SELECT pair FROM truth) AS is_correct
        FROM ({SAME_AS_LINK_CUSTOMER}))
    SELECT *, correct_links / nullif(labelled_links, 0) AS match_precision,
           correct_links / nullif(true_pairs, 0) AS match_recall
    FROM (
        SELECT match_rule, context_a, context_b, count(is_labelled) AS links,
               count(*) FILTER (is_labelled) AS labelled_links,
               count(*) FILTER (is_correct) AS correct_links, coalesce(max(n), 0) AS true_pairs
        FROM (VALUES ('EXACT_CPF', 'CRM', 'ERP'), ('EXACT_EMAIL', 'CRM', 'ERP'),
                     ('EXACT_EMAIL', 'CRM', 'ECOMMERCE'), ('EXACT_EMAIL', 'ECOMMERCE', 'ERP'))
             AS rules(match_rule, context_a, context_b)
        LEFT JOIN judged USING (match_rule, context_a, context_b)
        LEFT JOIN (SELECT context_a, context_b, count(*) AS n FROM truth GROUP BY 1, 2)
            USING (context_a, context_b)
        GROUP BY 1, 2, 3)"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE hub AS ({HUB_CUSTOMER}),
    links AS (
        SELECT customer_hk_left AS a, customer_hk_right AS b FROM ({SAME_AS_LINK_CUSTOMER})
        WHERE a IN (SELECT customer_hk FROM hub) AND b IN (SELECT customer_hk FROM hub)),
    steps AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reach AS (
        SELECT customer_hk, customer_hk AS reached FROM hub
        UNION
        SELECT customer_hk, b FROM reach JOIN steps ON a = reached)
    SELECT customer_hk, business_key_context, customer_bk, min(reached) AS group_hk,
           count(*) AS group_size
    FROM hub JOIN reach USING (customer_hk) GROUP BY 1, 2, 3"""

_BEST_VALUES = ", ".join(
    f"""first({detail} ORDER BY precedence, load_datetime DESC, customer_hk)
        FILTER (trim({detail}, ' ') <> '') AS {detail}"""
    for detail in ("name", "cpf", "email", "phone")
)
GOLDEN_CUSTOMER = f"""
    WITH members AS ({IDENTITY_GROUPS})
    SELECT records.*, coalesce(n, 0) AS order_count
    FROM (SELECT group_hk, count(*) AS identities, {_BEST_VALUES}
          FROM members JOIN ({CURRENT_DETAILS}) USING (customer_hk) GROUP BY 1) records
    LEFT JOIN (SELECT group_hk, count(DISTINCT order_hk) AS n
               FROM members JOIN ({LINK_CUSTOMER_ORDER}) USING (customer_hk) GROUP BY 1)
        USING (group_hk)"""

# DuckDB's edit distance counts bytes, so each pair's letters are first renamed to single bytes.
CRM_DUPLICATE_CANDIDATES = f"""
    WITH customers AS (
        SELECT customer_bk, birth_date,
               string_split({norm("first_name")} || ' ' || {norm("last_name")}, '') AS letters
        FROM ({latest(vault.SAT_CUSTOMER_CRM, "customer_hk")})
        JOIN ({HUB_CUSTOMER}) USING (customer_hk)
        WHERE {norm("first_name")} <> '' AND {norm("last_name")} <> '')
    SELECT a.customer_bk AS customer_bk_left, b.customer_bk AS customer_bk_right, birth_date,
           levenshtein(
               array_to_string([chr(list_position(a.letters, x)) FOR x IN a.letters], ''),
               array_to_string(
                   [chr(coalesce(list_position(a.letters, x), 127)) FOR x IN b.letters], '')
           )::INT AS name_distance
    FROM customers a JOIN customers b USING (birth_date)
    WHERE a.customer_bk < b.customer_bk AND name_distance <= 2"""
