"""Independent reference implementation of the key analyses in DuckDB SQL, used by the tests.

Unlike the library, these queries count every column set exactly, without pruning.
"""

from collections.abc import Mapping

from hubwright.sources.datasets import DATASETS, SOURCE_EXPORTS
from hubwright.vault.duckdb_sql import norm

BRONZE = {name: name for name in DATASETS}


def cells(tables: Mapping[str, str]) -> str:
    """Build SQL that unpivots the eligible columns. `tables` maps table names to relations."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, _row, _source_date, column_name, cell
            FROM (SELECT row_number() OVER () AS _row, COLUMNS('^[^_]')::VARCHAR,
                         {"_source_date" if name in DATASETS else "NULL::DATE AS _source_date"}
                  FROM {relation})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
            WHERE column_name IN (SELECT column_name FROM (DESCRIBE {name})
                                  WHERE column_type NOT IN ('BOOLEAN', 'FLOAT', 'DOUBLE'))"""
        for name, relation in tables.items()
    )


def _profile_ctes(tables: Mapping[str, str], min_ratio: float = 0.01) -> str:
    return f"""
        WITH cells AS MATERIALIZED ({cells(tables)}),
        newest AS (SELECT table_name, max(_source_date) AS snapshot_date FROM cells GROUP BY 1),
        profiles AS (
            SELECT table_name, column_name, snapshot_date, count(*) AS total_rows,
                   count(DISTINCT [cell]) AS distinct_values, count(*) - count(cell) AS null_rows,
                   distinct_values / total_rows AS uniqueness_ratio
            FROM cells JOIN newest USING (table_name)
            WHERE _source_date IS NOT DISTINCT FROM snapshot_date GROUP BY 1, 2, 3),
        named AS (
            SELECT *, regexp_matches(lower(column_name), '_id|_code|_number|cpf|cnpj|email|sku')
                      AS identifier_like
            FROM profiles),
        chosen AS (
            SELECT table_name, column_name,
                   (row_number() OVER (PARTITION BY table_name
                       ORDER BY identifier_like DESC, uniqueness_ratio DESC, column_name))::INT
                       AS position,
                   identifier_like, uniqueness_ratio
            FROM named WHERE identifier_like OR uniqueness_ratio >= {min_ratio}::DOUBLE
            QUALIFY position <= 12)"""


def _count_ctes(tables: Mapping[str, str], max_columns: int, min_ratio: float) -> str:
    return f"""{_profile_ctes(tables, min_ratio)},
        sets AS (
            SELECT table_name, [column_name] AS key_columns, identifier_like::INT AS id_count
            FROM named
            UNION ALL
            SELECT table_name, [a.column_name, b.column_name],
                   a.identifier_like::INT + b.identifier_like::INT
            FROM chosen a JOIN chosen b USING (table_name) WHERE a.position < b.position
            UNION ALL
            SELECT table_name, [a.column_name, b.column_name, c.column_name],
                   a.identifier_like::INT + b.identifier_like::INT + c.identifier_like::INT
            FROM chosen a JOIN chosen b USING (table_name) JOIN chosen c USING (table_name)
            WHERE a.position < b.position AND b.position < c.position AND {max_columns} = 3),
        records AS (
            SELECT table_name, _source_date, map(list(column_name), list(cell)) AS record
            FROM cells GROUP BY table_name, _source_date, _row),
        counts AS (
            SELECT table_name, key_columns, id_count, _source_date, count(*) AS total_rows,
                   count(DISTINCT parts) AS distinct_values,
                   count(*) FILTER (list_count(parts) < len(parts)) AS null_rows,
                   distinct_values / total_rows AS uniqueness_ratio
            FROM (SELECT *, [record[name] FOR name IN key_columns] AS parts
                  FROM sets JOIN records USING (table_name))
            GROUP BY 1, 2, 3, 4),
        newest_counts AS (
            SELECT counts.* FROM counts JOIN newest USING (table_name)
            WHERE _source_date IS NOT DISTINCT FROM snapshot_date)"""


def discovery_sql(
    tables: Mapping[str, str],
    max_columns: int = 2,
    threshold: float = 0.999,
    min_ratio: float = 0.01,
) -> str:
    valid_key_predicate = f"null_rows = 0 AND uniqueness_ratio >= {threshold}::DOUBLE"
    return f"""{_count_ctes(tables, max_columns, min_ratio)},
        kept AS (
            SELECT *, len(key_columns)::INT AS key_size,
                   100 * uniqueness_ratio - 5 * key_size + 10 * id_count AS base
            FROM newest_counts WHERE {valid_key_predicate}),
        finalists AS (
            SELECT * FROM kept
            WHERE NOT EXISTS (
                SELECT 1 FROM kept part
                WHERE part.table_name = kept.table_name AND part.uniqueness_ratio = 1
                  AND part.key_size < kept.key_size
                  AND list_has_all(kept.key_columns, part.key_columns))
            QUALIFY row_number() OVER (
                PARTITION BY table_name ORDER BY round(base, 9) DESC, key_size, key_columns) <= 10),
        stability AS (
            SELECT table_name, key_columns, count(*) AS n, avg(({valid_key_predicate})::INT) AS stability_ratio
            FROM counts WHERE _source_date IS NOT NULL GROUP BY 1, 2),
        scored AS (
            SELECT *, base + 20 * coalesce(stability_ratio, 0) AS score
            FROM finalists LEFT JOIN stability USING (table_name, key_columns))
        SELECT table_name, key_columns,
               (row_number() OVER (PARTITION BY table_name
                   ORDER BY round(score, 9) DESC, key_size, key_columns))::INT AS rank,
               key_size, total_rows, distinct_values, uniqueness_ratio,
               coalesce(n, 0)::INT AS snapshot_count, stability_ratio,
               CASE WHEN uniqueness_ratio = 1 AND coalesce(stability_ratio, 1) = 1 THEN 'STRONG'
                    WHEN uniqueness_ratio >= 0.999::DOUBLE THEN 'REVIEW'
                    ELSE 'WEAK' END AS classification,
               score,
               concat_ws('; ', printf('%.4f%% unique', 100 * uniqueness_ratio), '0 null rows',
                   printf('valid in %.1f%% of %d snapshots', 100 * stability_ratio, n),
                   IF(id_count > 0, 'identifier-like column name', NULL),
                   IF(key_size > 1, printf('composite key with %d columns', key_size), NULL))
                   AS reason,
               'SUGGESTED' AS status
        FROM scored"""


KEY_PROFILE_EXACT = f"{_profile_ctes(BRONZE)} SELECT * FROM profiles"
KEY_COMBINATION_COLUMNS = f"{_profile_ctes(BRONZE)} SELECT * FROM chosen"
KEY_DISCOVERY = discovery_sql(BRONZE)

_WIDE_TABLES = {
    name: name for name in (*SOURCE_EXPORTS, "erp_payments", "loyalty_customers")
}
KEY_MINIMAL_COMPOSITES = f"""
    SELECT table_name, rank, key_columns, key_size, uniqueness_ratio, stability_ratio, score,
           classification
    FROM ({discovery_sql(_WIDE_TABLES, max_columns=3, threshold=0.99, min_ratio=0)})"""

KEY_SNAPSHOT_STABILITY = " UNION ALL ".join(
    f"""SELECT *, avg(valid::INT) OVER () AS stability_ratio FROM (
            SELECT '{name}' AS table_name, _source_date AS snapshot_date, count(*) AS snapshot_rows,
                   count(DISTINCT [{", ".join(dataset.key)}]) AS distinct_values,
                   count(*) - count({" || ".join(dataset.key)}) AS null_rows,
                   null_rows = 0 AND distinct_values / snapshot_rows >= 0.999::DOUBLE AS valid
            FROM {name} WHERE _source_date IS NOT NULL GROUP BY 2)"""
    for name, dataset in DATASETS.items()
)

_ID_VALUES = " UNION ALL ".join(
    f"""SELECT DISTINCT '{name}' AS table_name, column_name, {norm("cell")} AS id
        FROM (SELECT COLUMNS('_id$') FROM {name}) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
        WHERE id <> ''""" for name in (*DATASETS, *SOURCE_EXPORTS)
)
_PARENT_KEYS = ", ".join(
    [
        f"'{name}.{DATASETS[name].id_column}'"
        for name in DATASETS
        if name != "erp_payments"
    ]
    + ["'source_customers.customer_id'"]
)
KEY_REFERENCE_DISCOVERY = f"""
    WITH ids AS (
        SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS n FROM ({_ID_VALUES}))
    SELECT child.table_name AS child_table, child.column_name AS child_column,
           parent.table_name AS parent_table, parent.column_name AS parent_column,
           child.n AS child_values, count(*) AS shared_values, count(*) / child.n AS containment
    FROM ids child JOIN ids parent USING (id)
    WHERE child.table_name <> parent.table_name
      AND parent.table_name || '.' || parent.column_name IN ({_PARENT_KEYS})
    GROUP BY 1, 2, 3, 4, 5"""

# Exact counts used to validate the three approximate queries.
HISTORY_COLUMN_COUNTS = f"""
    SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
           count(DISTINCT [cell]) AS distinct_values
    FROM ({cells(BRONZE)}) GROUP BY 1, 2"""

COLUMN_PAIR_COUNTS = f"""{_count_ctes(BRONZE, 2, 0.01)}
    SELECT table_name, key_columns[1] AS column_a, key_columns[2] AS column_b, total_rows,
           null_rows, distinct_values
    FROM newest_counts pair
    WHERE len(key_columns) = 2 AND NOT EXISTS (
        SELECT 1 FROM profiles
        WHERE profiles.table_name = pair.table_name AND list_contains(key_columns, column_name)
          AND profiles.null_rows = 0 AND profiles.uniqueness_ratio = 1)"""

DAILY_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT *, (SELECT count(DISTINCT nullif({norm(dataset.id_column)}, '')) FROM {name}
                   WHERE _ingested_at::DATE <= load_date) AS keys_to_date
        FROM (SELECT '{name}' AS table_name, _ingested_at::DATE AS load_date, count(*) AS row_count,
                     count(DISTINCT nullif({norm(dataset.id_column)}, '')) AS keys
              FROM {name} GROUP BY 2)"""
    for name, dataset in DATASETS.items()
)
