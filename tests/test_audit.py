"""Test ingestion audit reports that have no SQL equivalent. The rescued values are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from hubwright.audit import quality, queries
from hubwright.audit.deliveries import restore_rescued_values
from hubwright.customers.purchases import aggregate_order_payments
from hubwright.sources.datasets import DATASETS
from tests.comparing import (
    assert_same_records,
    run_sql,
    collect_records,
    collect_sorted_tuples,
)


def parse_json_members(text: str) -> list[tuple[str | None, str | None]]:
    """Parse a JSON object into key-value pairs, keeping all but strings and nulls as raw JSON."""
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return [(None, text)]
    decoder = json.JSONDecoder()
    members = []
    remaining = text.lstrip()[1:]
    for _ in document:
        remaining = remaining.lstrip(", ")
        key, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip(": ")
        value, end = decoder.raw_decode(remaining)
        members.append(
            (key, value if value is None or isinstance(value, str) else remaining[:end])
        )
        remaining = remaining[end:]
    return members


def test_rescued_values_match_python_reference(spark, data_dir):
    expected = []
    for name, dataset in DATASETS.items():
        sql = f"""SELECT '{name}' AS table_name, {dataset.id_column} AS business_key,
                         _source_file AS source_file, _source_date AS source_date, _rescued_data
                  FROM {name} WHERE _rescued_data IS NOT NULL"""
        for row in run_sql(data_dir, sql):
            expected += [
                row | {"column_name": column, "rescued_value": value}
                for column, value in parse_json_members(row.pop("_rescued_data"))
                if column != "_file_path"
            ]
    assert expected
    assert_same_records(
        collect_records(queries.bronze_rescued_values(spark, data_dir)), expected
    )


def test_restored_payments_match_python_reference(spark, data_dir):
    expected = []
    for row in run_sql(
        data_dir, "SELECT COLUMNS('^[^_]|_rescued|_ingested') FROM erp_payments"
    ):
        rescued = dict(parse_json_members(row.pop("_rescued_data") or ""))
        restored_columns = [
            name for name in row if row[name] is None and rescued.get(name) is not None
        ]
        expected.append(row | {name: rescued[name] for name in restored_columns})
        expected[-1]["restored_columns"] = restored_columns
    assert_same_records(
        collect_records(queries.payments_restored(spark, data_dir)), expected
    )


def test_order_totals_include_restored_amounts(frame):
    payments = frame(
        """order_id STRING, payment_sequential STRING, payment_id STRING, payment_value STRING,
           _rescued_data STRING""",
        ("o", "1", None, "1.00", '{"payment_value": 99}'),
        ("o", "2", None, None, '{"payment_value": 136.50, "_file_path": "f"}'),
    )
    assert collect_sorted_tuples(aggregate_order_payments(payments)) == [
        ("O", 2, Decimal("1.00"))
    ]
    assert collect_sorted_tuples(
        aggregate_order_payments(restore_rescued_values(payments))
    ) == [("O", 2, Decimal("137.50"))]


def test_restored_correction_supersedes_larger_amount(spark, frame, tmp_path):
    frame(
        """order_id STRING, payment_sequential STRING, payment_id STRING, payment_value STRING,
           _rescued_data STRING, _ingested_at TIMESTAMP_NTZ""",
        ("o", "1", None, "90.00", None, datetime(2026, 7, 1)),
        ("o", "1", None, None, '{"payment_value": 9.00}', datetime(2026, 7, 2)),
    ).write.parquet(str(tmp_path / "erp_payments.parquet"))
    restored_df = queries.payments_restored(spark, str(tmp_path))
    assert collect_sorted_tuples(aggregate_order_payments(restored_df)) == [
        ("O", 1, Decimal("9.00"))
    ]


def test_quality_gate_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    frame, schema
):
    lineage = date(2026, 7, 1), datetime(2026, 7, 2)
    payments = frame(
        """order_id STRING, payment_sequential STRING, payment_value STRING, _rescued_data STRING,
           _source_date DATE, _ingested_at TIMESTAMP_NTZ""",
        ("o", " 02 ", "1.5", None, *lineage),
        (" ", "1", "1,5", None, *lineage),
    )
    for _ in range(2):
        quality.run_quality_gate({"erp_payments": payments}, schema)
    table_names = [
        "erp_payments_accepted",
        "erp_payments_quarantine",
        quality.REPORT_TABLE,
    ]
    accepted_df, quarantined_df, report_df = schema.read(table_names).values()
    assert collect_sorted_tuples(accepted_df) == [
        ("o", 2, Decimal("1.50"), None, *lineage)
    ]
    assert collect_sorted_tuples(quarantined_df) == [
        (" ", "1", "1,5", None, *lineage, ["order_id", "payment_value"])
    ]
    assert collect_sorted_tuples(
        report_df, "column_name", "rows_checked", "rows_failed"
    ) == [
        ("_rescued_data", 2, 0),
        ("order_id", 2, 1),
        ("payment_sequential", 2, 0),
        ("payment_value", 2, 1),
    ]


def test_duplicate_payment_keys_are_sorted_by_count_descending(spark, odd_dir):
    counts = [
        row.row_count
        for row in queries.duplicate_payment_keys(spark, odd_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]


def test_every_table_has_a_preview(spark, odd_dir):
    previews = queries.dataset_previews(spark, odd_dir)
    assert len(previews) == 12
    assert previews["change_events"].count() == 10
