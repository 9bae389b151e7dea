"""Tests for bronze ingestion from landing files, using synthetic data."""

import json
import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hubwright.audit.deliveries import extract_rescued_values
from hubwright.sources.scratch import new_scratch_schema
from hubwright.streaming import ingest as ingestion
from hubwright.streaming.ingest import ingest_dataset
from hubwright.streaming.vault import stream_vault
from hubwright.vault.loader import load_new_batches, load_vault
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes the given columns to a Parquet file in the payments landing directory."""

    def write_landing_file(relative_path: str, **columns) -> Path:
        path = tmp_path / "landing/erp/payments" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
        return path

    return write_landing_file


@pytest.fixture
def ingest(tmp_path, schema):
    def run_ingestion(checkpoint_dir: str = "checkpoints", **options):
        roots = str(tmp_path / "landing"), str(tmp_path / checkpoint_dir)
        return ingest_dataset("ERP", "Payments", *roots, schema, **options)

    return run_ingestion


def test_preserves_rows_and_adds_lineage_columns(deliver, ingest, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    dated_file = deliver("2026/07/21/a.parquet", order_id=[" o1 ", " o1 ", None])
    os.utime(dated_file, (0, 86_400))
    deliver("manual/b [1] 100%.parquet", order_id=["o2"])
    bronze_df = ingest().read()

    assert collect_sorted_tuples(
        bronze_df, "order_id", "_source_date", "_rescued_data"
    ) == [
        (None, date(2026, 7, 21), None),
        (" o1 ", date(2026, 7, 21), None),
        (" o1 ", date(2026, 7, 21), None),
        ("o2", None, None),
    ]
    row = bronze_df.filter("order_id IS NULL").first()
    assert row["_source_file"].endswith(str(dated_file))
    assert row["_source_file_name"] == dated_file.name
    assert row["_source_file_size"] == dated_file.stat().st_size
    assert row["_source_file_modification_time"] == datetime(1970, 1, 2)
    assert (row["_source_system"], row["_source_entity"]) == ("erp", "payments")
    ((ingested_at,),) = set(collect_sorted_tuples(bronze_df, "_ingested_at"))
    assert abs(
        datetime.now(timezone.utc).replace(tzinfo=None) - ingested_at
    ) < timedelta(minutes=30)


def test_unknown_dataset_error_lists_valid_datasets(schema, tmp_path):
    with pytest.raises(ValueError, match="crm/customers, erp/customers"):
        ingest_dataset("crm", "orders", str(tmp_path), str(tmp_path), schema)


def test_files_are_ingested_exactly_once_despite_crash_and_late_arrivals(
    deliver, ingest
):
    def simulate_crash(batch_id: int) -> None:
        raise InterruptedError("stopped before the commit")

    deliver("2026/07/21/a.parquet", order_id=["o1", "o1"])
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        ingest(after_write=simulate_crash)
    os.utime(deliver("2026/07/21/late.parquet", order_id=["o2"]), (0, 0))
    batch_ids = []
    table = ingest(after_write=batch_ids.append)
    assert collect_sorted_tuples(table.read(), "order_id") == [
        ("o1",),
        ("o1",),
        ("o2",),
    ]
    ingest(after_write=batch_ids.append)
    assert batch_ids == [0, 1]


def test_backlog_is_processed_in_bounded_batches(deliver, ingest):
    for i in range(5):
        deliver(f"2026/07/21/{i}.parquet", order_id=[f"o{i}"])
    table = ingest(files_per_batch=2)
    assert (table.read().count(), table.last_batch()) == (5, 2)


@pytest.mark.parametrize("files_per_batch", [1, ingestion.FILES_PER_BATCH])
def test_resumed_ingestion_produces_one_version_regardless_of_batch_size(
    spark, deliver, ingest, schema, tmp_path, files_per_batch
):
    def simulate_crash(batch_id: int) -> None:
        raise InterruptedError

    for i in range(3):
        deliver(f"{i}.parquet", order_id=["o"], payment_sequential=["1"], value=[i])
    vault = new_scratch_schema(spark, "vault")
    satellite_name = "sat_order_payment_erp"
    with pytest.raises(StreamingQueryException):
        ingest(files_per_batch=files_per_batch, after_write=simulate_crash)
    load_new_batches(schema, vault)
    load_vault(schema, vault, [satellite_name])
    with pytest.raises(ValueError, match="has not finished"):
        stream_vault(schema, vault, str(tmp_path / "streams"), [satellite_name])
    assert vault.table(satellite_name).read().isEmpty()

    bronze_df = ingest(files_per_batch=files_per_batch).read()
    load_new_batches(schema, vault)
    assert collect_sorted_tuples(
        bronze_df.groupBy("_ingested_at").count(), "count"
    ) == [(3,)]
    assert vault.table(satellite_name).read().count() == 1


def test_reports_non_parquet_file_and_fails_on_corrupt_file(deliver, ingest, schema):
    landing_dir = deliver("2026/07/21/a.parquet", order_id=["o1"]).parent
    (landing_dir / "manifest.json").write_text("{}")
    assert collect_sorted_tuples(ingest().read(), "order_id") == [("o1",)]
    ((ignored_path,),) = collect_sorted_tuples(
        schema.table("erp_payments_ignored_files").read(), "path"
    )
    assert ignored_path.endswith("manifest.json")
    (landing_dir / "b.parquet").write_text("deliberately damaged for the test")
    with pytest.raises(StreamingQueryException, match="b.parquet"):
        ingest()


def test_files_with_alternating_types_are_grouped_by_schema(
    deliver, ingest, monkeypatch
):
    conform_calls = []
    original_conform = ingestion.conform
    monkeypatch.setattr(
        ingestion,
        "conform",
        lambda *args: conform_calls.append(args) or original_conform(*args),
    )
    for i in range(6):
        deliver(f"{i}.parquet", n=[str(i) if i % 2 else i])
    assert collect_sorted_tuples(ingest().read(), "n") == [(i,) for i in range(6)]
    assert len(conform_calls) == 2


def test_existing_files_can_be_skipped_permanently(deliver, ingest):
    deliver("2026/07/21/old.parquet", order_id=["old"])
    assert not ingest(include_existing=False).exists()
    deliver("2026/07/21/new.parquet", order_id=["new"])
    assert collect_sorted_tuples(ingest(include_existing=True).read(), "order_id") == [
        ("new",)
    ]


def test_new_checkpoint_appends_to_existing_table(deliver, ingest):
    deliver("a.parquet", order_id=["o1"], n=[1])
    ingest()
    ingest("other", include_existing=False)
    deliver("b.parquet", n=["2"], order_id=["o2"])
    assert collect_sorted_tuples(ingest("other").read(), "order_id", "n") == [
        ("o1", 1),
        ("o2", 2),
    ]


def test_schema_evolution_handles_new_columns_missing_columns_and_case_changes(
    deliver, ingest
):
    deliver("a.parquet", order_id=["o1"], payment_type=["card"])
    ingest()
    deliver(
        "b.parquet",
        **{"payment.id": ["p2"], "ORDER_ID": ["o2"], "_source_system": ["own"]},
    )
    bronze_df = ingest().read()
    assert bronze_df.columns[:2] == ["order_id", "payment_type"]
    assert collect_sorted_tuples(
        bronze_df, "order_id", "payment_type", "`payment.id`", "_source_system"
    ) == [
        ("o1", "card", None, "erp"),
        ("o2", None, "p2", "erp"),
    ]
    rescued_df = extract_rescued_values({"erp_payments": bronze_df})
    assert collect_sorted_tuples(rescued_df, "column_name", "rescued_value") == [
        ("_source_system", "own")
    ]


def test_drifted_values_are_cast_losslessly_or_rescued(deliver, ingest):
    initial_values = pa.array([Decimal("1.50")], pa.decimal128(18, 2))
    deliver(
        "1.parquet",
        id=[1],
        payment_value=initial_values,
        n=[1],
        day=[date(2026, 7, 1)],
        note=["a"],
    )
    ingest()
    deliver(
        "2.parquet",
        id=[2, 3],
        payment_value=[" 2.5 ", " 1,5"],
        n=["7", "7.5"],
        note=[1, None],
    )
    timestamps = [datetime(2026, 7, 2), datetime(2026, 7, 2, 8)]
    last_file = deliver(
        "3.parquet",
        id=[4, 5],
        payment_value=[4.25, 0.125],
        n=[8.0, None],
        day=timestamps,
    )
    bronze_df = ingest().read()

    assert collect_sorted_tuples(
        bronze_df, "id", "payment_value", "n", "day", "note"
    ) == [
        (1, Decimal("1.50"), 1, date(2026, 7, 1), "a"),
        (2, Decimal("2.50"), 7, None, "1"),
        (3, None, None, None, None),
        (4, Decimal("4.25"), 8, date(2026, 7, 2), None),
        (5, None, None, None, None),
    ]
    rescued = {
        key: json.loads(text)
        for key, text in collect_sorted_tuples(bronze_df, "id", "_rescued_data")
        if text
    }
    assert rescued[5].pop("_file_path").endswith(str(last_file))
    assert rescued[3].pop("_file_path")
    assert rescued == {
        3: {"payment_value": " 1,5", "n": "7.5"},
        5: {"payment_value": 0.125, "day": "2026-07-02T08:00:00.000000"},
    }
