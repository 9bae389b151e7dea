"""Tests for loading order lines into the vault and building its marts. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from hubwright.functions.clock import utc_literal
from hubwright.plans.order_lines import load_order_lines
from hubwright.plans.sales_mart import build_sales_mart, read_sales
from hubwright.sources.csv_exports import write_csv_export
from hubwright.sources.datasets import DATASETS
from hubwright.sources.scratch import new_scratch_schema
from hubwright.sources.tables import read_tables
from hubwright.vault import model
from hubwright.vault.loader import load_objects
from tests.comparing import collect_sorted_tuples

ORDER_LINE_COLUMNS = "order_id order_item_id product_id seller_id shipping_limit_date price freight_value"
BRONZE = {
    "crm_customers": ("crm_customer_id full_name cpf", ("c", "Ana", "1")),
    "erp_customers": ("erp_customer_id cpf", ("e", "1")),
    "erp_orders": (
        "order_id erp_customer_id order_purchase_timestamp",
        ("priced", "e", "2026-07-01 10:00:00"),
        ("bare", None, "yesterday"),
    ),
    "erp_payments": (
        "order_id payment_sequential payment_value",
        *((order_id, "1", "80") for order_id in ("priced", "bare", "free")),
    ),
    "ecommerce_products": ("product_id product_category_name", ("p", "toys")),
    "ecommerce_sellers": ("seller_id seller_state", ("s", "RN")),
}


@pytest.fixture(scope="module")
def texts(frame):
    return lambda columns, *rows: frame(
        ", ".join(f"{name} STRING" for name in columns.split()), *rows
    )


@pytest.fixture(scope="module")
def vault(spark, texts, sample_dir, tmp_path_factory):
    """Raw vault loaded with two batches of order lines. The second batch is loaded twice."""
    vault = new_scratch_schema(spark, "vault")
    bronze = new_scratch_schema(spark, "bronze")
    tables = {
        name: texts(*BRONZE.get(name, ["nothing"]))
        .to(sample_df.schema)
        .withColumn("_ingested_at", utc_literal(date(2026, 7, 21)))
        for name, sample_df in read_tables(spark, sample_dir, DATASETS).items()
    }
    load_objects(model.RAW_VAULT, tables, vault)
    unchanged_lines = [("priced", "1", "p", "s", None, "10", "1")]
    unchanged_lines += [(None, "1", "lost", "s", None, "5", "")]
    first_batch = [*unchanged_lines, ("priced", "2", "new", None, None, "99", "x")]
    second_batch = [*unchanged_lines, ("priced", "2", "new", None, None, "30", "x")]
    second_batch += [("free", item_id, "p", "s", None, "-1", None) for item_id in "12"]
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    for day, lines in ((1, first_batch), (2, second_batch), (2, second_batch)):
        export_dir = tmp_path_factory.mktemp("exports")
        write_csv_export(
            texts(ORDER_LINE_COLUMNS, *lines), str(export_dir / "order_items.csv")
        )
        load_order_lines(
            str(export_dir), landing_dir, date(2026, 8, day), bronze, vault
        )
    assert bronze.table("order_items").read().count() == len(first_batch + second_batch)
    return vault


def test_incremental_loads_add_only_new_and_changed_lines(vault):
    table_names = ["hub_product", "link_order_item", "sat_order_item"]
    hub_df, link_df, satellite_df = vault.read(table_names).values()
    assert collect_sorted_tuples(hub_df, "product_bk") == [("LOST",), ("NEW",), ("P",)]
    assert link_df.count() == 4
    assert [
        row[1] for row in collect_sorted_tuples(satellite_df, "load_datetime", "price")
    ] == "10 99 -1 -1 30".split()


def test_sales_mart_allocates_payments_to_lines_and_uses_unknown_members(spark, vault):
    gold = new_scratch_schema(spark, "gold")
    for _ in range(2):
        build_sales_mart(vault, gold)
    dimension_columns = (
        "customer_name",
        "product_category_name",
        "seller_state",
        "purchase_date",
    )
    assert collect_sorted_tuples(
        read_sales(gold), "order_bk", "price", "paid_share", *dimension_columns
    ) == [
        ("BARE", None, 80, None, None, None, None),
        ("FREE", Decimal(-1), 40, None, "toys", "RN", None),
        ("FREE", Decimal(-1), 40, None, "toys", "RN", None),
        ("PRICED", Decimal(10), 20, "Ana", "toys", "RN", date(2026, 7, 1)),
        ("PRICED", Decimal(30), 60, "Ana", None, None, date(2026, 7, 1)),
    ]
